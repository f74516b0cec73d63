"""Test mart creation, loads and overwrites: IDs, idempotency, failed writes and reopening."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from peermart.model import FACTS, GROUPS, MART_TABLES, METRIC_NAMES, MONTHS, SERVICES
from peermart.operators import constraints, members, merging, repairs, staging, trends
from peermart.operators.star import named_facts
from peermart.operators.summaries import MonthlyMeans
from peermart.sources.mart import Mart
from peermart.sources.tables import SCHEMAS, read_star
from tests import samples
from tests.support import assert_same_rows, collect_rows

MERGE_MODES = [
    merging.append,
    merging.append_new_grains,
    merging.upsert,
    merging.replace_slices,
]

RESTATEMENT_TIMESTAMP = samples.BASE_TIMESTAMP + timedelta(days=1)

# The January batch restates OX (duplicated in the mart), omits TUV and adds a group. April is new.
RESTATEMENT = [
    {
        "group_name": "Ox",
        "complaints": 7.0,
        "batch_id": 2,
        "staged_at": RESTATEMENT_TIMESTAMP,
    },
    {
        "group_name": "Novo",
        "complaints": 8.0,
        "batch_id": 2,
        "staged_at": RESTATEMENT_TIMESTAMP,
    },
    {"group_name": "OX", "complaints": 6.0},
    {"group_name": "NOVO", "complaints": 9.0, "month": 4, "batch_id": 3},
]


@pytest.fixture
def mart(spark, tmp_path):
    fact_keys = [(1, 1), (1, 1), (1, 2), (2, 1), (None, 3)]
    facts = [
        {"month_id": m, "group_id": g, "complaints": n}
        for n, (m, g) in enumerate(fact_keys, 1)
    ]
    data_dir = samples.write_tables(
        tmp_path / "tables",
        dim_month=samples.month_rows((2019, 1), (2019, 2)),
        dim_service=samples.service_rows("Mobile (smp)"),
        dim_group=samples.group_rows("OX", "TUV", "Tuv "),
        fact_performance=samples.fact_rows(*facts),
    )
    return Mart.copy_of(read_star(spark, data_dir))


def collect_complaints(mart):
    complaints_df = named_facts(mart.star()).selectExpr(
        "month(period)", "group_name", "int(complaints)"
    )
    return sorted(collect_rows(complaints_df))


def collect_mart_tables(mart):
    return [sorted(collect_rows(df), key=lambda row: row[0]) for df in mart.star()]


def reopen_in_new_namespace(mart):
    """Open the mart's location under a new catalog namespace."""
    return Mart(mart.spark, mart.location, f"{mart.namespace}_again").open()


def test_redeclaring_mart_preserves_rows_and_comments(spark, mart):
    before = collect_mart_tables(mart)
    assert collect_mart_tables(mart.declare()) == before
    for table in MART_TABLES:
        assert spark.catalog.getTable(mart.name_of(table.name)).description
    columns = spark.catalog.listColumns(mart.name_of(FACTS.name))
    assert (
        tuple(column.name for column in columns if column.description) == METRIC_NAMES
    )


def test_rejects_invalid_locations(spark, mart, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Mart(spark, str(tmp_path / "elsewhere"), mart.namespace).declare()
    with pytest.raises(FileNotFoundError):
        Mart(spark, str(tmp_path / "nothing")).open()
    with pytest.raises(ValueError, match="location"):
        Mart(spark, " ")


@pytest.mark.parametrize(
    ("table", "missing"),
    [(MONTHS, members.missing_months), (GROUPS, members.missing_groups)],
)
def test_dimension_load_is_idempotent(spark, mart, table, missing):
    staged_df = spark.createDataFrame(
        samples.staged_rows(*RESTATEMENT), SCHEMAS["staged_metrics"]
    )
    valid_df = staging.well_formed_rows(staged_df)
    for expected_count in (1, 0):
        new_members_df = missing(valid_df, mart.read(table), staging.ARRIVAL_ORDER)
        assert new_members_df.count() == expected_count
        mart.append(table, new_members_df)


def test_failed_partition_overwrite_preserves_existing_facts(mart):
    before = collect_mart_tables(mart)
    failing_col = F.when(F.col("fact_id") == 4, F.raise_error("lost")).otherwise(
        F.col("area_id")
    )
    with pytest.raises(PySparkException):
        mart.replace_partitions(mart.read(FACTS).withColumn("area_id", failing_col))
    assert (
        collect_mart_tables(mart)
        == collect_mart_tables(reopen_in_new_namespace(mart))
        == before
    )


def test_merge_groups_remaps_facts_with_null_month(mart):
    repairs.merge_groups(mart)
    for merged_mart in (mart, reopen_in_new_namespace(mart)):
        assert_same_rows(merged_mart.read(GROUPS), [(1, "OX"), (2, "TUV")])
        assert [fact[3] for fact in collect_mart_tables(merged_mart)[-1]] == [
            1,
            1,
            2,
            1,
            2,
        ]


def test_constraints_cover_ids_periods_and_service_names(spark, mart):
    star = mart.star()
    services_df = spark.createDataFrame([(1, "S" * 51), (2, None)], SERVICES.schema)
    months_df = star.months.union(star.months.filter("month = 1"))
    invalid_star = star._replace(months=months_df, services=services_df)
    assert set(collect_rows(constraints.check_mart(invalid_star))) == {
        ("unique", "dim_month", "month_id", 1),
        ("unique", "dim_month", "period", 1),
        ("length", "dim_service", "service", 1),
        ("not_null", "dim_service", "service", 2),
        ("not_null", "fact_performance", "month_id", 5),
    }


def test_incremental_refresh_is_idempotent_and_matches_full_recompute(
    spark, data_dir, tmp_path
):
    star = read_star(spark, data_dir)
    batches = [
        star._replace(facts=star.facts.filter(F.col("fact_id") % 3 == n))
        for n in range(3)
    ]
    summary = MonthlyMeans(spark, str(tmp_path))
    summary.build(batches[0])
    for batch_id in (1, 1, 2):
        summary.refresh(batches[batch_id], batch_id)
    assert_same_rows(summary.read().drop("new_facts"), trends.group_means(star))
