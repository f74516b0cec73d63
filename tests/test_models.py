"""Test that sketches stay within error bounds and models beat naive baselines on held-out rows."""

import random
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peermart.model import METRIC_NAMES, RAW_METRICS_SCHEMA
from peermart.models import effects, linkage, regression, segments
from peermart.operators import statistics, summaries, trends
from peermart.plans import learning, profiles
from peermart.plans.shared_sql import SHEET_CELLS_CTE, rate_changes_sql
from peermart.sources.tables import read_star
from tests import samples
from tests.support import assert_same_rows, query_duckdb, collect_rows

FEATURE_COLUMNS = [
    "mean_index",
    "mean_complaint_index",
    "mean_reopen_rate",
    "mean_answer_rate",
]


@pytest.fixture(scope="module")
def medium_tables(given_tables):
    return str(given_tables / "sf0.01")


def test_group_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT service, span, count(*), count(DISTINCT group_id)
        FROM (
            SELECT *, unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span
            FROM fact_performance
            JOIN dim_month USING (month_id)
            JOIN dim_service USING (service_id)
            WHERE group_id IS NOT NULL
        )
        GROUP BY ALL
    """
    estimates = sorted(collect_rows(profiles.approx_reporting_groups(spark, data_dir)))
    exact_counts = sorted(query_duckdb(data_dir, exact_sql).fetchall())
    for actual, expected in zip(estimates, exact_counts, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03, abs=1)


def test_group_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    months = samples.month_rows((2019, 1))
    services = samples.service_rows("SMP")
    star = read_star(
        spark, samples.write_tables(tmp_path, dim_month=months, dim_service=services)
    )
    unique_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS group_id", "1L month_id", "1L service_id"
    )
    duplicated_df = unique_df.orderBy(F.desc("group_id")).union(unique_df).coalesce(1)
    estimates = set()
    for facts_df in (unique_df, duplicated_df, duplicated_df.repartition(5)):
        sketches_df = summaries.group_sketches(star._replace(facts=facts_df))
        estimates |= {
            row.group_estimate
            for row in summaries.estimate_groups(sketches_df).collect()
        }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(60_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    sorted_values_sql = " UNION ALL ".join(
        f"""SELECT period, '{name}', list({name}::DOUBLE ORDER BY {name})
        FROM fact_performance JOIN dim_month USING (month_id) WHERE {name} IS NOT NULL GROUP BY 1"""
        for name in METRIC_NAMES
    )
    values_by_key = {
        row[:2]: row[2] for row in query_duckdb(data_dir, sorted_values_sql).fetchall()
    }
    estimates = sorted(collect_rows(profiles.approx_metric_quantiles(spark, data_dir)))
    keys = [
        (*key, percentile)
        for key in sorted(values_by_key)
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert [row[:3] for row in estimates] == keys
    for period, metric, percentile, count, estimate in estimates:
        values = values_by_key[period, metric]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert count == len(values)
        assert any(
            abs(rank - count * percentile / 100) <= count / 100 + 1 for rank in ranks
        )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    star = read_star(
        spark, samples.write_tables(tmp_path, dim_month=samples.month_rows((2019, 1)))
    )
    metric_exprs = [f"id AS {name}" for name in METRIC_NAMES]
    facts_df = spark.range(0, 500_000, 1, 16).selectExpr(
        "1L AS month_id", *metric_exprs
    )
    for row in statistics.metric_quantiles(star._replace(facts=facts_df)).collect():
        assert row.estimate == pytest.approx(5000 * row.percentile, abs=1500)


def fit_least_squares(means):
    terms = sorted({repr(value) for row in means for value in row[:2]})
    design = np.array(
        [[term in map(repr, row[:2]) for term in terms] for row in means], float
    )
    fitted = design @ np.linalg.lstsq(design, [row[2] for row in means], rcond=None)[0]
    return [(*row, float(value)) for row, value in zip(means, fitted)]


def test_effects_match_dense_least_squares_fit(spark, data_dir):
    sql = f"WITH {rate_changes_sql()} SELECT period, group_name, mean_rate FROM means"
    means = query_duckdb(data_dir, sql).fetchall()
    expected = fit_least_squares(means) if means else []
    assert_same_rows(
        learning.group_and_month_effects(spark, data_dir), expected, tolerance=1e-7
    )


def test_effects_handle_chained_and_disconnected_months(spark):
    months = [date(2000 + n // 12, n % 12 + 1, 1) for n in range(60)]
    chained = [
        (months[n + k], f"G{n}", float(n * k % 7)) for n in range(40) for k in (0, 1, 2)
    ]
    disconnected = [
        (months[50], "A", 5.0),
        (months[51], "A", 9.0),
        (months[59], "ONCE", 3.0),
    ]
    means_df = spark.createDataFrame(
        chained + disconnected, ["period", "group_name", "mean_rate"]
    )
    assert_same_rows(
        effects.expected_rates(means_df),
        fit_least_squares(chained + disconnected),
        1e-7,
    )


def test_imputation_assigns_role_and_estimate_to_every_pivoted_row(spark, data_dir):
    roles_sql = f"""
        WITH {SHEET_CELLS_CTE}
        SELECT sheet_id, period, group_name,
            CASE WHEN reported IS NULL THEN 'impute'
                WHEN dense_rank() OVER (ORDER BY period DESC) <= 3 THEN 'test' ELSE 'train' END,
            reported
        FROM (
            SELECT sheet_id, period, group_name,
                max(value) FILTER (metric = 'performance_index') AS reported
            FROM figures GROUP BY ALL
        )
    """
    rows = collect_rows(learning.impute_performance_index(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in rows], query_duckdb(data_dir, roles_sql).fetchall()
    )
    assert all(0 <= row[5] <= 100 for row in rows)


def test_imputation_halves_mean_baseline_error(spark, medium_tables):
    pdf = learning.impute_performance_index(spark, medium_tables).toPandas()
    test_pdf = pdf[pdf.role == "test"]
    train_mean = pdf[pdf.role == "train"].reported_index.mean()
    mae = (test_pdf.estimated_index - test_pdf.reported_index).abs().mean()
    assert len(test_pdf) > 500
    assert mae < 0.5 * (train_mean - test_pdf.reported_index).abs().mean()


@pytest.mark.parametrize(("months", "estimate"), [(3, None), (4, 70.0)])
def test_imputation_with_zero_or_one_training_row(spark, months, estimate):
    rows = [
        (date(2019, month + 1, 1), 70.0 + month, *[None] * 11)
        for month in range(months)
    ]
    pivoted_df = spark.createDataFrame(rows, f"period date, {RAW_METRICS_SCHEMA}")
    imputed_df = regression.impute_index(pivoted_df)
    assert {row.estimated_index for row in imputed_df.collect()} == {estimate}


def test_forecast_covers_every_recent_month_with_history(spark, data_dir):
    recent_months_sql = f"""
        WITH {rate_changes_sql()}
        SELECT period, group_name, mean_rate, previous_mean FROM changes
        QUALIFY dense_rank() OVER (ORDER BY period DESC) <= 6 AND previous_period IS NOT NULL
    """
    rows = collect_rows(learning.forecast_answer_rate(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows], query_duckdb(data_dir, recent_months_sql).fetchall()
    )
    assert all(0 <= row[4] <= 100 for row in rows)


def test_forecast_beats_previous_month_baseline(spark, medium_tables):
    pdf = learning.forecast_answer_rate(spark, medium_tables).toPandas()
    forecast_error = np.linalg.norm(pdf.forecast_rate - pdf.actual_rate)
    baseline_error = np.linalg.norm(pdf.previous_rate - pdf.actual_rate)
    assert len(pdf) > 500
    assert forecast_error < 0.9 * baseline_error


def test_forecast_has_no_leakage_from_current_or_future_months(spark, given_tables):
    means_df = trends.group_means(read_star(spark, str(given_tables / "sf0.001")))
    is_masked = F.col("period") >= date(2016, 10, 1)
    masked_df = means_df.withColumn(
        "mean_rate", F.when(is_masked, 1.0).otherwise(F.col("mean_rate"))
    )
    before, after = (
        collect_rows(
            regression.forecast_rates(df)
            .where("period <= '2016-10-01'")
            .drop("actual_rate")
        )
        for df in (means_df, masked_df)
    )
    assert before
    assert_same_rows(after, before)


def assert_valid_segments(pdf):
    """Validate segment numbering and assignments, and return the fraction of variance unexplained."""
    points = (
        (pdf[FEATURE_COLUMNS] - pdf[FEATURE_COLUMNS].mean())
        / pdf[FEATURE_COLUMNS].std(ddof=0)
    ).fillna(0)
    centroids = points.groupby(pdf.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert list(centroids.index) == list(
        range(1, min(4, len(points.drop_duplicates())) + 1)
    )
    assert pdf.groupby("segment").mean_index.mean().is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    return assigned_sq_distances.sum() / max((points**2).to_numpy().sum(), 1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, given_tables, scale):
    data_dir = str(given_tables / scale)
    means_sql = """
        FROM (
            SELECT group_id, avg(performance_index), avg(complaint_index), avg(reopen_rate),
                avg(answered_5d_rate)
            FROM fact_performance JOIN dim_group USING (group_id) GROUP BY ALL
        ) WHERE COLUMNS(*) IS NOT NULL
    """
    result_df = learning.segment_groups(spark, data_dir)
    assert_same_rows(
        result_df.drop("segment"), query_duckdb(data_dir, means_sql).fetchall()
    )
    assert assert_valid_segments(result_df.toPandas()) <= 0.4


@pytest.mark.parametrize(
    "indexes", [[], [5], [5, 5, 9], [1, 2, 3, 1000], [1] * 50 + [2, 3, 1000]]
)
def test_segmentation_handles_few_distinct_feature_vectors(spark, indexes):
    schema = ", ".join(
        ["group_id bigint", *(f"{feature} double" for feature in FEATURE_COLUMNS)]
    )
    rows = [
        (group_id, float(index), 1.0, 2.0, 3.0)
        for group_id, index in enumerate(indexes)
    ]
    result_pdf = segments.segment(spark.createDataFrame(rows, schema)).toPandas()
    assert len(result_pdf) == len(indexes)
    assert not indexes or assert_valid_segments(result_pdf) < 1e-9


def write_market_with_renames(folder, num_companies=240):
    """Write synthetic market tables with company entries, exits, misspellings and renames."""
    rng = random.Random(11)
    names, company_ids, facts = [], [], []
    for company_id in range(num_companies):
        name = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=9)) + " NET"
        new_name = {0: name[1:], 1: name.title(), 2: name[::-1]}.get(company_id % 8)
        spellings = [name, new_name] if new_name else [name]
        first_group_id, change_month = len(names) + 1, rng.randint(10, 20)
        names += spellings
        company_ids += [company_id] * len(spellings)
        start_month = rng.choice([1, rng.randint(1, 8)])
        months = range(start_month, rng.choice([31, rng.randint(22, 30)]))
        if company_id % 8 in (3, 4):
            months = (
                range(1, change_month)
                if company_id % 8 == 3
                else range(change_month, 31)
            )
        rate, complaint_index = rng.uniform(50, 95), rng.uniform(2, 12)
        for area in rng.sample(range(12), rng.randint(1, 3)):
            active_lines = 10 ** rng.uniform(2.5, 5)
            facts += [
                {
                    "group_id": first_group_id
                    + (bool(new_name) and month >= change_month),
                    "month_id": month,
                    "area_id": area,
                    "active_lines": int(
                        active_lines * rng.gauss(1 + month / 200, 0.01)
                    ),
                    "answered_5d_rate": round(rng.gauss(rate, 2), 2),
                    "complaint_index": round(complaint_index * rng.gauss(1, 0.1), 2),
                }
                for month in months
            ]
    tables = {
        "dim_month": samples.month_rows(
            *((2015 + n // 12, n % 12 + 1) for n in range(30))
        ),
        "dim_group": samples.group_rows(*names),
        "fact_performance": samples.fact_rows(*facts),
    }
    return samples.write_tables(folder, **tables), dict(enumerate(company_ids, 1))


def test_linkage_finds_misspelled_and_renamed_companies(spark, tmp_path):
    def get_linked_pairs(labels):
        return {
            (a, b) for a, b in combinations(sorted(labels), 2) if labels[a] == labels[b]
        }

    data_dir, true_labels = write_market_with_renames(tmp_path)
    star = read_star(spark, data_dir)
    companies_df = linkage.link_companies(star)
    predicted_pairs = get_linked_pairs(
        dict(collect_rows(companies_df.select("group_id", "company_id")))
    )
    true_pairs = get_linked_pairs(true_labels)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)

    gaps_pdf = learning.company_peer_gaps(spark, data_dir).toPandas()
    assert gaps_pdf.facts.sum() == star.facts.count()
    assert (
        gaps_pdf.change_pct.isna().sum()
        == companies_df.select("company_id").distinct().count()
    )


def build_group_facts(group_id, months, active_lines, rate=80, areas=(1, 2, 3)):
    metrics = {
        "active_lines": active_lines,
        "answered_5d_rate": rate,
        "complaint_index": rate / 20,
    }
    keys = (
        {"group_id": group_id, "month_id": m, "area_id": a}
        for m in months
        for a in areas
    )
    return [key | metrics for key in keys]


def write_small_market(folder, names, facts):
    return samples.write_tables(
        folder,
        dim_month=samples.month_rows(*((2015, month) for month in range(1, 13))),
        dim_group=samples.group_rows(*names),
        fact_performance=samples.fact_rows(*facts),
    )


def test_linkage_finds_renames_despite_unrelated_groups_missing_months_and_unused_names(
    spark, tmp_path
):
    names = ["VELHA", "NOVA LINHA", "OUTRA EMPRESA", "PRIMEIRA", "SEGUNDO NOME"]
    names += ["Acme Sul", "ACME SUL", "ACMÉ SUL"]
    first_half = range(1, 7)
    second_half = range(7, 13)
    facts = (
        build_group_facts(1, first_half, 1000)
        + build_group_facts(2, second_half, 1020)
        + build_group_facts(3, first_half, 1010, rate=40)
    )
    facts += build_group_facts(4, range(1, 6), 90_000) + build_group_facts(
        5, second_half, 91_000
    )
    facts += build_group_facts(7, range(1, 3), 10) + build_group_facts(
        8, range(10, 13), 10
    )
    linked_df = learning.link_renamed_groups(
        spark, write_small_market(tmp_path, names, facts)
    )
    company_ids = [row.company_id for row in linked_df.orderBy("group_id").collect()]
    assert company_ids == [1, 1, 3, 4, 4, 6, 7, 7]


def test_monthly_change_is_computed_across_company_rename(spark, tmp_path):
    facts = build_group_facts(1, [1], 1000, 80) + build_group_facts(2, [2], 1000, 81)
    facts += build_group_facts(3, [1], 50, 50) + build_group_facts(3, [2], 50, 55)
    gaps_df = learning.company_peer_gaps(
        spark, write_small_market(tmp_path, ["VELHA", "NOVA LINHA", "RIVAL"], facts)
    )
    january = date(2015, 1, 1)
    february = date(2015, 2, 1)
    expected = [(january, name, 3, None, None, None) for name in ("VELHA", "RIVAL")]
    expected.append((february, "VELHA", 3, 1.25, 5.625, 4.375))
    expected.append((february, "RIVAL", 3, 10.0, 5.625, -4.375))
    assert_same_rows(gaps_df, expected)


def test_linkage_assigns_each_group_to_one_company(spark, data_dir):
    rows = learning.link_renamed_groups(spark, data_dir).collect()
    names = dict(query_duckdb(data_dir, "FROM dim_group").fetchall())
    assert sorted(row[:2] for row in rows) == sorted(names.items())
    for row in rows:
        group_ids = [
            other.group_id for other in rows if other.company_id == row.company_id
        ]
        assert (row.company_id, row.members) == (min(group_ids), len(group_ids))
        assert row.company_name == names[row.company_id]
