"""Test relational database exports using an embedded, in-process database."""

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from peermart.model import FACTS, MART_TABLES, REPORT_VIEW
from peermart.sources.database import (
    Database,
    declare,
    embedded_database,
    export_star,
)
from peermart.sources.tables import read_star
from tests import samples
from tests.support import assert_same_rows


@pytest.fixture
def star(spark, tmp_path):
    facts = [
        {"month_id": 1, "group_id": group_id, "reopen_rate": 0.5}
        for group_id in (1, 2, None, 9)
    ]
    data_dir = samples.write_tables(
        tmp_path,
        dim_month=samples.month_rows((2019, 1)),
        dim_service=samples.service_rows("SMP"),
        dim_group=samples.group_rows("Conexão", "Conexão ", "L" * 5000),
        fact_performance=samples.fact_rows(*facts),
    )
    return read_star(spark, data_dir)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.mark.parametrize("blank", ["url", "user", "password"])
def test_rejects_empty_settings(blank):
    # Dummy settings; no connection is opened.
    settings = {"url": "jdbc:none", "user": "someone", "password": "not-a-secret"}
    assert settings["password"] not in repr(Database(**settings))
    with pytest.raises(ValueError, match=blank):
        Database(**settings | {blank: ""})


def test_retried_writes_do_not_create_duplicates(spark, star, database, monkeypatch):
    original_append = Database.append
    monkeypatch.setattr(
        Database,
        "append",
        lambda *args: [original_append(*args), original_append(*args)],
    )
    rejected_df = export_star(star, database)
    assert_same_rows(rejected_df, star.facts.filter("fact_id > 2"))
    expected_star = star._replace(facts=star.facts.filter("fact_id <= 2"))
    for exported_df, expected_df in zip(database.star(spark), expected_star):
        assert_same_rows(exported_df, expected_df)


@pytest.mark.parametrize(
    "ids", ["1, 1, 1, 1", "5, 1, 1, 9", "5, 9, 1, 1", "5, 1, NULL, 1"]
)
def test_database_enforces_key_constraints(spark, star, database, ids):
    export_star(star, database)
    columns = ", ".join(f'"{column}"' for column in FACTS.columns[:5])
    insert_sql = f"INSERT INTO {FACTS.name} ({columns}) VALUES ({{}}, 1)"
    database.execute(spark, [insert_sql.format("6, 1, 1, 1")])
    with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
        database.execute(spark, [insert_sql.format(ids)])


def test_export_to_non_empty_database_fails_without_changes(spark, star, database):
    export_star(star, database)
    with pytest.raises(ValueError, match="already exists"):
        export_star(star, database)
    assert database.read(spark, FACTS).count() == 2


@pytest.mark.parametrize("declared_first", [False, True])
def test_periods_and_service_names_are_unique(spark, star, database, declared_first):
    if declared_first:
        declare(spark, database)
    export_star(star, database)
    assert database.table_names(spark) == {
        REPORT_VIEW,
        *(table.name for table in MART_TABLES),
    }
    service_insert = 'INSERT INTO dim_service ("service_id", "service") VALUES '
    group_insert = "INSERT INTO dim_group VALUES (7, 'Conexão')"
    database.execute(spark, [service_insert + "(2, 'SMP ')", group_insert])
    month_insert = "INSERT INTO dim_month VALUES (2, 2019, 1, '2019-01-01')"
    for duplicate_insert in (service_insert + "(3, 'SMP')", month_insert):
        with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
            database.execute(spark, [duplicate_insert])


def test_reads_connection_settings_from_session_config(spark, configure):
    assert Database.of_session(spark) is None
    # Dummy settings; no connection is opened.
    settings = {
        "url": "jdbc:none",
        "user": "someone",
        "password": "none",
        "connections": "40",
    }
    configure(
        {f"spark.peermart.database.{key}": value for key, value in settings.items()}
    )
    assert Database.of_session(spark).connections == 40
