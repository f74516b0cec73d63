"""Test helpers for comparing rows and querying Parquet tables with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from peermart.sources.tables import SCHEMAS, table_path


def query_duckdb(data_dir, sql, tables=SCHEMAS):
    connection = duckdb.connect()
    for name in tables:
        path = Path(table_path(data_dir, name))
        parquet_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{parquet_path}')")
    return connection.sql(sql)


def read_table_rows(data_dir, table_name):
    """Return the rows of an input table as dictionaries."""
    table = query_duckdb(data_dir, f"FROM {table_name}")
    return [dict(zip(table.columns, row)) for row in table.fetchall()]


def collect_rows(result):
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert multiset equality, allowing floats to differ by `tolerance` or by rounding error."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return a == b and type(a) is type(b)


def get_file_sizes(folder):
    """Recursively map each file in a local directory to its size in bytes."""
    root = Path(str(folder).removeprefix("file:"))
    return {path: path.stat().st_size for path in root.rglob("*") if path.is_file()}
