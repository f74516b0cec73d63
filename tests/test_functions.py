"""Test column expressions on edge cases and against a Python reference on random values."""

import math
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from peermart.functions import numbers, periods, text
from peermart.model import METRICS, RAW_METRICS_SCHEMA
from tests import brute_force
from tests.support import collect_rows


def assert_maps(spark, column_fn, expected):
    input_df = spark.createDataFrame([(value,) for value in expected], "text string")
    assert (
        dict(collect_rows(input_df.select("text", column_fn(F.col("text")))))
        == expected
    )


def test_parse_number_is_strict(spark):
    valid = {
        "85": 85.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2E+3": 1200.0,
        "1e-999": 0.0,
    }
    invalid = (
        "85,5",
        "85%",
        "-",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1_0",
        "1e999",
        "5\n",
        ".",
        "",
    )
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys((*invalid, None)))


def test_parse_local_number(spark):
    valid = {
        "1.234,5": 1234.5,
        " 85,5 % ": 85.5,
        "-1.234.567": -1234567.0,
        "1.234%": 1.234,
    }
    invalid = ("12.34,5", "85%%", ",5", "5,", "1,2,3", "%", "9" * 400 + ",5")
    assert_maps(spark, numbers.parse_local_number, valid | dict.fromkeys(invalid))


def test_parse_month_header(spark):
    valid = {
        "2018-03": date(2018, 3, 1),
        "2018-3": date(2018, 3, 1),
        "0001-12": date(1, 12, 1),
    }
    invalid = (
        "2018-13",
        "2018-00",
        "0000-01",
        " 2018-03",
        "2018-03\n",
        "2018-03-01",
        "18-03",
    )
    assert_maps(spark, periods.parse_month_header, valid | dict.fromkeys(invalid))


def test_fold_name_normalizes_case_accents_and_spacing(spark):
    spellings = ("CONEXÃO SUL", "Conexa\u0303o\u00a0 Sul", "\u00a0conexao  sul ")
    expected = dict.fromkeys(spellings, "conexao sul") | {"Ø\tﬁ": "ø\tﬁ", None: None}
    assert_maps(spark, text.fold_name, expected)


def test_rounding_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 10))}5e-5") for _ in range(2000)
    ]
    edge_cases = [
        2.5,
        1.00005,
        999999.99995,
        999999.99994,
        1e15 - 0.5,
        1e15,
        1e300,
        0.0,
        math.inf,
    ]
    adjacent = [
        math.nextafter(value, target)
        for value in edge_cases + ties[:200]
        for target in (0, math.inf)
    ]
    values = [
        sign * value for value in ties + edge_cases + adjacent for sign in (1, -1)
    ]
    values += [math.nan, None]
    raw_df = spark.createDataFrame(
        [(value,) * len(METRICS) for value in values], RAW_METRICS_SCHEMA
    )
    overflow_cols = (numbers.overflowing_metrics(), numbers.any_metric_overflows())
    rows = raw_df.select(*numbers.cast_metrics(), *overflow_cols).collect()
    for value, row in zip(values, rows, strict=True):
        expected, overflowed = [], []
        for metric in METRICS:
            try:
                expected.append(brute_force.to_mart_type(value, metric))
            except OverflowError:
                expected.append(None)
                overflowed.append(metric.name)
        assert tuple(row) == (
            *expected,
            ",".join(overflowed) or None,
            bool(overflowed),
        ), value
    assert brute_force.to_mart_type(1.00005, METRICS[0]) == Decimal("1.0001")


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    cases = [
        ("%a" * 40 + "%b", "a" * 5000),
        ("%a" * 40, "a" * 5000),
        ("x\\_" * 9000, "x_" * 9000),
    ]
    df = spark.createDataFrame(cases, "pattern string, name string")
    result_df = df.select(F.rlike("name", text.pattern_regex(F.col("pattern"))))
    assert collect_rows(result_df) == [(False,), (True,), (True,)]


def test_sql_quoting(spark):
    unescaped = "D'OESTE \\ `x`"
    row = spark.sql(
        f"SELECT {text.sql_string_literal(unescaped)} AS {text.sql_name(unescaped)}"
    ).first()
    assert row.asDict() == {unescaped: unescaped}
