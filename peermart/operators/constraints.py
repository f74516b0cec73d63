"""Database-style integrity constraint checks for file-based tables.

Each ``check_*`` returns one row per violation: rule, table_name, column_name and record_id.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.functions.periods import month_label
from peermart.model import (
    DIMENSIONS,
    FACTS,
    GROUPS,
    MART_TABLES,
    MAX_GROUP_LENGTH,
    MAX_SERVICE_LENGTH,
    MONTHS,
    RATE_RULES,
    SERVICES,
    RateRule,
    StarSchema,
    Table,
)
from peermart.operators.joins import fits_broadcast, foreign_key_join, lookup_join
from peermart.scratch import materialize_if_nonempty

_NATURAL_KEYS = {MONTHS: "period", SERVICES: "service", GROUPS: "group_name"}


def _to_violations(
    df: DataFrame, rule: str, table: Table, column_name_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{rule}' AS rule",
        f"'{table.name}' AS table_name",
        f"{column_name_expr} AS column_name",
        f"{table.id_column} AS record_id",
    )


def check_not_null(df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    null_names = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    incomplete = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return _to_violations(
        incomplete, "not_null", table, f"explode(array_compact(array({null_names})))"
    )


def check_unique(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Report every row with a duplicate value in ``column``, including the first occurrence."""
    duplicate_values = df.groupBy(column).count().filter("count > 1")
    if not fits_broadcast(duplicate_values):
        # Spark cannot estimate how few duplicates there are. Materialize to get accurate size stats.
        duplicate_values = materialize_if_nonempty(duplicate_values, "repeated-values")
    duplicate_rows = lookup_join(df, duplicate_values, [column], "left_semi")
    return _to_violations(duplicate_rows, "unique", table, f"'{column}'")


def check_length(
    df: DataFrame, table: Table, column: str, max_length: int
) -> DataFrame:
    return _to_violations(
        df.filter(F.length(column) > max_length), "length", table, f"'{column}'"
    )


def check_foreign_key(
    df: DataFrame, table: Table, column: str, parent_df: DataFrame
) -> DataFrame:
    orphans = foreign_key_join(df, parent_df, column, "left_anti")
    return _to_violations(orphans, "foreign_key", table, f"'{column}'")


def check_mart(star: StarSchema) -> DataFrame:
    """Return all violations of the mart's not-null, unique, length and foreign key constraints."""
    foreign_keys = [table.id_column for table in DIMENSIONS]
    checks = [
        check_not_null(star.facts, FACTS, [FACTS.id_column, *foreign_keys]),
        *(
            check_not_null(star.rows(table), table, table.columns)
            for table in DIMENSIONS
        ),
        *(
            check_unique(star.rows(table), table, table.id_column)
            for table in MART_TABLES
        ),
        *(
            check_unique(star.rows(table), table, key)
            for table, key in _NATURAL_KEYS.items()
        ),
        check_length(star.services, SERVICES, "service", MAX_SERVICE_LENGTH),
        check_length(star.groups, GROUPS, "group_name", MAX_GROUP_LENGTH),
        *(
            check_foreign_key(star.facts, FACTS, t.id_column, star.rows(t))
            for t in DIMENSIONS
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def find_unused_members(star: StarSchema) -> DataFrame:
    """Return the dimension members that no fact references."""
    name_cols = {
        MONTHS: month_label(),
        SERVICES: F.col("service"),
        GROUPS: F.col("group_name"),
    }
    unused = [
        star.rows(table)
        .join(
            star.facts.select(table.id_column).distinct(), table.id_column, "left_anti"
        )
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("member_id"),
            name_col.alias("member_name"),
        )
        for table, name_col in name_cols.items()
    ]
    return reduce(DataFrame.unionByName, unused)


def find_implausible_rates(
    facts: DataFrame,
    rules: Sequence[RateRule] = RATE_RULES,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return published percentages that are out of range or inconsistent with their counts.

    Both sides are multiplied by the denominator to keep the comparison exact in decimal arithmetic.
    """
    stack_args = ", ".join(
        f"'{r.rate}', {r.rate}, {r.numerator}, {r.denominator}" for r in rules
    )
    rates = facts.selectExpr(
        "fact_id",
        f"stack({len(rules)}, {stack_args}) AS (metric, published, numerator, denominator)",
    )
    deviation = F.expr("abs(published * denominator - 100 * numerator)")
    is_mismatch = (F.col("denominator") > 0) & (
        deviation > F.col("denominator") * tolerance
    )
    is_out_of_range = ~F.col("published").between(0, 100)
    problem = F.when(is_out_of_range, "out_of_range").when(is_mismatch, "mismatch")
    expected = F.expr(
        "if(denominator > 0, 100 * double(numerator) / double(denominator), NULL)"
    )
    return rates.select(
        "fact_id",
        "metric",
        problem.alias("problem"),
        "published",
        expected.alias("expected"),
    ).filter("problem IS NOT NULL")
