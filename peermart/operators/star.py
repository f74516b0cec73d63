"""Join facts to their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.model import GRAIN_KEYS, METRIC_NAMES, StarSchema
from peermart.operators.joins import foreign_key_join, lookup_join, small_lookup_join

NAMED_FACT_COLUMNS = ("period", "service", "group_name", "area_id", *METRIC_NAMES)


def with_month(rows: DataFrame, months: DataFrame, how: str = "inner") -> DataFrame:
    """Add period, year and month. The dimension has only one row per month, so it is broadcast."""
    return rows.join(F.broadcast(months), "month_id", how)


def with_service(rows: DataFrame, services: DataFrame, how: str = "inner") -> DataFrame:
    return small_lookup_join(rows, services, ["service_id"], how)


def with_group_name(
    rows: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add group_name. The dimension grows with the data, and the join key may be heavily skewed."""
    return lookup_join(rows, groups, ["group_id"], how)


def join_dimensions(rows: DataFrame, star: StarSchema, how: str = "inner") -> DataFrame:
    """Join rows to the month, service and group dimensions on their foreign keys."""
    month_joined = with_month(rows, star.months, how)
    return with_group_name(
        with_service(month_joined, star.services, how), star.groups, how
    )


def filter_known_members(rows: DataFrame, star: StarSchema) -> DataFrame:
    """Keep rows whose month, service and group all exist in the dimensions. Adds no columns."""
    month_matched = with_month(rows, star.months, "left_semi")
    service_matched = with_service(month_matched, star.services, "left_semi")
    return foreign_key_join(service_matched, star.groups, "group_id", "left_semi")


def named_facts(star: StarSchema, after_fact_id: int | None = None) -> DataFrame:
    """Return facts with names in place of ids, optionally only those after ``after_fact_id``."""
    facts = star.facts
    if after_fact_id is not None:
        facts = facts.filter(F.col("fact_id") > after_fact_id)
    return join_dimensions(facts, star).select(*NAMED_FACT_COLUMNS)


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Denormalize the facts used in the report. Month and group must match; service is optional."""
    joined = with_group_name(with_month(star.facts, star.months), star.groups)
    return with_service(joined, star.services, "left").select(
        "fact_id",
        "period",
        "year",
        "month",
        "service",
        "group_name",
        "area_id",
        *METRIC_NAMES,
    )


def latest_facts(facts: DataFrame, metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Return the last loaded fact for each grain key, including nulls.

    Fact ids are unique, so applying ``max_by`` per column takes all values from the same row.
    Unlike ``max_by`` on a struct, this runs as a hash aggregate.
    """
    agg_exprs = [F.expr(f"max_by({metric}, fact_id) AS {metric}") for metric in metrics]
    return facts.groupBy(*GRAIN_KEYS).agg(F.max("fact_id").alias("fact_id"), *agg_exprs)


def facts_per_group(facts: DataFrame, count_column: str = "facts") -> DataFrame:
    return facts.groupBy("group_id").agg(F.count("*").alias(count_column))


def max_id(rows: DataFrame, id_column: str) -> int:
    """Return the highest id in use, or 0 if the table is empty."""
    return rows.agg(F.max(id_column)).first()[0] or 0
