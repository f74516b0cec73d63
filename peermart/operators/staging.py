"""Validate staged rows, look up their dimension members, and determine which batches can load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.numbers import any_metric_overflows
from peermart.functions.periods import month_start
from peermart.model import MAX_GROUP_LENGTH, MAX_SERVICE_LENGTH, StarSchema
from peermart.operators.joins import KeySkew, lookup_join
from peermart.operators.members import group_matches, with_service_matches
from peermart.operators.patterns import distinct_group_names, pattern_matches
from peermart.scratch import materialize

ARRIVAL_ORDER = ("batch_id", "year", "month", "group_name", "row_id")

_BAD_SERVICE = f"service IS NULL OR length(service) > {MAX_SERVICE_LENGTH}"
_LONG_GROUP = f"length(group_name) > {MAX_GROUP_LENGTH}"

# Reject reasons and their SQL conditions. The first matching reason is recorded.
_REJECT_CONDITIONS = {
    "bad_service": _BAD_SERVICE,
    "ambiguous_service": "service_matches > 1",
    "bad_period": "period IS NULL",
    "no_group": "group_name IS NULL",
    "long_group": _LONG_GROUP,
    "ambiguous_group": "group_matches > 1",
}


def deduplicate_rows(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows. Redelivered rows are exact copies, so a hash aggregate suffices."""
    return staged.distinct()


def with_lookup_keys(staged: DataFrame) -> DataFrame:
    """Add the dimension lookup keys: the period and the lowercased service and group names."""
    return staged.withColumns(
        {
            "period": month_start(F.col("year"), F.col("month")),
            "service_key": F.lower("service"),
            "group_key": F.lower("group_name"),
        }
    )


def is_well_formed() -> Column:
    """Check that a ``with_lookup_keys`` row has a valid period and names that fit the schema."""
    return F.expr(
        f"NOT (period IS NULL OR {_BAD_SERVICE} OR group_name IS NULL OR {_LONG_GROUP})"
    )


def well_formed_rows(staged: DataFrame) -> DataFrame:
    return with_lookup_keys(staged).filter(is_well_formed())


def group_skew(rows: DataFrame) -> KeySkew:
    """Return the group key skew of staged rows, for reuse across all joins in a load."""
    return KeySkew(with_lookup_keys(rows), ["group_key"])


def validate_rows(
    rows: DataFrame,
    stored: StarSchema,
    wildcards: bool = False,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Look up each row's service and group in the stored dimensions, and validate the row.

    Adds the ``with_lookup_keys`` columns; service_id and group_id (null if the member must be
    created); reject_reason (null for accepted rows); and ``overflows`` (true for accepted rows
    with a metric outside the mart's numeric range).

    With ``wildcards``, group names are matched as patterns against the stored names.
    """
    groups = group_matches(stored.groups)
    if wildcards:
        groups = materialize(
            pattern_matches(distinct_group_names(rows), stored.groups), "matches"
        )
    matched = with_service_matches(with_lookup_keys(rows), stored.services)
    matched = lookup_join(matched, groups, ["group_key"], "left", skew)
    return with_validation_results(matched)


def with_validation_results(matched: DataFrame, **extra_conditions: str) -> DataFrame:
    """Add reject_reason and ``overflows``, then drop service_matches and group_matches."""
    conditions = _REJECT_CONDITIONS | extra_conditions
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return (
        matched.withColumn("reject_reason", F.expr(f"CASE {cases} END"))
        .withColumn("overflows", F.isnull("reject_reason") & any_metric_overflows())
        .drop("service_matches", "group_matches")
    )


def batch_outcomes(validated: DataFrame) -> DataFrame:
    """Return the load status and row counts per batch. Any overflowing row fails its batch."""
    counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("rows_staged"),
        F.count("reject_reason").alias("rows_skipped"),
        F.count_if("overflows").alias("rows_overflowing"),
    )
    status = (
        F.when(F.col("rows_overflowing") > 0, "failed")
        .when(F.col("rows_skipped") == F.col("rows_staged"), "empty")
        .otherwise("loaded")
    )
    return counts.select(
        "batch_id",
        status.alias("status"),
        "rows_staged",
        "rows_skipped",
        "rows_overflowing",
        F.expr(
            "if(rows_overflowing > 0, 0, rows_staged - rows_skipped) AS rows_loaded"
        ),
    )
