"""Version history of observations across deliveries, and how restatements affect the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.functions.numbers import finite_or_null
from peermart.model import HEADLINE_METRIC, METRIC_NAMES, REPORT_METRIC
from peermart.operators import staging, trends
from peermart.operators.ordering import GroupOrder, latest

OBSERVATION_KEYS = ("service_key", "group_key", "area_id", "period")


def prepare_observations(staged: DataFrame) -> DataFrame:
    """Return well-formed rows with their observation keys, setting NaN and infinities to null."""
    metrics = [finite_or_null(F.col(name)).alias(name) for name in METRIC_NAMES]
    return staging.well_formed_rows(staged).select(
        *OBSERVATION_KEYS, "row_id", "staged_at", *metrics
    )


def version_history(
    staged: DataFrame, metrics: Sequence[str] = (HEADLINE_METRIC, REPORT_METRIC)
) -> DataFrame:
    """Build an SCD Type 2 history of each observation, with ``metrics`` and validity intervals.

    A delivery that leaves all twelve metrics unchanged does not create a version. Ties on
    staged_at are resolved by keeping the highest row_id.
    """
    rows = prepare_observations(staged).select(
        *OBSERVATION_KEYS,
        "row_id",
        "staged_at",
        F.struct(*METRIC_NAMES).alias("metrics"),
    )
    version_order = GroupOrder.of(rows, OBSERVATION_KEYS, ["staged_at"])
    deliveries = latest(rows, [*OBSERVATION_KEYS, "staged_at"], ["row_id"])
    changed_rows = (
        version_order.with_neighbour(deliveries, "metrics", -1, "previous")
        .filter("metrics IS DISTINCT FROM previous")
        .select(
            *OBSERVATION_KEYS,
            "row_id",
            "staged_at",
            *(f"metrics.{name}" for name in metrics),
        )
    )
    intervals = version_order.with_neighbour(changed_rows, "staged_at", 1, "valid_to")
    return version_order.with_position(intervals, "version").select(
        *OBSERVATION_KEYS,
        "version",
        "row_id",
        *metrics,
        F.col("staged_at").alias("valid_from"),
        "valid_to",
    )


def market_change_by_version(
    staged: DataFrame, metric: str = REPORT_METRIC
) -> DataFrame:
    """Compute the mean market change per period for the first and latest versions of the data."""
    version = F.struct("staged_at", "row_id")
    means = (
        prepare_observations(staged)
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.min_by(metric, version).alias("first"),
            F.max_by(metric, version).alias("latest"),
        )
        .groupBy(F.col("group_key").alias("group_name"), "period")
        .agg(F.avg("first").alias("first"), F.avg("latest").alias("latest"))
        .unpivot(["group_name", "period"], ["first", "latest"], "edition", "mean_rate")
    )
    # Partition by has_mean so that months with a null mean stay in the result but are never used
    # as the previous month of one that has a mean.
    changes = trends.with_changes(
        means.withColumn("has_mean", F.isnotnull("mean_rate")),
        by=["edition", "has_mean"],
    )
    return changes.groupBy("period").agg(
        F.expr("avg(change_pct) FILTER (WHERE edition = 'first') AS first_change"),
        F.expr("avg(change_pct) FILTER (WHERE edition = 'latest') AS latest_change"),
        F.expr("count(change_pct) FILTER (WHERE edition = 'first') AS first_groups"),
        F.expr("count(change_pct) FILTER (WHERE edition = 'latest') AS latest_groups"),
    )
