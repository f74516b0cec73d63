"""Compute exact medians for groups of any size.

Spark's built-in ``median`` collects a group's values in one task's memory. To avoid that, each pass
here builds a histogram per group and narrows the search to the bin that contains the median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermart.operators.joins import lookup_join
from peermart.scratch import materialize, materialize_with_count

# Each pass narrows a search interval by this factor. Fewer bins mean less data to shuffle.
HISTOGRAM_BINS = 512

# Once a search interval has at most this many values, a single task sorts them.
SORTED_VALUES = 100_000


def aggregate_with_median(
    values: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the given aggregates per key, plus value_count, min_value, max_value and median_value.

    ``values`` must have non-null keys and a double column ``value`` that is finite or null. It is
    scanned once per pass, so it should be a stored table or cheap to recompute.
    """
    base_aggregates = (
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = materialize(
        values.groupBy(*keys).agg(*base_aggregates, *aggregates), "summary"
    )
    intervals = summary.filter("value_count > 0").selectExpr(
        *keys,
        "min_value AS low",
        "max_value AS high",
        "value_count AS remaining",
        "(value_count + 1) DIV 2 AS lower_rank",
        "(value_count + 2) DIV 2 AS upper_rank",
    )
    medians = None
    while True:
        narrowed = _narrow_intervals(values.select(*keys, "value"), intervals, keys)
        narrowed, n_unresolved = materialize_with_count(
            narrowed, "median", "median_value IS NULL"
        )
        resolved = narrowed.filter("median_value IS NOT NULL").select(
            *keys, "median_value"
        )
        medians = resolved if medians is None else medians.unionByName(resolved)
        if not n_unresolved:
            return summary.join(medians, list(keys), "left")
        intervals = narrowed.filter("median_value IS NULL")


def _narrow_intervals(
    values: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each search interval to the bin with the middle ranks, rebasing them to its start.

    The median is known once that bin has a single distinct value, or the two ranks fall in
    different bins: they are then the maximum of the lower bin and the minimum of the upper bin.
    """
    bin_expr = F.expr(
        f"if(remaining <= {SORTED_VALUES} OR low = high, value,"
        f" floor((value - low) / (high - low) * {HISTOGRAM_BINS}))"
    )
    histogram = (
        lookup_join(values, intervals, keys)
        .filter("value >= low AND value <= high")
        .groupBy(*keys, "lower_rank", "upper_rank", bin_expr.alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_resolved = (F.count("*") == 2) | (F.min("low") == F.max("high"))
    return (
        histogram.withColumn(
            "below", F.sum("size").over(cumulative_window) - F.col("size")
        )
        .filter("below < upper_rank AND below + size >= lower_rank")
        .groupBy(*keys)
        .agg(
            F.when(is_resolved, (F.min("high") + F.max("low")) / 2).alias(
                "median_value"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("size").alias("remaining"),
            F.expr("max(lower_rank - below) AS lower_rank"),
            F.expr("max(upper_rank - below) AS upper_rank"),
        )
    )
