"""Persisted aggregates that can be updated incrementally without rescanning existing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.functions.periods import month_label, year_label
from peermart.model import REPORT_METRIC, StarSchema
from peermart.operators import trends
from peermart.operators.star import with_month, with_service
from peermart.sources.keyed_table import KeyedTable

# 2^14 registers take 16 kB at most, and give a standard error of 0.8%.
_SKETCH_BITS = 14


class MonthlyMeans:
    """Each group's monthly mean of a metric, stored as an exact sum and a count."""

    _KEYS = ["period", "group_name"]
    _SCHEMA = "period date, group_name string, facts bigint, new_facts bigint, total decimal(38,4)"

    def __init__(self, spark: SparkSession, folder: str, metric: str = REPORT_METRIC):
        self._table = KeyedTable(spark, folder, self._SCHEMA, self._KEYS)
        self._metric = metric

    def build(self, star: StarSchema) -> None:
        """Build the initial summary from all facts in the mart."""
        self._store(
            trends.group_totals(star, self._metric).withColumn("new_facts", F.lit(0)), 0
        )

    def refresh(self, increment: StarSchema, number: int) -> None:
        """Merge in new facts. Refreshes are numbered from 1; rerunning the latest is idempotent."""
        new_totals = trends.group_totals(increment, self._metric).withColumn(
            "new_facts", F.col("facts")
        )
        existing_totals = self._table.read(before=number).join(
            new_totals, self._KEYS, "left_semi"
        )
        sum_exprs = [
            F.sum(column).alias(column) for column in ("facts", "new_facts", "total")
        ]
        self._store(
            existing_totals.unionByName(new_totals)
            .groupBy(*self._KEYS)
            .agg(*sum_exprs),
            number,
        )

    def read(self) -> DataFrame:
        """Return period, group_name, facts, new_facts (those added by refreshes) and mean_rate."""
        return trends.with_mean(self._table.read())

    def _store(self, totals: DataFrame, number: int) -> None:
        value_exprs = (
            "facts",
            "bigint(new_facts) AS new_facts",
            "cast(total AS decimal(38,4)) AS total",
        )
        self._table.upsert(totals.selectExpr(*self._KEYS, *value_exprs), number)


def group_sketches(star: StarSchema) -> DataFrame:
    """Compute the fact count and a HyperLogLog sketch of group ids per service and month."""
    sketch = F.hll_sketch_agg("group_id", _SKETCH_BITS)
    sketches = (
        star.facts.filter("group_id IS NOT NULL")
        .groupBy("month_id", "service_id")
        .agg(F.count("*").alias("facts"), sketch.alias("sketch"))
    )
    enriched = with_service(with_month(sketches, star.months), star.services)
    return enriched.select("service", "period", "facts", "sketch")


def estimate_groups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct groups per service by month, year and overall, using only the sketches."""
    spans = F.explode(F.array(month_label(), year_label(), F.lit("all")))
    merged = (
        sketches.withColumn("span", spans)
        .groupBy("service", "span")
        .agg(F.sum("facts").alias("facts"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select("service", "span", "facts", estimate.alias("group_estimate"))
