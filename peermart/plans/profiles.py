"""Fact profiling jobs: distributions, completeness, totals and market concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.operators import statistics, summaries
from peermart.scratch import output_folder
from peermart.sources.folders import write_table
from peermart.sources.tables import read_star


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and distribution of each metric per service and month."""
    return statistics.metric_profiles(read_star(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each metric for benchmarking groups."""
    return statistics.metric_quantiles(read_star(spark, data_dir))


def approx_reporting_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct groups per service by month, year and overall from stored monthly sketches."""
    sketches = summaries.group_sketches(read_star(spark, data_dir))
    stored_sketches = write_table(
        sketches, output_folder(spark, output, "group-sketches")
    )
    return summaries.estimate_groups(stored_sketches)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months with no answer rate per group, service and area."""
    return statistics.find_reporting_gaps(read_star(spark, data_dir))


def rolling_answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled answer rate per group and area over a rolling 12-calendar-month window."""
    return statistics.pooled_answer_rates(read_star(spark, data_dir))


def complaint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up complaint totals and rates per 1,000 lines by time period and service."""
    return statistics.complaint_totals(read_star(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market leader, its share and market concentration per service, area and month."""
    return statistics.market_shares(read_star(spark, data_dir))
