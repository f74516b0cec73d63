"""Jobs that fit statistical and machine learning models to the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.models import effects, linkage, regression, segments
from peermart.operators import reshape, trends
from peermart.sources.tables import read_sheets, read_star


def group_and_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected rate per group and month as a group effect plus a month effect."""
    return effects.expected_rates(trends.group_means(read_star(spark, data_dir)))


def impute_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the performance index from the other metrics, including rows where it is missing."""
    source = read_sheets(spark, data_dir)
    pivoted = reshape.pivot_metrics(source.wide_rows(), source.labels, ["sheet_id"])
    return regression.impute_index(
        pivoted.filter(reshape.count_non_null_metrics() > 0)
    ).select(
        "sheet_id", "period", "group_name", "role", "reported_index", "estimated_index"
    )


def forecast_answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group's answer rate one month ahead, backtesting on the last six months."""
    return regression.forecast_rates(trends.group_means(read_star(spark, data_dir)))


def segment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups into four segments by service quality."""
    return segments.segment(segments.quality_profiles(read_star(spark, data_dir)))


def link_renamed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each dimension member to a company based on names, markets and metric continuity."""
    return linkage.link_companies(read_star(spark, data_dir))


def company_peer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly changes and gaps per linked company, keeping series intact across renames."""
    star = read_star(spark, data_dir)
    means = trends.group_means(
        linkage.relabel_by_company(star, linkage.link_companies(star))
    )
    return trends.with_market_gap(trends.with_changes(means)).selectExpr(
        "period",
        "group_name AS company_name",
        "facts",
        "change_pct",
        "mean_change",
        "gap",
    )
