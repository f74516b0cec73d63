"""The peer report and related jobs that compare each group's monthly change with the market's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peermart.functions.text import sql_name
from peermart.model import MART_TABLES, PEERS, REPORT_METRIC
from peermart.operators import comparisons, restatements, trends
from peermart.sources.mart import REPORT_VIEW
from peermart.sources.tables import read_star, read_table, table_path


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.with_changes(trends.group_means(read_star(spark, data_dir)))


def peer_change_report(
    spark: SparkSession,
    data_dir: str,
    metric: str = REPORT_METRIC,
    peers: Sequence[str] = PEERS,
) -> DataFrame:
    """Report the market's mean change in a metric and each peer's gap to it, per month.

    The report is registered as a temporary view that lists the tables' files on every read.
    """
    tables = {
        t.name: f"parquet.{sql_name(table_path(data_dir, t.name))}" for t in MART_TABLES
    }
    query = trends.peer_report_query(tables, metric, peers)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {REPORT_VIEW} AS {query}")
    return spark.table(REPORT_VIEW)


def group_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's monthly mean rate and the change from its previous observed month."""
    return _changes(spark, data_dir)


def peer_gap_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every group's change, the market's mean change and the gap in long format."""
    return trends.with_market_gap(_changes(spark, data_dir)).select(
        "period", "group_name", "change_pct", "mean_change", "groups_compared", "gap"
    )


def peer_report_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peer report for each of the twelve metrics."""
    return trends.peer_report(
        trends.changes_per_metric(read_star(spark, data_dir)), by=["metric"]
    )


def peer_report_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peer report, treating each service as a separate market."""
    star = read_star(spark, data_dir)
    market_keys = ["service_id"]
    report = trends.peer_report(
        trends.with_changes(trends.group_means(star, by=market_keys), market_keys),
        by=market_keys,
    )
    return star.services.join(report, market_keys).drop(*market_keys)


def peer_gap_within_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's change with the mean change of its competitors in the same area."""
    return comparisons.gaps_within_area(read_star(spark, data_dir))


def peer_gap_largest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peer report using each year's eight largest groups as the peers."""
    return comparisons.gaps_of_largest_groups(read_star(spark, data_dir))


def weighted_peer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer gaps weighted by active lines, so small groups do not skew the market mean."""
    return comparisons.weighted_gaps(
        comparisons.weighted_means(read_star(spark, data_dir))
    )


def market_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the weighted market rate's monthly change into rate, mix, entry and exit effects."""
    return comparisons.decompose_market_change(
        comparisons.weighted_means(read_star(spark, data_dir))
    )


def peer_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each peer's stored name variants and count the facts its report column misses."""
    return comparisons.peer_spellings(read_star(spark, data_dir))


def restatement_effect_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market's mean change between the first and latest versions of staged metrics."""
    return restatements.market_change_by_version(
        read_table(spark, data_dir, "staged_metrics")
    )


def top_movers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five groups by increase and the top five by decrease in each month."""
    return comparisons.top_movers(_changes(spark, data_dir))


def below_market_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more months in which a group's change was below the market's."""
    return comparisons.underperformance_streaks(
        trends.with_market_gap(_changes(spark, data_dir))
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's year-over-year rate change and its gap to the market's change."""
    return comparisons.year_over_year(trends.group_means(read_star(spark, data_dir)))


def change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier changes relative to the market median, which may indicate reporting errors."""
    return comparisons.find_outlier_changes(_changes(spark, data_dir))
