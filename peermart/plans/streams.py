"""Jobs that replay a full input table through a streaming job, restarting it mid-stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.model import GRAIN_KEYS, METRIC_NAMES, REPORT_METRIC
from peermart.scratch import output_folder
from peermart.sources.tables import read_star, read_table
from peermart.streaming.base import replay
from peermart.streaming.report import LivePeerReport
from peermart.streaming.sheets import FileIngest, SheetPivotJob
from peermart.streaming.staged import DeliveryMonitor, LatestMetricsUpsert


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all source files, appending each tidy row exactly once."""
    catalog = read_table(spark, data_dir, "service_catalog")
    labels = read_table(spark, data_dir, "metric_labels")
    job = FileIngest(
        spark, output_folder(spark, output, "file-ingest"), catalog, labels
    )
    return replay(job, read_table(spark, data_dir, "source_files"), ["file_id"])


def stream_tidy_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the tidy table from sheet rows that arrive out of order."""
    sheets = read_table(spark, data_dir, "sheets")
    labels = read_table(spark, data_dir, "metric_labels")
    job = SheetPivotJob(
        spark, output_folder(spark, output, "sheet-tidying"), sheets, labels
    )
    return replay(
        job, read_table(spark, data_dir, "sheet_rows"), ["sheet_id", "source_row"]
    )


def stream_upsert_latest_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged metrics, keeping the latest record per service, group, area and month."""
    job = LatestMetricsUpsert(spark, output_folder(spark, output, "latest-figures"))
    return replay(job, read_table(spark, data_dir, "staged_metrics"), ["row_id"])


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count delivered, distinct, malformed and late rows per day and service."""
    job = DeliveryMonitor(spark, output_folder(spark, output, "delivery-monitor"))
    deliveries = read_table(spark, data_dir, "staged_metrics").drop(*METRIC_NAMES)
    return replay(job, deliveries, ["row_id"])


def stream_peer_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the peer report and update it with late-arriving facts."""
    star = read_star(spark, data_dir)
    job = LivePeerReport(spark, output_folder(spark, output, "live-report"), star)
    return replay(
        job, star.facts.select("fact_id", *GRAIN_KEYS, REPORT_METRIC), ["fact_id"]
    )
