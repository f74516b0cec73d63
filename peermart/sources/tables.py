"""Schemas and readers for the Parquet input tables of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.model import (
    MART_TABLES,
    METRICS,
    RAW_METRICS_SCHEMA,
    SERVICE_CODES,
    StarSchema,
)
from peermart.operators.reshape import SheetSet

SCHEMAS = {
    "service_catalog": "service string, source_order int",
    "metric_labels": "label string, metric string",
    "source_files": (
        "file_id bigint, service string, area_id bigint, path string, landed_at timestamp_ntz,"
        " content binary"
    ),
    "sheets": (
        "sheet_id bigint, service string, area_id bigint, landed_at timestamp_ntz,"
        " headers array<string>"
    ),
    "sheet_rows": (
        "sheet_id bigint, source_row int, group_name string, label string, cells array<string>"
    ),
    "staged_metrics": (
        "row_id bigint, batch_id bigint, service string, area_id bigint, staged_at timestamp_ntz,"
        f" year int, month int, group_name string, {RAW_METRICS_SCHEMA}"
    ),
    "staged_corrections": (
        "correction_id bigint, row_id bigint, corrected_at timestamp_ntz, metric string,"
        " value double"
    ),
    **{table.name: table.schema for table in MART_TABLES},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(
        *(read_table(spark, data_dir, table.name) for table in MART_TABLES)
    )


def read_sheets(spark: SparkSession, data_dir: str) -> SheetSet:
    table_names = ("sheets", "sheet_rows", "metric_labels")
    return SheetSet(*(read_table(spark, data_dir, name) for name in table_names))


def default_catalog(spark: SparkSession) -> DataFrame:
    """Build a service_catalog DataFrame from the built-in service codes."""
    rows = [(code, order) for order, code in enumerate(SERVICE_CODES, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["service_catalog"])


def default_labels(spark: SparkSession) -> DataFrame:
    """Build a metric_labels DataFrame from the built-in labels."""
    return spark.createDataFrame(
        [(m.label, m.name) for m in METRICS], SCHEMAS["metric_labels"]
    )
