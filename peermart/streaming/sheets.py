"""Incrementally update tidy tables from streams of files and sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.model import RAW_METRICS_SCHEMA
from peermart.operators import files, reshape
from peermart.sources.folders import NumberedOutputs
from peermart.sources.keyed_table import LARGE_BUCKET_COUNT, KeyedTable
from peermart.streaming.base import StreamJob


class FileIngest(StreamJob):
    """Decodes and reshapes incoming source_files rows. Stateless, as each row is a whole file."""

    _TIDY_SCHEMA = (
        "file_id bigint, service string, area_id bigint, period date, group_name string,"
        f" {RAW_METRICS_SCHEMA}"
    )
    _FAILURE_SCHEMA = "file_id bigint, service string, fault string, detail string"

    def __init__(
        self, spark: SparkSession, folder: str, catalog: DataFrame, labels: DataFrame
    ):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._labels = labels
        self._tidy = NumberedOutputs(spark, f"{folder}/tidy")
        self._failures = NumberedOutputs(spark, f"{folder}/failed_files")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = files.decode_supported(batch_df, self._catalog).persist()
        tidy_df = reshape.build_tidy_rows(
            reshape.file_wide_rows(decoded_df), self._labels, reshape.FILE_KEYS
        )
        try:
            self._tidy.write(tidy_df, batch_id)
            self._failures.write(
                files.validate_files(decoded_df).filter("fault != 'empty'"), batch_id
            )
        finally:
            decoded_df.unpersist()

    def read(self) -> DataFrame:
        return self._tidy.read(self._TIDY_SCHEMA)

    def failed_files(self) -> DataFrame:
        return self._failures.read(self._FAILURE_SCHEMA)


class SheetPivotJob(StreamJob):
    """Pivots sheet_rows that may arrive out of order.

    The state store tracks each metric's first numeric value and its position, so a late-arriving
    cell takes precedence if it appears earlier in the sheet.
    """

    _SCHEMA = (
        "sheet_id bigint, service string, area_id bigint, year int, month int, group_name string,"
        f" {RAW_METRICS_SCHEMA}"
    )

    def __init__(
        self, spark: SparkSession, folder: str, sheets: DataFrame, labels: DataFrame
    ):
        super().__init__(spark, folder)
        self._sheets = sheets
        self._labels = labels
        keys = ["sheet_id", "year", "month", "group_name"]
        self._tidy = KeyedTable(
            spark, f"{folder}/tidy", self._SCHEMA, keys, buckets=LARGE_BUCKET_COUNT
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        wide_df = reshape.SheetSet(self._sheets, stream_df, self._labels).wide_rows()
        return reshape.with_year_and_month(
            reshape.build_tidy_rows(wide_df, self._labels)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tidy.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._tidy.read()
