"""Jobs that inventory, validate and decode source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peermart.model import STANDARD_LAYOUT
from peermart.operators import files
from peermart.scratch import materialize, output_folder
from peermart.sources.decoding import decode_files, file_format
from peermart.sources.landing import Landing
from peermart.sources.tables import read_table


def route_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's load order, format, size, pre-check status and first identical file."""
    catalog = read_table(spark, data_dir, "service_catalog")
    return files.build_inventory(read_table(spark, data_dir, "source_files"), catalog)


def extract_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-empty cells from supported services' files, with one error per failed file."""
    catalog = read_table(spark, data_dir, "service_catalog")
    decoded = files.decode_supported(
        read_table(spark, data_dir, "source_files"), catalog
    )
    return files.explode_cells(decoded)


def check_required_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file has both identifier columns, and report the columns found."""
    contents = read_table(spark, data_dir, "source_files").select(
        "file_id", "path", "content"
    )
    return files.check_headers(decode_files(files.rebalance_files(contents)))


def scan_ods_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    preamble_rows: int = STANDARD_LAYOUT.preamble_rows,
) -> DataFrame:
    """Read the data rows of each workbook's first sheet, using that file's own headers."""
    workbooks = read_table(spark, data_dir, "source_files").filter(
        file_format() == "ods"
    )
    return _land_and_scan(workbooks, output, preamble_rows)


def scan_csv_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the data rows of each semicolon-delimited file, using that file's own headers."""
    csv_files = read_table(spark, data_dir, "source_files").filter(
        file_format() == "csv"
    )
    return _land_and_scan(csv_files, output, preamble_rows=0)


def _land_and_scan(
    source_files: DataFrame, output: str | None, preamble_rows: int
) -> DataFrame:
    """Land and decode files, recording failures in the landing directory's ``unreadable_files``."""
    spark = source_files.sparkSession
    landing = Landing(spark, output_folder(spark, output, "landing"))
    landing.land(source_files)
    decoded = materialize(landing.decode(landing.manifest(), preamble_rows), "decoded")
    unreadable = decoded.filter("problem IS NOT NULL").select(
        "file_id", "path", "problem"
    )
    unreadable.write.parquet(f"{landing.folder}/unreadable_files")
    return files.extract_labelled_rows(decoded)
