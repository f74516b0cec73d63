"""Jobs that reshape decoded sheets and audit the data dropped during reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.operators import files, reshape, sheet_audits
from peermart.scratch import output_folder
from peermart.sources.folders import write_table
from peermart.sources.tables import read_sheets, read_table


def tidy_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metrics to one row per sheet, month and group, dropping rows with no performance index."""
    source = read_sheets(spark, data_dir)
    return reshape.with_year_and_month(
        reshape.build_tidy_rows(source.wide_rows(), source.labels)
    )


def unpivot_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets to one row per cell with its header and numeric value, keeping empty cells."""
    return reshape.unpivot_cells(
        read_sheets(spark, data_dir).distinct_wide_rows()
    ).select(
        "sheet_id",
        "source_row",
        "source_col",
        "group_name",
        "label",
        "header",
        "cell",
        "value",
    )


def long_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly cells of all sheets and files to a long table with their source positions."""
    source = read_sheets(spark, data_dir)
    catalog = read_table(spark, data_dir, "service_catalog")
    decoded_files = files.decode_supported(
        read_table(spark, data_dir, "source_files"), catalog
    )

    def build_observations(origin: str, wide_rows: DataFrame) -> DataFrame:
        return reshape.extract_observations(wide_rows, source.labels).select(
            F.lit(origin).alias("origin"),
            F.col(f"{origin}_id").alias("source_id"),
            *("source_row", "source_col", "service", "area_id", "period"),
            *("group_name", "label", "metric", "value"),
        )

    sheet_observations = build_observations("sheet", source.distinct_wide_rows())
    file_observations = build_observations(
        "file", reshape.file_wide_rows(decoded_files)
    )
    return write_table(
        sheet_observations.unionByName(file_observations),
        output_folder(spark, output, "long"),
    )


def classify_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify month columns, and dropped columns with month-like headers or numeric values."""
    return sheet_audits.classify_headers(read_sheets(spark, data_dir))


def tidy_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells remaining after each reshaping stage, per service."""
    return sheet_audits.stage_counts(read_sheets(spark, data_dir))


def sheet_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric values added, removed or changed by each sheet revision."""
    return sheet_audits.revision_differences(read_sheets(spark, data_dir))


def unparsed_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that fail numeric parsing and become null, by text pattern."""
    return sheet_audits.profile_unparsed_cells(read_sheets(spark, data_dir))


def recover_local_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers formatted with decimal commas, dot thousands separators or percent signs."""
    return sheet_audits.parse_localized_numbers(read_sheets(spark, data_dir))


def unknown_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels with no exact metric match and suggest likely matches."""
    return sheet_audits.find_unknown_labels(read_sheets(spark, data_dir))


def conflicting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values per sheet, month, group and metric, and report the value kept."""
    return sheet_audits.find_conflicting_cells(read_sheets(spark, data_dir))


def rows_dropped_without_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group-month rows dropped for a missing performance index, with their answer rates."""
    return sheet_audits.dropped_without_index(read_sheets(spark, data_dir))
