"""Source file inventory, validation and views of decoded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.model import STANDARD_LAYOUT, Layout
from peermart.operators import reshape
from peermart.operators.joins import lookup_join, repartition_small_input
from peermart.scratch import materialize
from peermart.sources.decoding import decode_files, file_format

_HAS_IDENTIFIERS = "group_col IS NOT NULL AND label_col IS NOT NULL"


def with_source_order(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the service's load order, or null if its code has no exact match in the catalog.

    The catalog is safe to broadcast: it has one row per supported service, whatever the data volume.
    """
    return files.join(F.broadcast(catalog), "service", "left")


def mask_unsupported(files: DataFrame, catalog: DataFrame, column: str) -> DataFrame:
    """Set ``column`` to null for unsupported services so their files are reported but not read."""
    is_supported = F.col("source_order").isNotNull()
    return with_source_order(files, catalog).withColumn(
        column, F.when(is_supported, F.col(column))
    )


def rebalance_files(files: DataFrame) -> DataFrame:
    """Repartition unless the input has many splits, since decoding costs about 100x a shuffle."""
    return repartition_small_input(files, bytes_per_core=512 * 1024 * 1024)


def decode_supported(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode source_files rows, keeping file_id, service, area_id and source_order."""
    rebalanced = rebalance_files(
        files.select("file_id", "service", "area_id", "path", "content")
    )
    return decode_files(mask_unsupported(rebalanced, catalog, "content"))


def validate_files(decoded: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return ``rows_read`` per decoded file, with ``fault`` and ``detail`` if it cannot be reshaped."""
    error_code = (
        F.when(F.col("source_order").isNull(), "unknown_service")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.size("rows") == 0, "empty")
        .when(~F.expr(_HAS_IDENTIFIERS), "missing_header")
    )
    error_detail = F.when(F.col("fault") == "unreadable", F.col("problem")).when(
        F.col("fault") == "missing_header",
        F.concat(F.lit("the headers are: "), F.array_join("headers", "; ")),
    )
    return (
        reshape.with_layout(decoded, layout)
        .withColumn("fault", error_code)
        .groupBy("file_id", "service", "fault", error_detail.alias("detail"))
        .agg(F.sum(F.size("rows")).alias("rows_read"))
    )


def build_inventory(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each file's metadata and the id of its first identical delivery, without decoding.

    Contents are read once and compared by their SHA-256 digests; they are never shuffled.
    """
    status = (
        F.when(F.col("source_order").isNull(), "unknown_service")
        .when(F.col("content").isNull(), "no_content")
        .when(file_format().isNull(), "unsupported_format")
        .otherwise("ready")
    )
    digest = F.coalesce(F.sha2("content", 256), F.col("file_id").cast("string"))
    inventory = with_source_order(files, catalog).select(
        "file_id",
        "source_order",
        file_format().alias("file_format"),
        F.length("content").cast("bigint").alias("size_bytes"),
        status.alias("status"),
        F.struct("service", "area_id", digest.alias("digest")).alias("delivery"),
    )
    inventory = materialize(inventory, "inventory")
    first_file_ids = inventory.groupBy("delivery").agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup_join(inventory, first_file_ids, ["delivery"]).drop("delivery")


def explode_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of the decoded files and one error row per failed file."""
    error_code = F.when(F.col("source_order").isNull(), "unknown_service").when(
        F.col("problem").isNotNull(), "unreadable"
    )
    return (
        decoded.withColumn("error", error_code)
        .select("*", F.posexplode_outer("rows").alias("line", "cells"))
        .select("*", F.posexplode_outer("cells").alias("position", "cell"))
        .select(
            "file_id",
            "service",
            F.expr("coalesce(rows_before + line + 1, 0) AS source_row"),
            F.expr("coalesce(position + 1, 0) AS source_col"),
            F.get("headers", F.col("position")).alias("header"),
            "cell",
            "error",
        )
        .filter("cell IS NOT NULL OR error IS NOT NULL")
    )


def extract_labelled_rows(
    decoded: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Split data rows into group, label and remaining cells, dropping columns without a header."""
    header_positions = F.expr(
        "array_compact(transform(headers, (h, i) -> if(h IS NULL, NULL, i + 1)))"
    )
    value_positions = F.array_except(
        header_positions, F.array("group_col", "label_col")
    )
    blocks = reshape.with_layout(decoded, layout).withColumn("kept", value_positions)
    return reshape.file_wide_rows(blocks, layout).selectExpr(
        "file_id",
        "int(source_row) AS source_row",
        "group_name",
        "label",
        "transform(kept, number -> get(headers, number - 1)) AS headers",
        "transform(kept, number -> get(cells, number - 1)) AS cells",
    )


def check_headers(decoded: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the identifier column positions and normalized headers of each file with data rows."""
    normalized = F.transform(
        "headers",
        lambda header, index: F.when(F.col("group_col") == index + 1, "group_name")
        .when(F.col("label_col") == index + 1, "label")
        .otherwise(F.lower(header)),
    )
    return (
        reshape.with_layout(decoded, layout)
        .filter("rows_before = 0 AND size(rows) > 0")
        .select(
            "file_id",
            "group_col",
            "label_col",
            F.expr(_HAS_IDENTIFIERS).alias("passed"),
            F.size(F.array_compact("periods")).alias("month_columns"),
            F.array_compact(normalized).alias("available"),
        )
    )
