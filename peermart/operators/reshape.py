"""Reshape wide rows (one cell per month) into tidy rows (one column per metric).

A *wide row* has source_row, group_name, label and three parallel arrays: headers, periods (the
month parsed from each header, if any) and cells. Storing the months in arrays lets sheets with
different headers share one query plan. Any other columns identify the row's source.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.numbers import parse_number
from peermart.functions.periods import parse_month_header, period_parts
from peermart.functions.text import sql_name
from peermart.model import HEADLINE_METRIC, METRIC_NAMES, STANDARD_LAYOUT, Layout
from peermart.operators.joins import lookup_join, repartition_small_input

SHEET_KEYS = ("sheet_id", "service", "area_id")
FILE_KEYS = ("file_id", "service", "area_id")


def with_periods(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("periods", F.transform("headers", parse_month_header))


class SheetSet(NamedTuple):
    """Decoded sheets, their raw rows (which may contain duplicates), and the metric labels."""

    sheets: DataFrame
    rows: DataFrame
    labels: DataFrame

    def wide_rows(self) -> DataFrame:
        """Return wide rows with duplicates, colocating adjacent rows for partial aggregation."""
        return self._with_headers(
            repartition_small_input(self.rows, "sheet_id", F.expr("source_row DIV 256"))
        )

    def distinct_wide_rows(self) -> DataFrame:
        """Return deduplicated wide rows. This shuffles all cells, so avoid it where possible."""
        return self._with_headers(self.rows.distinct())

    def _with_headers(self, rows: DataFrame) -> DataFrame:
        """Join rows to their sheet's headers, parsed once per sheet rather than once per cell."""
        return lookup_join(rows, with_periods(self.sheets), ["sheet_id"])


def with_layout(decoded: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Add periods, group_col and label_col, derived from each block's headers.

    The last two are 1-based positions of the first matching header, or null if it is missing.
    """
    headers = {"group_col": layout.group_header, "label_col": layout.label_header}
    positions = {
        name: F.nullifzero(F.array_position("headers", header)).cast("int")
        for name, header in headers.items()
    }
    return with_periods(decoded).withColumns(positions)


def data_rows(decoded: DataFrame) -> DataFrame:
    """Explode the blocks of decoded files into individual rows with source_row and cells."""
    return (
        decoded.select("*", F.posexplode("rows").alias("_position", "cells"))
        .withColumn("source_row", F.col("rows_before") + F.col("_position") + 1)
        .drop("_position", "rows", "rows_before")
    )


def file_wide_rows(decoded: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Convert decoded files to wide rows. The group or label is null if its header is missing."""
    return data_rows(with_layout(decoded, layout)).selectExpr(
        "*",
        "get(cells, group_col - 1) AS group_name",
        "get(cells, label_col - 1) AS label",
    )


def frame_wide_rows(
    df: DataFrame, keys: Sequence[str] = (), layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Convert a DataFrame with a sheet's columns, source_row and ``keys`` to wide rows."""
    required = (layout.group_header, layout.label_header, "source_row")
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"Columns {missing} are missing. The sheet has: {df.columns}")
    headers = [name for name in df.columns if name not in (*required, *keys)]
    cells = [F.col(sql_name(name)).cast("string") for name in headers]
    wide = df.select(
        *keys,
        "source_row",
        F.col(layout.group_header).cast("string").alias("group_name"),
        F.col(layout.label_header).cast("string").alias("label"),
        F.lit(headers).cast("array<string>").alias("headers"),
        F.array(*cells).cast("array<string>").alias("cells"),
    )
    return with_periods(wide)


def unpivot_cells(wide: DataFrame) -> DataFrame:
    """Unpivot wide rows to one row per header, with source_col, header, period, cell and value."""
    position = F.col("_position")
    return (
        wide.select("*", F.posexplode("headers").alias("_position", "header"))
        .withColumns(
            {
                "source_col": position + 1,
                "period": F.get("periods", position),
                "cell": F.get("cells", position),
            }
        )
        .withColumn("value", parse_number(F.col("cell")))
        .drop("_position", "headers", "periods", "cells")
    )


def month_cells(wide: DataFrame) -> DataFrame:
    """Return the cells under a month header, excluding columns such as totals and remarks."""
    return unpivot_cells(wide).filter("period IS NOT NULL")


def with_metric(rows: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each row's metric by exact label match. The twelve labels are broadcast."""
    return rows.join(F.broadcast(labels.select("label", "metric")), "label", how)


def extract_observations(wide: DataFrame, labels: DataFrame) -> DataFrame:
    """Return month cells with a group and a label, known or not. Nulls are not forward-filled."""
    return month_cells(
        with_metric(wide.dropna(subset=["group_name", "label"]), labels, "left")
    )


def metric_cells(wide: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the month cells that have a group and a known label, with their ``precedence``.

    If a sheet has duplicate observations, the first numeric value by column, then row, is used.
    Non-numeric cells have a null precedence, so ``min_by`` ignores them.
    """
    cells = month_cells(with_metric(wide.filter("group_name IS NOT NULL"), labels))
    precedence = (
        "if(value IS NULL, NULL, shiftleft(bigint(source_col), 40) + source_row)"
    )
    return cells.withColumn("precedence", F.expr(precedence))


def pivot_metrics(
    wide: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    """Pivot metrics by ``keys``, period and group_name. Metrics with no numeric value are null.

    Each task partially aggregates a group's rows before the only shuffle. Duplicate rows do not
    affect the result, so the input does not need to be deduplicated.
    """
    agg_exprs = [
        F.expr(f"min_by(value, if(metric = '{name}', precedence, NULL)) AS {name}")
        for name in metrics
    ]
    return (
        metric_cells(wide, labels)
        .groupBy(*keys, "period", "group_name")
        .agg(*agg_exprs)
    )


def count_non_null_metrics() -> Column:
    """Count how many of the twelve metrics are non-null in a pivoted row."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in METRIC_NAMES))


def build_tidy_rows(
    wide: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = SHEET_KEYS,
    metrics: Sequence[str] = METRIC_NAMES,
    required: str = HEADLINE_METRIC,
) -> DataFrame:
    """Return pivoted rows with a non-null ``required`` metric. ``keys`` identify one sheet."""
    return pivot_metrics(wide, labels, keys, metrics).filter(F.isnotnull(required))


def with_year_and_month(rows: DataFrame, keys: Sequence[str] = SHEET_KEYS) -> DataFrame:
    """Convert tidy rows to the staging table schema, replacing period with year and month."""
    return rows.select(*keys, *period_parts(), "group_name", *METRIC_NAMES)
