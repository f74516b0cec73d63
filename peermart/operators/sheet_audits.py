"""Audit data that reshaping silently drops or resolves, and differences between sheet revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.functions.numbers import parse_local_number, parse_number
from peermart.functions.periods import period_parts
from peermart.functions.text import digit_shape, fold_name
from peermart.model import HEADLINE_METRIC, METRIC_NAMES, REPORT_METRIC
from peermart.operators import reshape
from peermart.operators.joins import lookup_join
from peermart.operators.ordering import GroupOrder
from peermart.operators.reshape import SheetSet
from peermart.scratch import materialize


def classify_headers(source: SheetSet) -> DataFrame:
    """Return each sheet column's parsed month, if any, and its count of numeric cells."""
    numeric_counts = (
        source.rows.select("sheet_id", "source_row", "cells")
        .distinct()
        .select("sheet_id", F.posexplode("cells").alias("position", "cell"))
        .groupBy("sheet_id", "position")
        .agg(F.count(parse_number(F.col("cell"))).alias("numbers"))
    )
    return (
        reshape.with_periods(source.sheets)
        .select(
            "sheet_id", "periods", F.posexplode("headers").alias("position", "header")
        )
        .withColumn("period", F.get("periods", F.col("position")))
        .withColumn("first_col", F.array_position("periods", F.col("period")))
        .join(numeric_counts, ["sheet_id", "position"], "left")
        .select(
            "sheet_id",
            (F.col("position") + 1).alias("source_col"),
            "header",
            F.expr("startswith(header, '20') IS TRUE AS starts_with_20"),
            "period",
            *period_parts(),
            F.expr("(first_col <= position) IS TRUE AS repeats_month"),
            F.zeroifnull("numbers").alias("numbers"),
        )
    )


def stage_counts(source: SheetSet) -> DataFrame:
    """Count the sheets, rows and cells remaining after each reshaping step, per service."""
    has_keys = "period IS NOT NULL AND group_name IS NOT NULL AND label IS NOT NULL"
    value = parse_number(F.get("cells", F.col("position")))
    before_pivot = (
        reshape.with_metric(source.distinct_wide_rows(), source.labels, "left")
        .select("*", F.posexplode_outer("periods").alias("position", "period"))
        .groupBy("service")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS rows_read"),
            F.count("position").alias("all_cells"),
            F.count("period").alias("month_cells"),
            F.expr(f"count_if({has_keys}) AS keyed_cells"),
            F.count(F.when(F.expr(has_keys) & F.isnotnull("metric"), value)).alias(
                "metric_values"
            ),
        )
    )
    after_pivot = (
        reshape.pivot_metrics(
            source.wide_rows(), source.labels, ["sheet_id", "service"]
        )
        .groupBy("service")
        .agg(
            F.count_if(reshape.count_non_null_metrics() > 0).alias("pivot_rows"),
            F.count(HEADLINE_METRIC).alias("tidy_rows"),
        )
    )
    services = source.sheets.groupBy("service").agg(F.count("*").alias("sheet_count"))
    counts = services.join(before_pivot, "service", "left").join(
        after_pivot, "service", "left"
    )
    return counts.fillna(0)


def _unparsed_cells(wide: DataFrame, *columns: str) -> DataFrame:
    """Return month cells with non-numeric text. Only this small subset is deduplicated."""
    cells = reshape.month_cells(wide).filter("cell IS NOT NULL AND value IS NULL")
    return cells.select(
        "sheet_id", "source_row", "source_col", "cell", *columns
    ).distinct()


def profile_unparsed_cells(source: SheetSet) -> DataFrame:
    """Profile the text patterns of cells that fail numeric parsing, per service and metric."""
    return (
        _unparsed_cells(
            reshape.with_metric(source.wide_rows(), source.labels), "service", "metric"
        )
        .groupBy("service", "metric", digit_shape(F.col("cell")).alias("shape"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("sheet_id").alias("sheet_count"),
            F.min("cell").alias("example"),
        )
    )


def parse_localized_numbers(source: SheetSet) -> DataFrame:
    """Return month cells that only parse in the local number format, with their parsed values."""
    cells = _unparsed_cells(source.wide_rows())
    return cells.withColumn("value", parse_local_number(F.col("cell"))).filter(
        "value IS NOT NULL"
    )


def find_unknown_labels(source: SheetSet) -> DataFrame:
    """Find labels that match no metric, suggesting one where the normalized label matches."""
    rows = reshape.with_metric(
        source.rows.filter("label IS NOT NULL"), source.labels, "left_anti"
    )
    unknown = (
        lookup_join(rows, source.sheets.select("sheet_id", "landed_at"), ["sheet_id"])
        .groupBy("label", "sheet_id", "landed_at")
        .agg(F.count_distinct("source_row").alias("row_count"))
        .groupBy("label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("sheet_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    normalized = fold_name(F.col("label")).alias("folded")
    known = F.broadcast(
        source.labels.select(normalized, F.col("metric").alias("suggested_metric"))
    )
    return unknown.select("*", normalized).join(known, "folded", "left").drop("folded")


def find_conflicting_cells(source: SheetSet) -> DataFrame:
    """Find observations with conflicting values within a sheet, and the cell that reshaping keeps.

    A conflict requires duplicate columns for a month or duplicate rows for a group and label. Both
    can be detected without reading cells, so only the few candidate rows are parsed and shuffled.
    """
    row_keys = ["sheet_id", "group_name", "label"]
    duplicate_keys = (
        source.rows.groupBy(*row_keys)
        .agg(F.expr("min(source_row) < max(source_row) AS stated_twice"))
        .filter("stated_twice")
    )
    months = F.array_compact("periods")
    sheets = reshape.with_periods(source.sheets).withColumn(
        "repeats_month", F.size(F.array_distinct(months)) < F.size(months)
    )
    wide = source._replace(sheets=sheets).wide_rows()
    candidates = lookup_join(
        wide, materialize(duplicate_keys, "repeated-lines"), row_keys, "left"
    )
    candidates = candidates.filter("stated_twice OR repeats_month").distinct()
    return (
        reshape.metric_cells(candidates, source.labels)
        .groupBy("sheet_id", "period", "group_name", "metric")
        .agg(
            F.count("value").alias("value_count"),
            F.min_by("value", "precedence").alias("kept_value"),
            F.min_by("source_col", "precedence").alias("kept_col"),
            F.min_by("source_row", "precedence").alias("kept_row"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("min_value < max_value")
    )


def dropped_without_index(source: SheetSet) -> DataFrame:
    """Return group-month rows that have metrics but are dropped for a missing headline index."""
    return (
        reshape.pivot_metrics(source.wide_rows(), source.labels, reshape.SHEET_KEYS)
        .withColumn("metrics_lost", reshape.count_non_null_metrics())
        .filter(f"{HEADLINE_METRIC} IS NULL AND metrics_lost > 0")
        .select(
            "sheet_id",
            "period",
            "group_name",
            "service",
            "area_id",
            "metrics_lost",
            REPORT_METRIC,
        )
    )


def revision_differences(source: SheetSet) -> DataFrame:
    """Return values added, removed or changed between consecutive revisions, for shared months.

    Revisions are compared as pivoted rows, which hold twelve metrics each, to reduce the row count.
    Only rows that differ are unpivoted.
    """
    pivoted = (
        reshape.pivot_metrics(source.wide_rows(), source.labels, ["sheet_id"])
        .filter(reshape.count_non_null_metrics() > 0)
        .select(
            "sheet_id", "period", "group_name", F.struct(*METRIC_NAMES).alias("figures")
        )
    )
    pivoted = materialize(pivoted, "figures")
    overlaps = materialize(_overlapping_periods(source.sheets, pivoted), "editions")
    previous = pivoted.withColumnsRenamed(
        {"sheet_id": "previous_sheet_id", "figures": "old"}
    )
    old = lookup_join(previous, overlaps, ["previous_sheet_id", "period"])
    new = lookup_join(
        pivoted.withColumnRenamed("figures", "new"), overlaps, ["sheet_id", "period"]
    )
    keys = ["sheet_id", "previous_sheet_id", "period", "group_name"]
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in METRIC_NAMES)
    change_type = F.when(F.isnull("old_value"), "added").when(
        F.isnull("new_value"), "removed"
    )
    return (
        old.join(new, keys, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *keys,
            f"stack({len(METRIC_NAMES)}, {stack_args}) AS (metric, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumn("kind", change_type.otherwise("changed"))
    )


def _overlapping_periods(sheets: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Pair each sheet with its previous revision, with one row per period where both have data."""
    revisions = sheets.select("service", "area_id", "landed_at", "sheet_id")
    order = GroupOrder.of(revisions, ["service", "area_id"], ["landed_at", "sheet_id"])
    pairs = order.with_neighbour(revisions, "sheet_id", -1, "previous_sheet_id")
    periods = pivoted.select("sheet_id", "period").distinct()
    previous_periods = periods.withColumnRenamed("sheet_id", "previous_sheet_id")
    return (
        pairs.select("sheet_id", "previous_sheet_id")
        .join(periods, "sheet_id")
        .join(previous_periods, ["previous_sheet_id", "period"], "left_semi")
    )
