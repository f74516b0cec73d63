"""Additional peer and period-over-period comparisons for groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermart.functions.numbers import percent_change
from peermart.functions.periods import month_number
from peermart.functions.text import fold_name
from peermart.model import PEERS, REPORT_METRIC, StarSchema
from peermart.operators import trends
from peermart.operators.joins import lookup_join
from peermart.operators.medians import aggregate_with_median
from peermart.operators.ordering import top_rows_per_key
from peermart.operators.star import with_month
from peermart.scratch import materialize

# Differences below this tolerance, in percentage points, are treated as floating-point noise.
_TOLERANCE_DECIMALS = 6
_TOLERANCE = 10**-_TOLERANCE_DECIMALS


def gaps_within_area(star: StarSchema, metric: str = REPORT_METRIC) -> DataFrame:
    """Compare each group's change in an area with the mean change of the other groups there."""
    changes = trends.with_changes(
        trends.group_means(star, metric, ["area_id"]), ["area_id"]
    )
    changes = changes.select("area_id", "period", "group_name", "change_pct").dropna()
    changes = materialize(changes, "area-changes")
    # Sum integer and fractional parts separately to avoid catastrophic cancellation when one very
    # large change is subtracted from the total for the leave-one-out mean.
    integer_part = F.rint("change_pct")
    fractional_part = F.col("change_pct") - integer_part
    area_totals = changes.groupBy("area_id", "period").agg(
        (F.count("*") - 1).alias("rivals"),
        F.sum(integer_part).alias("wholes"),
        F.sum(fractional_part).alias("fractions"),
    )
    rival_total = (F.col("wholes") - integer_part) + (
        F.col("fractions") - fractional_part
    )
    return (
        lookup_join(changes, area_totals, ["area_id", "period"])
        .withColumn("rival_change", F.try_divide(rival_total, "rivals"))
        .selectExpr(
            *changes.columns,
            "rivals",
            "rival_change",
            "rival_change - change_pct AS gap",
        )
    )


def gaps_of_largest_groups(
    star: StarSchema, top_n: int = 8, metric: str = REPORT_METRIC
) -> DataFrame:
    """Return the gaps to the whole market for each year's ``top_n`` groups by active lines."""
    values = star.facts.selectExpr(
        "*",
        f"int({metric} IS NOT NULL) AS facts",
        f"{metric} AS total",
        "active_lines AS size",
    )
    totals = materialize(
        trends.sum_by_group_name(values, star, ["facts", "total", "size"]), "totals"
    )
    sizes = (
        totals.filter("size IS NOT NULL")
        .groupBy(F.year("period").alias("year"), "group_name")
        .agg(F.sum("size").alias("size"))
    )
    peers = top_rows_per_key(
        sizes, ["year"], [F.desc("size"), "group_name"], top_n, "size_rank"
    )
    gaps = trends.with_market_gap(
        trends.with_changes(trends.with_mean(totals.filter("facts > 0")))
    )
    # Safe to broadcast: at most ``top_n`` peers per calendar year.
    return (
        gaps.withColumn("year", F.year("period"))
        .join(F.broadcast(peers), ["year", "group_name"])
        .select("period", "group_name", "size_rank", "mean_change", "gap")
    )


def weighted_means(star: StarSchema, metric: str = REPORT_METRIC) -> DataFrame:
    """Return total_lines and the line-weighted mean_rate per period and group_name."""
    values = star.facts.filter(f"{metric} IS NOT NULL AND active_lines > 0").selectExpr(
        "*", "active_lines AS total_lines", f"{metric} * active_lines AS weighted_total"
    )
    return trends.sum_by_group_name(
        values, star, ["total_lines", "weighted_total"]
    ).selectExpr(
        "period",
        "group_name",
        "cast(total_lines AS decimal(38,0)) AS total_lines",
        "double(weighted_total) / double(total_lines) AS mean_rate",
    )


def weighted_gaps(means: DataFrame) -> DataFrame:
    """Compute the changes in ``weighted_means`` and their gaps to the line-weighted market change."""
    changes = trends.with_changes(means).select(*means.columns, "change_pct")
    weight = F.when(F.isnotnull("change_pct"), F.col("total_lines").cast("double"))
    market = changes.groupBy("period").agg(
        (F.sum(F.col("change_pct") * weight) / F.sum(weight)).alias("market_change")
    )
    # Safe to broadcast: one row per calendar month.
    joined = changes.join(F.broadcast(market), "period")
    return joined.withColumn("gap", F.col("market_change") - F.col("change_pct"))


def decompose_market_change(means: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the market's ``weighted_means``.

    The change in points is the sum of four components (Griliches and Regev, 1995): within-group
    rate changes, reallocation of lines between groups, entries, and exits.
    """
    month_pairs = (
        means.selectExpr(
            "*", "double(total_lines) AS lines", "explode(array(0, 1)) AS ago"
        )
        .groupBy(F.add_months("period", "ago").alias("period"), "group_name")
        .agg(
            F.expr("max(lines) FILTER (WHERE ago = 1) AS old_lines"),
            F.expr("max(lines) FILTER (WHERE ago = 0) AS new_lines"),
            F.expr("max(mean_rate) FILTER (WHERE ago = 1) AS old_rate"),
            F.expr("max(mean_rate) FILTER (WHERE ago = 0) AS new_rate"),
        )
    )
    market = month_pairs.groupBy("period").agg(
        F.sum("old_lines").alias("old_total"),
        F.sum("new_lines").alias("new_total"),
        F.expr("sum(old_lines * old_rate) / sum(old_lines) AS previous_rate"),
        F.expr("sum(new_lines * new_rate) / sum(new_lines) AS market_rate"),
    )
    components = {
        "own_change": "(old_share + new_share) / 2 * (new_rate - old_rate)",
        "line_shift": "(new_share - old_share) * ((old_rate + new_rate) / 2 - midpoint)",
        "entries": "if(old_share IS NULL, new_share * (new_rate - midpoint), NULL)",
        "exits": "if(new_share IS NULL, old_share * (midpoint - old_rate), NULL)",
    }
    # Safe to broadcast: one row per calendar month.
    return (
        month_pairs.join(F.broadcast(market.dropna()), "period")
        .selectExpr(
            "*",
            "old_lines / old_total AS old_share",
            "new_lines / new_total AS new_share",
            "(previous_rate + market_rate) / 2 AS midpoint",
        )
        .groupBy("period", "previous_rate", "market_rate")
        .agg(
            *[
                F.expr(f"zeroifnull(sum({formula})) AS {name}")
                for name, formula in components.items()
            ]
        )
    )


def peer_spellings(
    star: StarSchema, peers: Sequence[str] = PEERS, metric: str = REPORT_METRIC
) -> DataFrame:
    """List each peer's stored spellings with fact counts. The report includes only exact matches."""
    peer_names = star.groups.sparkSession.range(1).select(
        F.explode(F.lit(list(peers))).alias("peer")
    )
    peer_names = F.broadcast(peer_names.withColumn("folded", fold_name(F.col("peer"))))
    members = star.groups.withColumn("folded", fold_name(F.col("group_name")))
    fact_stats = (
        with_month(star.facts.filter(F.isnotnull(metric)), star.months)
        .groupBy("group_id")
        .agg(F.count("*"), F.min("period"), F.max("period"))
        .toDF("group_id", "facts", "first", "last")
    )
    return (
        members.join(peer_names, "folded")
        .join(fact_stats, "group_id", "left")
        .groupBy("peer", "group_name", F.expr("group_name = peer AS in_report"))
        .agg(
            F.zeroifnull(F.sum("facts")).alias("facts"),
            F.min("first").alias("first_period"),
            F.max("last").alias("last_period"),
        )
    )


def top_movers(changes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` increases and decreases per period, breaking ties by ascending name."""
    rounded_change = F.round("change_pct", _TOLERANCE_DECIMALS)
    direction = F.when(rounded_change > 0, "up").otherwise("down")
    movers = changes.filter(rounded_change != 0).withColumn("direction", direction)
    order = [F.abs(rounded_change).desc(), "group_name"]
    return top_rows_per_key(
        movers, ["period", "direction"], order, top_n, "place"
    ).select("period", "direction", "place", "group_name", "mean_rate", "change_pct")


def underperformance_streaks(gaps: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive calendar months in which a group underperformed the market."""
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = month_number() - F.row_number().over(
        Window.partitionBy("group_name").orderBy("period")
    )
    return (
        gaps.filter(F.col("gap") > _TOLERANCE)
        .withColumn("run", streak_id)
        .groupBy("group_name", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("months"),
            F.avg("gap").alias("mean_gap"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def year_over_year(means: DataFrame) -> DataFrame:
    """Compute each mean's change from exactly twelve months earlier and its gap to the market."""
    year_ago_window = (
        Window.partitionBy("group_name").orderBy(month_number()).rangeBetween(-12, -12)
    )
    changes = means.withColumn(
        "year_ago_rate", F.max("mean_rate").over(year_ago_window)
    ).withColumn(
        "change_pct", percent_change(F.col("mean_rate"), F.col("year_ago_rate"))
    )
    return trends.with_market_gap(changes).select(
        "period", "group_name", "mean_rate", "year_ago_rate", "change_pct", "gap"
    )


def find_outlier_changes(changes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return changes more than ``threshold`` median absolute deviations from the monthly median."""
    changes = materialize(
        changes.select("period", "group_name", "change_pct").dropna(), "changes"
    )
    changes_with_median = _with_monthly_median(changes, "change_pct", "median_change")
    return (
        _with_monthly_median(
            changes_with_median, "abs(change_pct - median_change)", "spread"
        )
        .filter(F.col("spread") >= _TOLERANCE)
        .withColumn("score", F.expr("try_divide(change_pct - median_change, spread)"))
        .filter(F.abs(F.round("score", _TOLERANCE_DECIMALS)) > threshold)
    )


def _with_monthly_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    """Add a median per period. There is one per calendar month, so they are broadcast."""
    medians = aggregate_with_median(
        df.selectExpr("period", f"{value_expr} AS value"), ["period"]
    )
    return df.join(
        F.broadcast(medians.selectExpr("period", f"median_value AS {output_col}")),
        "period",
    )
