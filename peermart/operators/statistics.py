"""Descriptive statistics for the fact table: profiles, reporting gaps, totals and market shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from peermart.functions.periods import (
    month_label,
    month_number,
    quarter_label,
    year_label,
)
from peermart.model import METRIC_NAMES, REPORT_METRIC, SLICE_KEYS, StarSchema
from peermart.operators.medians import aggregate_with_median
from peermart.operators.star import (
    latest_facts,
    filter_known_members,
    with_month,
    with_service,
)
from peermart.operators.trends import sum_by_group_name

# A KLL sketch of this size takes about 100 kB and has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def metric_profiles(star: StarSchema) -> DataFrame:
    """Profile each metric by service and month: counts, min, max, mean, exact median and stddev."""
    keys = ["month_id", "service_id"]
    metric_casts = ", ".join(f"double({name})" for name in METRIC_NAMES)
    facts = with_month(star.facts, star.months, "left_semi")
    facts = with_service(facts, star.services, "left_semi")
    values = facts.selectExpr(
        *keys, f"posexplode(array({metric_casts})) AS (position, value)"
    )
    profiles = aggregate_with_median(
        values,
        [*keys, "position"],
        F.count("*").alias("facts"),
        F.expr("count_if(value = 0) AS zero_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    return (
        with_service(with_month(profiles, star.months), star.services)
        .withColumn("metric", F.lit(list(METRIC_NAMES))[F.col("position")])
        .selectExpr(
            "service",
            "period",
            "metric",
            "facts",
            "facts - value_count AS null_count",
            "zero_count",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "stddev_value",
        )
    )


def metric_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of each metric per month using mergeable KLL sketches.

    Each task holds one sketch per month and metric, whereas ``percentile_approx`` would buffer
    50,000 values for each combination.
    """
    sketches = [
        F.expr(
            f"struct(count({name}) AS value_count,"
            f" kll_sketch_agg_double(double({name}), {_QUANTILE_SKETCH_SIZE}) AS sketch)"
        ).alias(name)
        for name in METRIC_NAMES
    ]
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("summary.sketch", probabilities)
    estimates = F.when(F.col("summary.value_count") > 0, quantiles)
    return (
        with_month(star.facts, star.months)
        .groupBy("period")
        .agg(*sketches)
        .unpivot("period", list(METRIC_NAMES), "metric", "summary")
        .select("*", F.posexplode(estimates).alias("position", "estimate"))
        .select(
            "period",
            "metric",
            F.lit(list(percentiles))[F.col("position")].alias("percentile"),
            "summary.value_count",
            "estimate",
        )
    )


def find_reporting_gaps(star: StarSchema, metric: str = REPORT_METRIC) -> DataFrame:
    """Find the ranges of missing months between consecutive observations in each time series."""
    series_keys = ["service_id", "group_id", "area_id"]
    observed = with_month(star.facts.dropna(subset=[*series_keys, metric]), star.months)
    next_period = F.lead("period").over(
        Window.partitionBy(*series_keys).orderBy("period")
    )
    return (
        observed.select(*series_keys, "period")
        .distinct()
        .withColumn("next_period", next_period)
        .select(
            *series_keys,
            F.add_months("period", 1).alias("gap_start"),
            F.add_months("next_period", -1).alias("gap_end"),
            (month_number("next_period") - month_number() - 1).alias("months_missing"),
        )
        .filter("months_missing > 0")
    )


def pooled_answer_rates(star: StarSchema, months: int = 12) -> DataFrame:
    """Compute the rolling five-day answer rate per group and area.

    The rate is based on counts summed over the trailing ``months`` calendar months.
    """
    count_columns = ["answered", "answered_5d"]
    non_null_facts = star.facts.filter(
        "answered IS NOT NULL AND answered_5d IS NOT NULL"
    )
    monthly_totals = sum_by_group_name(
        non_null_facts, star, count_columns, by=["area_id"]
    )
    series_window = Window.partitionBy("group_name", "area_id").orderBy(month_number())
    rolling_window = series_window.rangeBetween(1 - months, 0)
    rolling_totals = monthly_totals.select(
        "group_name",
        "area_id",
        "period",
        F.count("*").over(rolling_window).cast("int").alias("months_observed"),
        *[
            F.sum(name).over(rolling_window).cast("decimal(38,0)").alias(name)
            for name in count_columns
        ],
    )
    rate = F.expr(
        "if(answered > 0, 100 * double(answered_5d) / double(answered), NULL)"
    )
    return rolling_totals.withColumn("rolling_rate", rate)


def complaint_totals(star: StarSchema) -> DataFrame:
    """Roll up complaints by month, quarter, year and overall, per service and across services.

    Sums roll up from one row per month and service. Distinct counts are not additive, so each
    group is expanded to its scopes and spans within one task, and only the counts are shuffled.
    """
    scopes = F.array(F.concat(F.lit("service:"), "service"), F.lit("all"))
    spans = F.array(month_label(), quarter_label(), year_label(), F.lit("all"))
    months = star.months.select("month_id", F.explode(spans).alias("span"))
    services = star.services.select("service_id", F.explode(scopes).alias("scope"))
    facts = filter_known_members(star.facts, star)
    rate_filter = "complaints IS NOT NULL AND active_lines > 0"
    measures = {
        "facts": "count(*)",
        "complaints": "sum(complaints)",
        "reopened": "sum(reopened)",
        "rated_complaints": f"sum(complaints) FILTER (WHERE {rate_filter})",
        "rated_lines": f"sum(active_lines) FILTER (WHERE {rate_filter})",
    }
    monthly_totals = facts.groupBy("month_id", "service_id").agg(
        *[F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()]
    )
    monthly_groups = (
        facts.select("month_id", "service_id", "group_id")
        .distinct()
        .repartition("group_id")
    )

    def group_by_scope_and_span(df: DataFrame) -> GroupedData:
        return with_service(with_month(df, months), services).groupBy("scope", "span")

    totals = group_by_scope_and_span(monthly_totals).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    group_counts = group_by_scope_and_span(monthly_groups).agg(
        F.count_distinct("group_id").alias("group_count")
    )
    return totals.join(group_counts, ["scope", "span"]).selectExpr(
        "scope",
        "span",
        "facts",
        "group_count",
        "cast(complaints AS decimal(38,0)) AS complaints",
        "cast(reopened AS decimal(38,0)) AS reopened",
        "1000 * double(rated_complaints) / double(rated_lines) AS per_1000_lines",
    )


def market_shares(star: StarSchema) -> DataFrame:
    """Compute the leader by active lines, its share and the HHI per service, area and month.

    The Herfindahl-Hirschman index (HHI) is the sum of squared shares. It equals the sum of squared
    line counts divided by the squared total, so a single aggregation is enough.
    """
    facts = filter_known_members(star.facts, star)
    active_lines = latest_facts(facts, ["active_lines"]).filter("active_lines > 0")
    markets = active_lines.groupBy(*SLICE_KEYS).agg(
        F.count("*").alias("group_count"),
        F.sum("active_lines").cast("decimal(38,0)").alias("total_lines"),
        F.expr("min(struct(-active_lines AS rank, group_id)).group_id AS leader_id"),
        F.expr("double(max(active_lines)) AS leader_lines"),
        F.expr("sum(power(active_lines, 2)) AS squared_lines"),
    )
    return with_service(with_month(markets, star.months), star.services).selectExpr(
        "service",
        "area_id",
        "period",
        "group_count",
        "total_lines",
        "leader_id",
        "100 * leader_lines / double(total_lines) AS leader_share",
        "10000 * (squared_lines / power(total_lines, 2)) AS concentration",
    )
