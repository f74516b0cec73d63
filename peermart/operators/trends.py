"""Monthly means per group, their percent changes, and each group's gap to the market.

Facts are pre-aggregated before the shuffle, so a dominant group causes no skew, and every window
partition holds only one group's months.

``by`` lists extra grouping columns, such as service or area, that define separate markets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermart.functions.numbers import percent_change
from peermart.functions.text import sql_name, sql_string_literal
from peermart.model import METRIC_NAMES, METRICS, PEERS, REPORT_METRIC, StarSchema
from peermart.operators.joins import fits_broadcast, lookup_join
from peermart.operators.star import with_month


def sum_by_group_name(
    df: DataFrame, star: StarSchema, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``columns`` by period and group_name. ``df`` must contain month_id and group_id.

    Dimension members with the same name count as one group. If the dimension is too large to
    broadcast, rows are pre-aggregated per member to avoid hot keys in the join.
    """
    sum_exprs = [F.expr(f"sum({column}) AS {column}") for column in columns]
    with_period = with_month(df, star.months)
    if fits_broadcast(star.groups):
        enriched = with_period.join(F.broadcast(star.groups), "group_id")
    elif "area_id" in by:
        # A national group appears in every area, so it would remain a hot key after aggregation.
        enriched = lookup_join(with_period, star.groups, ["group_id"])
    else:
        enriched = (
            with_period.groupBy(*by, "period", "group_id")
            .agg(*sum_exprs)
            .join(star.groups, "group_id")
        )
    return enriched.groupBy(*by, "period", "group_name").agg(*sum_exprs)


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace the exact ``total`` with ``mean_rate``. Dividing last keeps it order-independent."""
    return totals.withColumn("mean_rate", F.expr("double(total) / facts")).drop("total")


def group_totals(
    star: StarSchema, metric: str = REPORT_METRIC, by: Sequence[str] = ()
) -> DataFrame:
    """Return the metric's non-null count (``facts``) and ``total`` per period and group_name."""
    values = star.facts.selectExpr("*", "1 AS facts", f"{metric} AS total")
    return sum_by_group_name(
        values.filter("total IS NOT NULL"), star, ["facts", "total"], by
    )


def group_means(
    star: StarSchema, metric: str = REPORT_METRIC, by: Sequence[str] = ()
) -> DataFrame:
    """Return the metric's non-null count (``facts``) and ``mean_rate`` by period and group_name."""
    return with_mean(group_totals(star, metric, by))


def with_changes(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add previous_period, previous_mean (0 for the first observation) and change_pct.

    The previous period is the last observed month, which may not be the previous calendar month.
    """
    series_window = Window.partitionBy(*by, "group_name").orderBy("period")
    return means.select(
        "*",
        F.lag("period").over(series_window).alias("previous_period"),
        F.lag("mean_rate", 1, 0.0).over(series_window).alias("previous_mean"),
    ).withColumn(
        "change_pct", percent_change(F.col("mean_rate"), F.col("previous_mean"))
    )


def changes_per_metric(star: StarSchema) -> DataFrame:
    """Compute ``change_pct`` for each metric, period and group_name with a non-null mean.

    The twelve metrics stay in wide format through all shuffles and are unpivoted last. Values are
    scaled to whole numbers, which doubles sum exactly and much faster than decimals.
    """
    measures = {
        f"{m.name}_units": f"rint(double({m.name}) * {10**m.scale})" for m in METRICS
    }
    measures |= {f"{name}_facts": f"int({name} IS NOT NULL)" for name in METRIC_NAMES}
    values = star.facts.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in measures.items())
    )
    keys = ["period", "group_name"]
    mean_exprs = [
        f"try_divide({name}_units, {name}_facts) AS {name}" for name in METRIC_NAMES
    ]
    window_sql = "IGNORE NULLS OVER (PARTITION BY group_name ORDER BY period)"
    stack_args = ", ".join(f"'{name}', {name}, {name}_before" for name in METRIC_NAMES)
    return (
        sum_by_group_name(values, star, list(measures))
        .selectExpr(*keys, *mean_exprs)
        .selectExpr(
            "*",
            *(f"lag({name}) {window_sql} AS {name}_before" for name in METRIC_NAMES),
        )
        .selectExpr(
            *keys, f"stack({len(METRICS)}, {stack_args}) AS (metric, mean, before)"
        )
        .filter("mean IS NOT NULL")
        .select(
            "metric",
            *keys,
            percent_change(F.col("mean"), F.col("before")).alias("change_pct"),
        )
    )


def with_market_gap(changes: DataFrame) -> DataFrame:
    """Add the month's mean_change over all groups, groups_compared, and the row's gap.

    A positive gap means that the group grew less than the market. The market aggregate has one row
    per month and is broadcast; a window partitioned by month would put all groups in one task.
    """
    market = changes.groupBy("period").agg(
        F.avg("change_pct").alias("mean_change"),
        F.count("change_pct").alias("groups_compared"),
    )
    joined = changes.join(F.broadcast(market), "period")
    return joined.withColumn("gap", F.col("mean_change") - F.col("change_pct"))


def peer_report(
    changes: DataFrame, peers: Sequence[str] = PEERS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean change across all groups per period, with one gap column per peer."""
    return changes.groupBy(*by, "period").agg(*map(F.expr, _report_columns(peers)))


def peer_report_query(
    tables: Mapping[str, str], metric: str = REPORT_METRIC, peers: Sequence[str] = PEERS
) -> str:
    """Build the Spark SQL query that defines the peer report view.

    ``tables`` maps dim_month, dim_group and fact_performance to their SQL table references.
    """
    if metric not in METRIC_NAMES:
        raise ValueError(
            f"Unknown metric {metric!r}. Choose from: {', '.join(METRIC_NAMES)}"
        )
    return f"""
        WITH member_totals AS (
            SELECT month_id, group_id, count(*) AS facts, sum({metric}) AS total
            FROM {tables["fact_performance"]}
            WHERE {metric} IS NOT NULL
            GROUP BY month_id, group_id
        ), means AS (
            SELECT period, group_name, double(sum(total)) / sum(facts) AS mean_rate
            FROM member_totals
            JOIN {tables["dim_month"]} USING (month_id)
            JOIN {tables["dim_group"]} USING (group_id)
            GROUP BY period, group_name
        ), series AS (
            SELECT *, lag(mean_rate) OVER (PARTITION BY group_name ORDER BY period) AS previous
            FROM means
        ), changes AS (
            SELECT *, try_divide(100 * (mean_rate - previous), previous) AS change_pct FROM series
        )
        SELECT period, {", ".join(_report_columns(peers))}
        FROM changes
        GROUP BY period
        ORDER BY period
    """


def _report_columns(peers: Sequence[str]) -> list[str]:
    """Build the market mean and peer gap expressions for one aggregation, avoiding a self-join."""
    gap_exprs = [
        f"avg(change_pct) - avg(change_pct) FILTER (WHERE group_name = {sql_string_literal(peer)})"
        f" AS {sql_name(peer.lower())}"
        for peer in peers
    ]
    return ["avg(change_pct) AS mean_change", *gap_exprs]
