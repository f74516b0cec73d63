"""Monthly means explained as one level per group plus one effect per month, by least squares.

Given the month effects, a group's level is just its mean residual. Substituting that leaves one
equation per month, however many groups there are. Tasks sum up those equations, and only they,
months by months in size, are solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermart.functions.periods import month_number
from peermart.scratch import materialize


def expected_rates(means: DataFrame) -> DataFrame:
    """Per period and group_name: mean_rate, and the fitted ``expected_rate``."""
    own_months = Window.partitionBy("group_name")
    centred = means.select(
        "period",
        "group_name",
        "mean_rate",
        month_number().alias("month"),
        F.avg("mean_rate").over(own_months).alias("group_mean"),
    )
    centred = materialize(centred, "centred")
    effect = _month_lookup(_solve_month_effects(centred), "double")
    expected = F.col("group_mean") + effect - F.avg(effect).over(own_months)
    return centred.select(
        "period", "group_name", "mean_rate", expected.alias("expected_rate")
    )


def _month_lookup(values: dict[int, float], sql_type: str) -> Column:
    """The value for the row's ``month``, from a literal map."""
    entries = ", ".join(
        f"{month}, {sql_type}('{value}')" for month, value in values.items()
    )
    return F.expr(f"cast(map({entries}) AS map<int, {sql_type}>)[month]")


def _solve_month_effects(centred: DataFrame) -> dict[int, float]:
    """One solution of the normal equations. All solutions give the same fitted values."""
    deviation = F.sum(F.col("mean_rate") - F.col("group_mean"))
    margins = sorted(centred.groupBy("month").agg(F.count("*"), deviation).collect())
    if not margins:
        return {}
    months, groups_seen, deviations = zip(*margins)
    index = _month_lookup(
        {month: position for position, month in enumerate(months)}, "int"
    )
    # A group has one row per month, so the calendar bounds the list.
    attendance = centred.groupBy("group_name").agg(
        F.collect_list(index).alias("months")
    )
    shared = (
        attendance.select("months")
        .mapInArrow(
            partial(_sum_month_cooccurrence, size=len(months)),
            "cell bigint, weight double",
        )
        .groupBy("cell")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    equations = np.diag(np.array(groups_seen, dtype=float))
    equations.flat[shared["cell"].to_numpy()] -= shared["weight"].to_numpy()
    effects = np.linalg.lstsq(equations, np.array(deviations), rcond=1e-12)[0]
    return dict(zip(months, effects.tolist()))


def _sum_month_cooccurrence(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """For each two months, the sum of 1 / (months seen) over the groups seen in both."""
    weights = np.zeros((size, size))
    for batch in batches:
        seen = np.zeros((batch.num_rows, size))
        months = batch["months"]
        seen[pc.list_parent_indices(months).to_numpy(), months.flatten().to_numpy()] = 1
        weights += seen.T @ (seen / seen.sum(axis=1, keepdims=True))
    cells = np.flatnonzero(weights)
    yield pa.record_batch({"cell": cells, "weight": weights.flat[cells]})
