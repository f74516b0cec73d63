"""Linear models for estimating a missing headline index and forecasting the answer rate."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermart.functions.numbers import clamp
from peermart.model import HEADLINE_METRIC, RATE_RULES
from peermart.operators import trends
from peermart.scratch import materialize

# Just enough regularization to keep the fit defined when features are constant or collinear.
_RIDGE_PENALTY = 0.001


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit by least squares in one distributed pass and return the prediction as a column expression."""
    examples = training.select(array_to_vector(F.array(*features)), label).toDF(
        "features", "label"
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def in_latest_periods(df: DataFrame, num_periods: int) -> Column:
    """Return a predicate matching the latest ``num_periods`` distinct periods in ``df``."""
    latest = df.select("period").distinct().orderBy(F.desc("period")).take(num_periods)
    return F.col("period").isin([row.period for row in latest])


def impute_index(pivoted: DataFrame, test_periods: int = 3) -> DataFrame:
    """Estimate the headline index of every pivoted row from its other metrics.

    Adds ``role``, ``reported_index`` and ``estimated_index``. The role is ``impute`` for rows without
    an index, ``test`` for held-out rows from the latest periods, and ``train`` for the rest.
    """
    df = materialize(pivoted, "pivoted")
    role = (
        F.when(F.isnull(HEADLINE_METRIC), "impute")
        .when(in_latest_periods(df, test_periods), "test")
        .otherwise("train")
    )
    raw_features = _quality_features()
    df = df.withColumns(
        {"role": role, "reported_index": F.col(HEADLINE_METRIC), **raw_features}
    )
    training = df.filter("role = 'train'")
    training_count, *means = training.agg(
        F.count("*"), *map(F.avg, raw_features)
    ).first()
    estimate = F.lit(None).cast("double")
    if training_count:
        features = [
            F.coalesce(name, F.lit(mean or 0.0))
            for name, mean in zip(raw_features, means)
        ]
        estimate = fit_linear(
            training, features, clamp(F.col("reported_index"), 0, 100)
        )
    return df.withColumn("estimated_index", clamp(estimate, 0, 100)).drop(*raw_features)


def _quality_features() -> dict[str, Column]:
    """Return each published rate, recomputed from its counts when null or out of range."""
    formulas = {
        r.rate: f"100 * try_divide({r.numerator}, {r.denominator})" for r in RATE_RULES
    }
    formulas["complaint_index"] = "1000 * try_divide(complaints, active_lines)"

    def null_if_out_of_range(value: Column) -> Column:
        return F.when(value.between(0, 100), value)

    return {
        f"_{rate}": F.coalesce(
            null_if_out_of_range(F.col(rate)), null_if_out_of_range(F.expr(formula))
        )
        for rate, formula in formulas.items()
    }


def forecast_rates(means: DataFrame, test_periods: int = 6) -> DataFrame:
    """Forecast the latest periods one month ahead, using a model trained on earlier periods.

    A monthly mean is a noisy observation of the group's underlying level. The model fits reversion
    to the group's recent and long-run means, plus seasonality.
    """
    group_window = Window.partitionBy("group_name").orderBy("period")
    lookbacks = {"last_3": -3, "last_12": -12, "all_earlier": Window.unboundedPreceding}
    history = trends.with_changes(means).select(
        "period",
        "group_name",
        "previous_period",
        F.col("mean_rate").alias("actual_rate"),
        F.col("previous_mean").alias("previous_rate"),
        *[
            F.avg(clamp(F.col("mean_rate"), 0, 100))
            .over(group_window.rowsBetween(start, -1))
            .alias(name)
            for name, start in lookbacks.items()
        ],
    )
    history = materialize(history, "history")
    is_test = in_latest_periods(history, test_periods)
    examples = history.filter("previous_period IS NOT NULL")
    training = examples.filter(~is_test)
    previous = forecast = clamp(F.col("previous_rate"), 0, 100)
    if not training.isEmpty():
        reversion_features = [F.col(name) - previous for name in lookbacks]
        seasonal_features = [
            trig_fn(F.month("period") * (math.tau / 12)) for trig_fn in (F.sin, F.cos)
        ]
        rate_change = clamp(F.col("actual_rate"), 0, 100) - previous
        forecast = previous + fit_linear(
            training, [*reversion_features, *seasonal_features], rate_change
        )
    return (
        examples.filter(is_test)
        .withColumn("forecast_rate", clamp(forecast, 0, 100))
        .select("period", "group_name", "actual_rate", "previous_rate", "forecast_rate")
    )
