"""Cluster groups by service quality to get fairer peer sets than the whole market."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.model import StarSchema
from peermart.scratch import materialize
from peermart.session import run_concurrently

# Segments are ordered by the first feature.
_PROFILE_FEATURES = {
    "mean_index": "performance_index",
    "mean_complaint_index": "complaint_index",
    "mean_reopen_rate": "reopen_rate",
    "mean_answer_rate": "answered_5d_rate",
}

# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def quality_profiles(star: StarSchema) -> DataFrame:
    """Return the four metric means per group member, dropping members that are missing any."""
    means = [
        F.expr(f"try_divide(double(sum({metric})), count({metric})) AS {feature}")
        for feature, metric in _PROFILE_FEATURES.items()
    ]
    profiles = star.facts.groupBy("group_id").agg(*means).dropna()
    return profiles.join(star.groups, "group_id", "left_semi")


def segment(profiles: DataFrame, num_segments: int = 4, num_runs: int = 4) -> DataFrame:
    """Add ``segment`` from the best of several k-means runs on the standardized features.

    Segments are numbered from 1 by ascending mean index. There are fewer than ``num_segments`` only
    if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    num_clusters = len(
        profiles.select(*_PROFILE_FEATURES).distinct().take(num_segments)
    )
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(1))
    training = profiles.withColumn("features", _standardize_features(profiles))
    kmeans = partial(
        KMeans, k=num_clusters, initSteps=4, maxIter=100, tol=0.002, solver="row"
    )
    tasks = (partial(kmeans(seed=seed).fit, training) for seed in range(num_runs))
    best_model = min(
        run_concurrently(training.sparkSession, *tasks),
        key=lambda m: m.summary.trainingCost,
    )
    predictions = best_model.transform(training)
    cluster_means = (
        predictions.groupBy("prediction")
        .agg(F.avg("mean_index").alias("level"))
        .collect()
    )
    order = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (row.level, row.prediction))
    ]
    segment_id = F.array_position(F.lit(order), F.col("prediction")).cast("int")
    return predictions.select(*profiles.columns, segment_id.alias("segment"))


def _standardize_features(profiles: DataFrame) -> Column:
    """Return a vector column with each feature scaled to zero mean and unit variance."""
    moments = profiles.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _PROFILE_FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(_PROFILE_FEATURES, moments)
    ]
    return array_to_vector(F.array(*scaled))
