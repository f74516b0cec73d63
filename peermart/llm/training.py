"""Size-limited sampling of labelled documents, and the optimizer used for model training."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermart.llm.arrays import fill_null_texts
from peermart.operators.joins import small_lookup_join
from peermart.scratch import discarding_intermediates, materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 8_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Full texts with labels and sample weights (how many labelled documents each represents)."""

    texts: pa.LargeStringArray
    labels: pa.Array
    stands_for: np.ndarray

    def __len__(self) -> int:
        return len(self.texts)


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample a roughly equal number of documents per class in ``labels`` (``doc_id``, ``label``).

    Selection uses a hash of the id, so it does not depend on partitioning. Null ids, null labels
    and texts that individually exceed the byte limit are excluded. Rows are deduplicated.
    """
    labelled = labels.select("doc_id", "label").dropna().distinct()
    with discarding_intermediates(docs.sparkSession):
        matched = materialize(
            labelled.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        class_sizes = materialize(matched.groupBy("label").count(), "class-sizes")
        # A uniform value times the class size approximates the row's rank within its class.
        rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
        ranked = small_lookup_join(matched, class_sizes, ["label"]).withColumn(
            "rank", rank
        )
        sampled = ranked.filter(F.col("rank") <= 2 * limits.rows)
        sampled = sampled.orderBy("rank", "doc_id", "label").limit(limits.rows)
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        rows = _apply_sample_limits(
            texts.join(F.broadcast(sampled), "doc_id"), limits
        ).toArrow()
    labels = rows["label"].combine_chunks()
    return Sample(fill_null_texts(rows["text"]), labels, rows["stands_for"].to_numpy())


def _apply_sample_limits(sampled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Apply the row and byte limits. Only sizes, not texts, are shuffled to a single partition."""
    sized = sampled.withColumns(
        {"size": F.octet_length("text"), "digest": F.xxhash64("text")}
    )
    candidates = materialize(
        sized.filter(F.col("size") <= limits.text_bytes).distinct(), "sample"
    )
    join_keys = ["doc_id", "label", "digest"]
    rank_window = Window.orderBy("rank", *join_keys)
    within_limits = (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .withColumn("total", F.sum("size").over(rank_window))
        .filter((F.col("place") <= limits.rows) & (F.col("total") <= limits.text_bytes))
        .withColumn(
            "stands_for",
            F.col("count") / F.count("*").over(Window.partitionBy("label")),
        )
        .select(*join_keys, "place", "stands_for")
    )
    ordered = candidates.join(F.broadcast(within_limits), join_keys).orderBy("place")
    return ordered.select("text", "label", "stands_for")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(is_positive: np.ndarray, weights: np.ndarray | float = 1.0) -> float:
    """Return the smoothed log odds of the positive class, or 0 for empty input."""
    positive = np.sum(is_positive * weights)
    negative = np.sum(~is_positive * weights)
    return float(np.log((positive + 0.5) / (negative + 0.5)))


def optimize_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015), decaying the learning rate to 0."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = (
            learning_rate * bias_correction * min(1.0, 2 * (steps - step + 1) / steps)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-7)
            )
