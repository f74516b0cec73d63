"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk passes through byte embedding, convolution,
max pooling and a hidden layer. The chunk representations are averaged to give one probability, so
the whole text contributes and the score does not scale with its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.llm.arrays import lengths_to_offsets, segment_ids, to_bytes
from peermart.llm.documents import with_text_results
from peermart.llm.training import (
    Sample,
    SampleLimits,
    Weights,
    optimize_adam,
    draw_stratified_sample,
    log_odds,
    sigmoid,
)

_EMBEDDING = 8
_FILTER_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
# Chunks overlap by the filter width minus one, so no window is lost at a chunk boundary.
_STRIDE = 64
_CHUNK_SIZE = _STRIDE + _FILTER_WIDTH - 1
_PADDING_ID = 256

# Sized so that a batch's activations fit in one CPU core's cache.
_CHUNKS_PER_BATCH = 64
_BATCH_TEXTS, _BATCH_CHUNKS_PER_TEXT = 32, 3
_DROPOUT = 0.25
_LETTERS = np.arange(ord("a"), ord("z") + 1)


class _Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text gets one all-padding chunk."""

    def __init__(self, texts: pa.Array) -> None:
        data, byte_offsets = to_bytes(texts)
        self._symbols = np.append(data, np.uint16(_PADDING_ID))
        last_start = np.maximum(np.diff(byte_offsets) - _CHUNK_SIZE, 0)
        self.counts = -(-last_start // _STRIDE) + 1
        self.bounds = lengths_to_offsets(self.counts)
        self.text_of = segment_ids(self.bounds)
        index_in_text = np.arange(len(self.text_of)) - self.bounds[self.text_of]
        offset_in_text = np.minimum(index_in_text * _STRIDE, last_start[self.text_of])
        self._starts = byte_offsets[self.text_of] + offset_in_text
        self._ends = byte_offsets[self.text_of + 1]

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return one row of byte ids per selected chunk, padded past the end of the text."""
        positions = self._starts[indices, None] + np.arange(_CHUNK_SIZE)
        return self._symbols[
            np.where(positions < self._ends[indices, None], positions, -1)
        ]


class _Activations:
    """The forward pass for a batch of chunks, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, byte_ids: np.ndarray) -> None:
        self._weights, self._symbols = weights, byte_ids
        embedded = (
            weights["embedding"].take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        )
        patches = sliding_window_view(embedded, _FILTER_WIDTH * _EMBEDDING, 1)[
            :, ::_EMBEDDING
        ]
        patches_by_position = np.ascontiguousarray(patches.transpose(1, 0, 2))
        self._patches = patches_by_position.reshape(-1, _FILTER_WIDTH * _EMBEDDING)
        self._responses = (self._patches @ weights["filters"]).reshape(
            _STRIDE, -1, _FILTERS
        )
        self._pooled = self._responses.max(axis=0)
        self.hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )

    def gradients(self, d_hidden: np.ndarray) -> Weights:
        """Backpropagate the hidden layer's output gradient and return the weight gradients."""
        d_preactivation = d_hidden * (self.hidden > 0)
        is_max = (self._responses == self._pooled).astype(np.float32)
        d_max = d_preactivation @ self._weights["hidden"].T / is_max.sum(axis=0)
        d_conv = (is_max * d_max).reshape(-1, _FILTERS)
        d_embedded = np.zeros((_EMBEDDING, _CHUNK_SIZE, len(self._symbols)), np.float32)
        d_patches = self._weights["filters"] @ d_conv.T
        for offset, grad in enumerate(
            d_patches.reshape(_FILTER_WIDTH, _EMBEDDING, _STRIDE, -1)
        ):
            d_embedded[:, offset : offset + _STRIDE] += grad
        byte_ids = self._symbols.T.ravel().astype(np.intp)
        d_table = [
            np.bincount(byte_ids, grad.ravel(), _PADDING_ID + 1) for grad in d_embedded
        ]
        return {
            "embedding": np.stack(d_table, axis=1),
            "filters": self._patches.T @ d_conv,
            "hidden": self._pooled.T @ d_preactivation,
            "hidden_bias": d_preactivation.sum(axis=0),
        }


@dataclass(frozen=True)
class QualityNetwork:
    """The trained network, with about 5,600 parameters regardless of corpus size."""

    weights: Weights

    @classmethod
    def fit(cls, sample: Sample, steps: int, seed: int = 0) -> QualityNetwork:
        """Train on class-balanced batches of random chunks, then correct for the class prior.

        Labels are often scarce, so each step applies filter dropout and augments some negative
        examples by letter substitution. This keeps the network from memorizing their words.
        """
        rng = np.random.default_rng(seed)
        weights = _init_weights(rng)
        is_good = sample.labels.to_numpy(zero_copy_only=False).astype(bool)
        class_rows = [np.flatnonzero(is_good), np.flatnonzero(~is_good)]
        chunks = _Chunks(sample.texts)

        def compute_batch_gradients() -> Weights:
            batch = np.concatenate(
                [rng.choice(rows, _BATCH_TEXTS // 2) for rows in class_rows]
            )
            # Divide each text into equal segments and sample one chunk from each.
            jitter = rng.random((len(batch), _BATCH_CHUNKS_PER_TEXT))
            fractions = (
                jitter + np.arange(_BATCH_CHUNKS_PER_TEXT)
            ) / _BATCH_CHUNKS_PER_TEXT
            indices = chunks.bounds[batch, None] + (
                fractions * chunks.counts[batch, None]
            ).astype(int)
            byte_ids = chunks.symbols(indices.ravel())
            augment = np.repeat(
                ~is_good[batch] & (rng.random(len(batch)) < 0.5), indices.shape[1]
            )
            byte_ids[augment] = _substitute_letters(byte_ids[augment], rng)
            dropout_mask = np.float32(rng.random(_FILTERS) >= _DROPOUT) / (1 - _DROPOUT)
            masked_weights = weights | {"filters": weights["filters"] * dropout_mask}
            gradients = _loss_gradients(masked_weights, byte_ids, is_good[batch])
            return gradients | {"filters": gradients["filters"] * dropout_mask}

        if all(len(rows) for rows in class_rows):
            optimize_adam(weights, compute_batch_gradients, steps, learning_rate=0.01)
        weights["output_bias"] += log_odds(is_good, sample.stands_for)
        return cls(weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good quality, using all of its chunks."""
        chunks = _Chunks(texts)
        logits = np.empty(len(chunks.text_of))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            hidden = _Activations(self.weights, chunks.symbols(batch)).hidden
            logits[batch] = hidden @ self.weights["output"]
        mean_logits = np.bincount(chunks.text_of, logits, len(texts)) / chunks.counts
        return sigmoid(mean_logits + self.weights["output_bias"])


def _init_weights(rng: np.random.Generator) -> Weights:
    patch_size = _FILTER_WIDTH * _EMBEDDING
    hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN))
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
        "filters": rng.normal(0, patch_size**-0.5, (patch_size, _FILTERS)),
        # Max-pooled values are all positive; zero-mean weights avoid starting with dead ReLUs.
        "hidden": hidden - hidden.mean(axis=0),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _substitute_letters(byte_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Map each lowercase letter to one sampled from the chunks. Negative labels remain valid."""
    replacements = np.arange(_PADDING_ID + 1)
    letters = np.concatenate([byte_ids[np.isin(byte_ids, _LETTERS)], _LETTERS])
    replacements[_LETTERS] = rng.choice(letters, len(_LETTERS))
    return replacements[byte_ids]


def _loss_gradients(
    weights: Weights, byte_ids: np.ndarray, is_good: np.ndarray
) -> Weights:
    """Compute mean cross-entropy gradients. Each text needs equally many rows in ``byte_ids``."""
    activations = _Activations(weights, byte_ids)
    chunks_per_text = len(byte_ids) // len(is_good)
    mean_hidden = activations.hidden.reshape(
        len(is_good), chunks_per_text, _HIDDEN
    ).mean(axis=1)
    predicted = sigmoid(mean_hidden @ weights["output"] + weights["output_bias"])
    d_logits = (predicted - is_good) / len(is_good)
    d_hidden = np.outer(
        np.repeat(d_logits / chunks_per_text, chunks_per_text), weights["output"]
    )
    output_grads = {
        "output": d_logits @ mean_hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return activations.gradients(d_hidden) | output_grads


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 1500,
) -> QualityNetwork:
    """Train the network on a stratified sample of the labelled documents, bounded by ``limits``.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad, null for unknown. With only
    one class the network predicts its smoothed prior for every text, and with no labels 0.5.
    """
    targets = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("label")
    )
    return QualityNetwork.fit(draw_stratified_sample(docs, targets, limits), steps)


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good quality.

    Rows are scored independently, so duplicates get the same score. Other columns pass through,
    but an existing ``quality_score`` is replaced. Null text is scored as empty, and long texts are
    processed in batches of chunks. Empty input gives an empty result.
    """
    return with_text_results(
        docs,
        lambda texts: {"quality_score": network.probabilities(texts)},
        "quality_score double",
    )
