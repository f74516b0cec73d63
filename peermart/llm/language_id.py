"""Language identification by error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary classifier over hashed byte
n-grams. A text is assigned the language whose codeword is nearest to the predicted bits under
loss-weighted decoding (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes", 2010), so the prediction tolerates a few bit errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.llm.arrays import BLOCK_BYTES, wrap_texts, text_blocks, to_bytes
from peermart.llm.documents import with_text_results
from peermart.llm.training import (
    Sample,
    SampleLimits,
    Weights,
    optimize_adam,
    draw_stratified_sample,
    sigmoid,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 14
_SPACE_BYTE = 0x20
# Map digits, punctuation and whitespace to a space, since they say little about the language.
_LETTER_OR_SPACE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)
_BATCH_TEXTS = 64
_EXCERPT_CHARS = (8, 4096)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte n-grams."""
    # With this padding, an n-gram crossing into the previous text ends in two spaces and is skipped.
    data, bounds = to_bytes(
        wrap_texts(pc.utf8_lower(texts), " " * (_MAX_NGRAM_SIZE - 1), " ")
    )
    data = _LETTER_OR_SPACE[data]
    all_ends = (
        np.flatnonzero((data[1:] != _SPACE_BYTE) | (data[:-1] != _SPACE_BYTE)) + 1
    )
    counts = np.zeros(len(texts) << _BUCKET_BITS, np.float32)
    for start in range(0, len(all_ends), BLOCK_BYTES):
        ends = all_ends[start : start + BLOCK_BYTES]
        ends_per_text = np.diff(np.searchsorted(ends, bounds))
        bucket_offsets = np.repeat(np.arange(len(texts)) << _BUCKET_BITS, ends_per_text)
        hashes = np.zeros(len(ends), np.uint32)
        for lag in range(_MAX_NGRAM_SIZE):
            hashes = (hashes + data[ends - lag]) * np.uint32(0x9E3779B1)
            np.add.at(
                counts, bucket_offsets + (hashes >> (32 - _BUCKET_BITS)), np.float32(1)
            )
    counts = counts.reshape(len(texts), -1)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def generate_codewords(n_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Generate well-separated codewords of +1 and -1, one row per class.

    For up to six classes, use the exhaustive code of all binary splits. For more, pick the best of
    many random balanced codes, whose length is logarithmic in the number of classes.
    """
    if n_classes <= 6:
        splits = np.arange(1, 2 ** max(n_classes - 1, 0))
        return (splits >> np.arange(n_classes)[:, None] & 1) * 2.0 - 1
    n_bits = math.ceil(10 * math.log2(n_classes))
    balanced_splits = np.tile(np.arange(n_classes)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageClassifier:
    """The languages, their codewords, a linear classifier per bit and the decoding weights."""

    languages: np.ndarray
    code: np.ndarray
    classifiers: np.ndarray
    loss_weights: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, steps: int, seed: int = 0) -> LanguageClassifier:
        """Train bit classifiers on random-length excerpts; weight them by per-language accuracy."""
        rng = np.random.default_rng(seed)
        has_letter = _has_letter(sample.texts)
        texts = sample.texts if has_letter.all() else sample.texts.filter(has_letter)
        labels = sample.labels.filter(has_letter).to_numpy(zero_copy_only=False)
        languages, class_ids = np.unique(labels, return_inverse=True)
        code = generate_codewords(len(languages), rng).astype(np.float32)
        classifiers = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
        if len(languages) < 2:
            return cls(languages, code, classifiers, np.ones_like(code))
        class_sizes = np.bincount(class_ids)
        sampling_probs = 1 / class_sizes[class_ids] / len(languages)

        def batch_gradients() -> Weights:
            rows = rng.choice(len(texts), _BATCH_TEXTS, p=sampling_probs)
            excerpts = [
                _random_excerpt(text, rng) for text in texts.take(rows).to_pylist()
            ]
            features = _ngram_features(pa.array(excerpts))
            errors = sigmoid(features @ classifiers) - (code[class_ids[rows]] > 0)
            return {"classifiers": features.T @ errors / _BATCH_TEXTS}

        optimize_adam(
            {"classifiers": classifiers}, batch_gradients, steps, learning_rate=0.1
        )
        margins = np.vstack(
            [_ngram_features(block) @ classifiers for block in text_blocks(texts)]
        )
        n_correct = np.ones_like(code)
        np.add.at(n_correct, class_ids, margins * code[class_ids] > 0)
        return cls(
            languages,
            code,
            classifiers,
            n_correct / n_correct.sum(axis=1, keepdims=True),
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities using loss-weighted decoding."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.loss_weights * (self.code > 0)).T
        losses += negative_loss @ (self.loss_weights * (self.code < 0)).T
        # Two codewords differ in about half their bits, so twice the loss difference is a log odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(self, texts: pa.Array, min_score_gap: float) -> dict[str, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        gaps = np.ones(len(texts))
        has_letter = _has_letter(texts)
        if len(self.languages) and has_letter.any():
            margins = _ngram_features(texts.filter(has_letter)) @ self.classifiers
            probs = self.decode(margins.astype(float))
            ranked = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
            languages[has_letter] = self.languages[probs.argmax(axis=1)]
            scores[has_letter], gaps[has_letter] = (
                ranked[:, -1],
                ranked[:, -1] - ranked[:, -2],
            )
        return {
            "lang_pred": languages,
            "lang_score": scores,
            "lang_ambiguous": gaps < min_score_gap,
        }


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    """Return a random substring with a log-uniform length, capped at the length of the text."""
    length = min(len(text), int(np.exp(rng.uniform(*np.log(_EXCERPT_CHARS)))))
    start = rng.integers(len(text) - length + 1)
    return text[start : start + length]


def train_language_classifier(
    docs: DataFrame, limits: SampleLimits = SampleLimits(), steps: int = 400
) -> LanguageClassifier:
    """Train a classifier to predict ``lang`` on a stratified sample bounded by ``limits``.

    Rows with no id, no language or no letters in their text are ignored.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return LanguageClassifier.fit(draw_stratified_sample(docs, labels, limits), steps)


def identify_languages(
    docs: DataFrame, code: LanguageClassifier, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``, from the full ``text``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties go to the
    language that sorts first. A text that is null or has no letters is ``und`` with score 0 and is
    not ambiguous. The same applies to every text if the classifier has no languages. Rows are
    classified independently, without truncation, and existing result columns are overwritten.
    Empty input gives empty output.
    """
    schema = "lang_pred string, lang_score double, lang_ambiguous boolean"
    return with_text_results(
        docs, lambda texts: code.identify(texts, min_score_gap), schema
    )


def filter_identified(
    docs: DataFrame, code: LanguageClassifier, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop the rows that ``identify_languages`` marks ``und`` or ambiguous; keep the rest as is.

    If the classifier has no languages it cannot predict, so every text with a letter is kept.
    """
    if not len(code.languages):
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), code, min_score_gap
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & ~F.col("lang_ambiguous")
    return predictions.filter(is_identified).select("row.*")
