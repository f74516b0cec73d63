"""Multi-label toxicity prediction with a classifier chain (Read et al., 2011).

Each classifier is a sparse logistic regression over a text's terms and the probabilities predicted
by earlier classifiers. It is trained on out-of-fold probabilities, so the weight it gives earlier
classifiers reflects their accuracy on unseen texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.functions.text import sql_name
from peermart.llm.arrays import (
    TokenizedTexts,
    from_bytes,
    string_hashes,
    text_blocks,
    to_bytes,
)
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

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Each classifier keeps at most this many of its category's most predictive terms.
_MAX_TERMS = 20_000
# Minimum likelihood-ratio statistic for a term to be selected (p = 0.001).
_MIN_CHI_SQUARED = 10.83
_REGULARIZATION = 0.1
_TRAINING_STEPS = 200


def _terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words, treating each run of ASCII punctuation as a separate term."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    is_punctuation = _IS_PUNCTUATION[data]
    splits = np.flatnonzero(is_punctuation[1:] != is_punctuation[:-1]) + 1
    return TokenizedTexts(
        from_bytes(
            np.insert(data, splits, 0x20), offsets + np.searchsorted(splits, offsets)
        )
    )


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix for ``n_texts`` texts, in coordinate (COO) format."""

    n_texts: int
    vocabulary: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count the terms in each full text. The vocabulary stores 64-bit term hashes."""
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
        row_offset = 0
        for block in text_blocks(texts):
            words = _terms(block)
            encoded = words.strings.dictionary_encode()
            packed_keys = words.text_of << 32 | encoded.indices.to_numpy()
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            hashes = string_hashes(encoded.dictionary)[packed_keys & 0xFFFFFFFF]
            parts.append(
                (
                    (packed_keys >> 32).astype(np.int32) + row_offset,
                    hashes,
                    counts.astype(np.int32),
                )
            )
            row_offset += len(block)
        text, hashes, count = map(np.concatenate, zip(*parts))
        terms = pa.array(hashes).dictionary_encode()
        return cls(
            row_offset,
            terms.dictionary.to_numpy(),
            text,
            terms.indices.to_numpy(),
            count,
        )


class _ClassifierFeatures:
    """Features for one classifier: selected terms, distinct term count and earlier predictions."""

    def __init__(
        self, counts: TermCounts, terms: np.ndarray, previous_probs: np.ndarray
    ) -> None:
        columns = (
            pc.index_in(counts.vocabulary, pa.array(terms)).fill_null(-1).to_numpy()
        )
        entries = np.flatnonzero(columns[counts.term] >= 0)
        self._text = counts.text[entries]
        self._column = columns[counts.term[entries]]
        self._value = 2 - 1 / counts.count[entries]
        self._terms = len(terms)
        n_distinct_terms = np.bincount(counts.text, minlength=counts.n_texts)
        self._context = np.column_stack(
            [np.ones(counts.n_texts), np.sqrt(n_distinct_terms) / 20, previous_probs]
        )

    def logits(self, weights: Weights) -> np.ndarray:
        products = self._value * weights["terms"][self._column]
        term_logits = np.bincount(self._text, products, len(self._context))
        return term_logits + self._context @ weights["context"]

    def gradients(self, errors: np.ndarray) -> Weights:
        term_gradients = np.bincount(
            self._column, self._value * errors[self._text], self._terms
        )
        return {"terms": term_gradients, "context": errors @ self._context}


@dataclass(frozen=True)
class CategoryClassifier:
    """A linear model for one category, stored as term hashes and weights."""

    terms: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        counts: TermCounts,
        previous_probs: np.ndarray,
        is_positive: np.ndarray,
        sample_weights: np.ndarray,
    ) -> CategoryClassifier:
        """Fit an L2-regularized logistic regression with sample weights, which may be 0."""
        terms, log_ratios = _select_predictive_terms(
            counts, is_positive, sample_weights > 0
        )
        features = _ClassifierFeatures(counts, terms, previous_probs)
        weights = {
            "terms": np.zeros(len(terms)),
            "context": np.zeros(2 + previous_probs.shape[1]),
        }
        weights["context"][0] = log_odds(is_positive, sample_weights)
        initial_context = weights["context"].copy()

        def compute_gradients() -> Weights:
            grads = features.gradients(
                sample_weights * (sigmoid(features.logits(weights)) - is_positive)
            )
            # Terms that are more specific to the category are regularized less.
            return {
                "terms": grads["terms"]
                + _REGULARIZATION * weights["terms"] / log_ratios**2,
                "context": grads["context"]
                + _REGULARIZATION * (weights["context"] - initial_context),
            }

        optimize_adam(weights, compute_gradients, _TRAINING_STEPS, learning_rate=0.2)
        return cls(terms, weights)

    def probabilities(
        self, counts: TermCounts, previous_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            _ClassifierFeatures(counts, self.terms, previous_probs).logits(self.weights)
        )


def _select_predictive_terms(
    counts: TermCounts, is_positive: np.ndarray, is_train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms significantly more common in positive texts, and their log frequency ratios."""
    n_pos, n_neg = (
        np.bincount(counts.term[mask[counts.text]], minlength=len(counts.vocabulary))
        for mask in (is_train & is_positive, is_train & ~is_positive)
    )
    pos_fraction = (n_pos.sum() + 1) / (n_pos.sum() + n_neg.sum() + 2)
    candidates = np.flatnonzero(n_pos > 1)
    n_pos = n_pos[candidates]
    n_neg = n_neg[candidates]
    log_ratios = np.log((n_pos / pos_fraction + 1) / (n_neg / (1 - pos_fraction) + 1))
    g_statistic = 2 * (
        n_pos * np.log(n_pos / (n_pos + n_neg) / pos_fraction)
        + n_neg * np.log(np.maximum(n_neg, 1) / (n_pos + n_neg) / (1 - pos_fraction))
    )
    significant = np.flatnonzero((log_ratios > 1) & (g_statistic >= _MIN_CHI_SQUARED))
    selected = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:_MAX_TERMS]
    ]
    return counts.vocabulary[candidates[selected]], log_ratios[selected]


@dataclass(frozen=True)
class ToxicityChain:
    """One classifier per category, in prediction order."""

    links: dict[str, CategoryClassifier]

    @classmethod
    def fit(
        cls, sample: Sample, categories: Sequence[str], folds: int
    ) -> ToxicityChain:
        counts = TermCounts.of(sample.texts)
        # Assign duplicate texts to the same fold to prevent leakage into out-of-fold predictions.
        fold_ids = string_hashes(sample.texts) % folds
        previous_probs = np.zeros((len(sample), 0))
        classifiers = {}
        for category in categories:
            labels = sample.labels.field(category)
            is_positive = labels.fill_null(False).to_numpy(zero_copy_only=False)
            sample_weights = (
                labels.is_valid().to_numpy(zero_copy_only=False) * sample.stands_for
            )
            sample_weights = sample_weights * len(sample) / max(sample_weights.sum(), 1)
            classifiers[category] = CategoryClassifier.fit(
                counts, previous_probs, is_positive, sample_weights
            )
            if len(classifiers) < len(categories):
                oof_probs = np.zeros(len(sample))
                for held_out in (fold_ids == fold for fold in range(folds)):
                    classifier = CategoryClassifier.fit(
                        counts, previous_probs, is_positive, sample_weights * ~held_out
                    )
                    oof_probs[held_out] = classifier.probabilities(
                        counts, previous_probs
                    )[held_out]
                previous_probs = np.column_stack([previous_probs, oof_probs])
        return cls(classifiers)

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        counts, probs = TermCounts.of(texts), np.zeros((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.probabilities(counts, probs)])
        return {f"{name}_score": column for name, column in zip(self.links, probs.T)}


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(),
    folds: int = 4,
) -> ToxicityChain:
    """Fit a classifier chain on a sample of the labelled documents, bounded by ``limits``.

    ``labels`` has ``doc_id`` and a 0/1 column per category. A null label excludes the document
    from that category's classifier only. A category with no labels is scored 0.5.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds")
    label_cols = [
        F.col(sql_name(name)).cast("boolean").alias(name) for name in categories
    ]
    labelled = labels.filter(F.coalesce(*label_cols).isNotNull())
    sample = draw_stratified_sample(
        docs, labelled.select("doc_id", F.struct(*label_cols).alias("label")), limits
    )
    return ToxicityChain.fit(sample, categories, folds)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a ``<category>_score`` probability column per category, based on the full ``text``.

    Rows are scored independently and without truncation, so duplicates get the same scores. Other
    columns may have any type; those named like an output column are overwritten. Null or empty
    text has no terms and gets the chain's base rates. Empty input gives empty output.
    """
    schema = ", ".join(f"{sql_name(f'{name}_score')} double" for name in chain.links)
    return with_text_results(docs, chain.scores, schema)
