"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.llm.arrays import (
    HASH_MULTIPLIER,
    RollingHashes,
    TokenizedTexts,
    covered,
    segment_sums,
)
from peermart.llm.documents import with_text_results

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    ``max_gram_coverage`` maps an n-gram size to the maximum fraction of word characters covered by
    repeated n-grams. The defaults come from Rae et al., "Scaling Language Models" (2021), doubled
    because the first occurrence is also counted here.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_line_coverage: float = 0.2
    max_gram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )


def measure_repetition(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Add repetition metrics computed over the full ``text``:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line, and
      ``line_coverage``, their fraction of the characters in all non-blank lines;
    - ``n_repeat_words``, the number of words covered by repeated trigrams;
    - ``gram_coverage_<n>`` for each size, the fraction of word characters in repeated n-grams.

    All metrics are 0 for null or empty text. Rows are measured independently without truncation,
    and existing columns with these names are replaced. Empty input gives an empty result.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ratio_cols = ("line_coverage", *(f"gram_coverage_{size}" for size in ngram_sizes))
    fields = [f"{name} long" for name in count_cols] + [
        f"{name} double" for name in ratio_cols
    ]
    return with_text_results(
        docs, lambda texts: _measure_texts(texts, ngram_sizes), ", ".join(fields)
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the ``measure_repetition`` columns and the flags ``base_failed`` and ``kept``.

    A text fails the base rules if it is too short (including null and empty texts) or has too many
    repeated words. It is kept if it passes them and no other metric exceeds its threshold. A value
    equal to its threshold passes.
    """
    metrics = measure_repetition(docs, list(rules.max_gram_coverage))
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    base_failed = (words < rules.min_words) | (
        100 * repeated > rules.max_repeat_percent * words
    )
    passes_rules = ~base_failed & (
        F.col("n_symbols") <= rules.max_symbols_per_word * words
    )
    passes_rules &= F.col("line_coverage") <= rules.max_line_coverage
    for size, threshold in rules.max_gram_coverage.items():
        passes_rules &= F.col(f"gram_coverage_{size}") <= threshold
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _measure_texts(
    texts: pa.Array, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.strings).to_numpy()
    word_chars = segment_sums(word_lengths, words.bounds)
    symbol_positions = np.flatnonzero(_IS_SYMBOL[words.data])
    metrics = _measure_duplicate_lines(texts) | {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
    }
    for size, starts in _find_repeated_ngrams(
        words, sorted({_REPEAT_WINDOW, *ngram_sizes})
    ):
        is_covered = covered(starts, size, len(words))
        if size == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = segment_sums(is_covered, words.bounds)
        if size in ngram_sizes:
            repeated_chars = segment_sums(word_lengths * is_covered, words.bounds)
            metrics[f"gram_coverage_{size}"] = repeated_chars / np.maximum(
                word_chars, 1
            )
    return metrics


def _find_repeated_ngrams(
    words: TokenizedTexts, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the start positions of n-grams that repeat within their text.

    ``sizes`` must be ascending. The prefix of a repeated n-gram also repeats, so each size checks
    only the positions found for the previous one.
    """
    hashes = RollingHashes(words)
    starts = np.arange(len(words))
    for size in sizes:
        starts = starts[starts + size <= words.bounds[words.text_of[starts] + 1]]
        text_keys = words.text_of[starts].astype(np.uint64) * np.uint64(HASH_MULTIPLIER)
        ngram_ids = (
            pa.array(hashes.at(starts, size) + text_keys)
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        yield size, starts


def _measure_duplicate_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_by_text.flatten(), r"[^\x20\x09-\x0D]")
    lines = lines_by_text.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    line_lengths = pc.utf8_length(lines).to_numpy()
    duplicate_chars = np.bincount(text_indices, line_lengths * is_duplicate, len(texts))
    total_chars = np.bincount(text_indices, line_lengths, len(texts))
    return {
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
        "line_coverage": duplicate_chars / np.maximum(total_chars, 1),
    }
