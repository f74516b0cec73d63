"""Substring deduplication: remove passages that already occur in an earlier document.

A window is a fixed number of consecutive words. A word is removed if a window that covers it also
occurs in a document with a smaller id. The corpus is sharded once and read three times:

1. Anchors. A window's anchor is the minimum hash of its shorter word n-grams (winnowing; Schleimer
   et al., 2003). Equal windows have equal anchors, so a window can only repeat if its anchor does.
2. Confirmation. The passages around repeated anchors are shuffled by anchor and their windows are
   compared word by word. Each shard receives the positions of its repeated passages and the first
   document that contains each one.
3. Search. Each shard compiles its confirmed passages into Aho-Corasick automata and streams all of
   its documents through them to locate every occurrence.

Hashes are only used to group candidates, so the result is exact. Each shard deduplicates its
anchors and passages before the shuffle, and automaton size is independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermart.llm import arrays
from peermart.llm.arrays import RollingHashes, TokenizedTexts
from peermart.llm.documents import (
    SHARD_BYTES,
    estimate_shard_count,
    shard_result_schema,
    unpack_shard_texts,
    shard_documents,
    unshard_documents,
)

_CANDIDATE_SCHEMA = (
    "bucket int, shard int, passage string, start long, first_doc long, last_doc long"
)
_CONFIRMED_SCHEMA = (
    "shard int, start long, n_windows long, first_doc long, is_sole boolean"
)
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start long, length long>>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """The window length in words, plus performance settings that never affect the result.

    A larger ``anchor_words`` gives more anchors but fewer chance matches. If an anchor occurs more
    than ``hot_anchor`` times, its windows are partitioned by their own hash to avoid skew.
    An automaton built from ``automaton_bytes`` of passages uses about 100 times that in memory.
    """

    window: int = 13
    anchor_words: int = 6
    hot_anchor: int = 5_000
    shard_bytes: int = SHARD_BYTES
    automaton_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.anchor_words) < 1:
            raise ValueError("Windows and anchors need at least one word")


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove repeated passages from ``text``; add ``n_words``, ``n_removed`` and ``removed_spans``.

    Windows are matched against the original input, and spans use 0-based word offsets into it.
    Whitespace between remaining words is preserved. Repeats within a document, or across rows with
    the same ``doc_id``, are kept unless a document with a smaller id also contains the passage.
    Rows with a null id are excluded from matching. A null text stays null and, like an empty one,
    has no words. Texts are searched without truncation. Existing result columns are overwritten.
    Empty input gives empty output.
    """
    n_shards = estimate_shard_count(docs, config.shard_bytes)
    shards = shard_documents(docs, n_shards)
    anchors = _find_repeated_anchors(shards, config)
    passages = _find_repeated_passages(shards, anchors, config, n_shards)
    cleaned = (
        shards.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(
            lambda shard, confirmed: _remove_shard_passages(shard, confirmed, config),
            shard_result_schema(shards, _RESULT_SCHEMA),
        )
    )
    return unshard_documents(cleaned, docs)


def _find_repeated_anchors(shards: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each shard's anchors that occur more than once in the corpus, flagging hot keys."""
    anchor_counts = shards.groupBy("shard").applyInArrow(
        lambda shard: _count_anchors(shard, config),
        "shard int, anchor long, occurrences int",
    )
    return (
        anchor_counts.withColumn(
            "total", F.sum("occurrences").over(Window.partitionBy("anchor"))
        )
        .filter("total > 1")
        .select("shard", "anchor", (F.col("total") > config.hot_anchor).alias("is_hot"))
    )


def _find_repeated_passages(
    shards: DataFrame, anchors: DataFrame, config: PassageSearchConfig, n_buckets: int
) -> DataFrame:
    """Return, per shard, one position of each repeated passage and the first document with it."""
    candidates = (
        shards.groupBy("shard")
        .cogroup(anchors.groupBy("shard"))
        .applyInArrow(
            lambda shard, repeated: _find_candidates(
                shard, repeated, config, n_buckets
            ),
            _CANDIDATE_SCHEMA,
        )
    )
    return candidates.groupBy("bucket").applyInArrow(
        lambda bucket: _confirm_candidates(bucket, config.window), _CONFIRMED_SCHEMA
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard by id and text, so that word offsets are the same in every task reading it."""
    keys = pa.table(
        {"id": pc.struct_field(shard["others"], "doc_id"), "text": shard["packed"]}
    )
    return shard.take(
        pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")])
    )


def _doc_ids(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's document ids, with nulls as 0, and their validity mask."""
    ids = pc.struct_field(shard["others"], "doc_id").cast(pa.int64())
    return ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


class _AnchoredRuns:
    """A shard's windows, grouped into consecutive runs that share the same anchor n-gram."""

    def __init__(self, shard: pa.Table, config: PassageSearchConfig) -> None:
        self.words = TokenizedTexts(unpack_shard_texts(shard))
        self.hashes = RollingHashes(self.words)
        self.doc_ids, has_id = _doc_ids(shard)
        windows = self.words.window_starts(config.window)
        windows = windows[has_id[self.words.text_of[windows]]]
        ngram_size = min(config.anchor_words, config.window)
        hashes = self.hashes.at(np.arange(len(self.words) - ngram_size + 1), ngram_size)
        ngram_count = config.window - ngram_size + 1
        anchor_offsets = sliding_window_view(
            np.pad(hashes, (0, ngram_count)), ngram_count
        ).argmin(axis=1)
        anchor_starts = windows + anchor_offsets[windows]
        run_starts, self.n_windows = _find_key_runs(anchor_starts)
        self.starts = windows[run_starts]
        self.anchors = hashes[anchor_starts[run_starts]].view(np.int64)


def _count_anchors(shard: pa.Table, config: PassageSearchConfig) -> pa.Table:
    anchors, counts = np.unique(
        _AnchoredRuns(shard, config).anchors, return_counts=True
    )
    shard_ids = pa.repeat(shard["shard"][0], len(anchors))
    return pa.table(
        {"shard": shard_ids, "anchor": anchors, "occurrences": counts.astype(np.int32)}
    )


def _find_candidates(
    shard: pa.Table,
    repeated_anchors: pa.Table,
    config: PassageSearchConfig,
    n_buckets: int,
) -> pa.Table:
    """Return the shard's distinct passages around repeated anchors, each with its hash bucket.

    ``start`` is a passage's first word offset in the shard. ``last_doc`` is null if the passage
    occurs there only once.
    """
    runs = _AnchoredRuns(_sort_shard(shard), config)
    anchor_indices = pc.index_in(
        runs.anchors, repeated_anchors["anchor"].combine_chunks()
    )
    is_hot = repeated_anchors["is_hot"].take(anchor_indices).fill_null(False).to_numpy()
    is_cold = anchor_indices.is_valid().to_numpy(zero_copy_only=False) & ~is_hot
    hot_windows = arrays.concat_ranges(runs.starts[is_hot], runs.n_windows[is_hot])
    starts = np.concatenate([runs.starts[is_cold], hot_windows])
    n_windows = np.concatenate([runs.n_windows[is_cold], np.ones_like(hot_windows)])
    keys = [
        runs.anchors[is_cold].view(np.uint64),
        runs.hashes.at(hot_windows, config.window),
    ]
    occurrences = {
        "bucket": (np.concatenate(keys) % n_buckets).astype(np.int32),
        "passage": runs.words.phrases(starts, n_windows + config.window - 1).cast(
            pa.string()
        ),
        "start": starts,
        "doc": runs.doc_ids[runs.words.text_of[starts]],
    }
    distinct = (
        pa.table(occurrences)
        .group_by(["bucket", "passage"], use_threads=False)
        .aggregate([("start", "min"), ("doc", "min"), ("doc", "max"), ("doc", "count")])
    )
    return pa.table(
        {
            "bucket": distinct["bucket"],
            "shard": pa.repeat(shard["shard"][0], len(distinct)),
            "passage": distinct["passage"],
            "start": distinct["start_min"],
            "first_doc": distinct["doc_min"],
            "last_doc": pc.if_else(
                pc.greater(distinct["doc_count"], 1), distinct["doc_max"], None
            ),
        }
    )


def _confirm_candidates(candidates: pa.Table, window: int) -> pa.Table:
    """Keep the spans that first occur before the candidate's last document in its shard."""
    words = TokenizedTexts(candidates["passage"])
    starts = words.window_starts(window)
    rows = words.text_of[starts]
    word_codes = words.strings.dictionary_encode().indices.to_numpy()
    encoded_windows = sliding_window_view(word_codes, window)[starts]
    window_bytes = pa.Array.from_buffers(
        pa.binary(window * encoded_windows.itemsize),
        len(starts),
        [None, pa.py_buffer(encoded_windows)],
    )
    window_codes = window_bytes.dictionary_encode().indices.to_numpy()
    first_docs = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, window_codes, candidates["first_doc"].to_numpy()[rows])
    first_docs = first_docs[window_codes]
    run_starts, n_windows = _find_key_runs(rows, first_docs)
    last_docs = pc.coalesce(candidates["last_doc"], candidates["first_doc"]).to_numpy()
    is_repeated = first_docs[run_starts] < last_docs[rows[run_starts]]
    run_starts, rows = run_starts[is_repeated], rows[run_starts[is_repeated]]
    return pa.table(
        {
            "shard": candidates["shard"].take(rows),
            "start": candidates["start"].to_numpy()[rows]
            + starts[run_starts]
            - words.bounds[rows],
            "n_windows": n_windows[is_repeated],
            "first_doc": first_docs[run_starts],
            "is_sole": candidates["last_doc"].is_null().take(rows),
        }
    )


def _extract_passage_texts(
    words: TokenizedTexts, confirmed: pa.Table, window: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each confirmed passage's text and the maximum ``first_doc`` over its windows.

    Adjacent passages overlap by ``window - 1`` words. Those that come from a single position in the
    shard are merged, since no other occurrence depends on matching them separately.
    """
    confirmed = confirmed.sort_by("start")
    starts, n_windows, first_docs, is_sole = (
        confirmed[name].to_numpy()
        for name in ("start", "n_windows", "first_doc", "is_sole")
    )
    window_offsets = arrays.lengths_to_offsets(n_windows)
    merge_keys = np.where(is_sole, -1, starts)
    run_starts, run_lengths = _find_key_runs(
        starts - window_offsets[:-1], words.text_of[starts], merge_keys
    )
    lengths = (
        window_offsets[run_starts + run_lengths]
        - window_offsets[run_starts]
        + window
        - 1
    )
    passages = words.phrases(starts[run_starts], lengths)
    return passages, np.maximum.reduceat(first_docs, run_starts)


def _find_occurrences(
    words: TokenizedTexts, passages: pa.Array, automaton_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per automaton, the passage ids and the start and end word offsets of all matches."""
    # Spaces around every word keep matches on word boundaries. Latin-1 maps each byte to one char.
    padded_bytes, word_starts = arrays.to_bytes(
        arrays.wrap_texts(words.strings, " ", "")
    )
    stream = str(padded_bytes, "latin-1") + " "
    patterns = arrays.wrap_texts(passages, " ", " ").cast(pa.large_binary())
    sizes = pc.binary_length(patterns).to_numpy()
    for block in arrays.block_slices(sizes, automaton_bytes):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, pattern in enumerate(patterns[block].to_pylist(), block.start):
            automaton.add_word(pattern.decode("latin-1"), passage_id)
        automaton.make_automaton()
        matches = np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        last_bytes = matches[0::2]
        passage_ids = matches[1::2]
        starts = np.searchsorted(word_starts, last_bytes + 1 - sizes[passage_ids])
        ends = np.searchsorted(word_starts, last_bytes)
        in_same_text = words.text_of[starts] == words.text_of[ends - 1]
        yield passage_ids[in_same_text], starts[in_same_text], ends[in_same_text]


def _remove_shard_passages(
    shard: pa.Table, confirmed: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    shard = _sort_shard(shard)
    texts = unpack_shard_texts(shard)
    words = TokenizedTexts(texts)
    doc_ids, has_id = _doc_ids(shard)
    passages, first_docs = _extract_passage_texts(words, confirmed, config.window)
    removed = np.zeros(len(words), bool)
    for passage_ids, starts, ends in _find_occurrences(
        words, passages, config.automaton_bytes
    ):
        rows = words.text_of[starts]
        is_duplicate = has_id[rows] & (doc_ids[rows] > first_docs[passage_ids])
        removed |= arrays.covered(
            starts[is_duplicate], (ends - starts)[is_duplicate], len(words)
        )
    run_starts, lengths = _find_key_runs(removed, words.text_of)
    starts = run_starts[removed[run_starts]]
    lengths = lengths[removed[run_starts]]
    relative_starts = starts - words.bounds[words.text_of[starts]]
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])
    span_bounds = np.searchsorted(starts, words.bounds).astype(np.int32)
    cleaned_texts = _remove_spans(words, starts, lengths).cast(pa.string())
    return pa.table(
        {
            "others": shard["others"],
            "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(removed, words.bounds),
            "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
        }
    )


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    rows = words.text_of[starts]
    next_word_starts = np.append(words.byte_starts, len(words.data))[starts + lengths]
    sizes = (
        np.minimum(next_word_starts, words.byte_bounds[rows + 1])
        - words.byte_starts[starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.byte_starts[starts], sizes)] = False
    bytes_removed_before = arrays.lengths_to_offsets(sizes)[
        np.searchsorted(starts, words.bounds)
    ]
    return arrays.from_bytes(
        words.data[keep_mask], words.byte_bounds - bytes_removed_before
    )
