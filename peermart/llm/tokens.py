"""SentencePiece encoding and decoding of a corpus.

Each distinct word is segmented by the lattice once. The token ids of a bounded number of frequent
words are broadcast, so the hot keys are never shuffled. Each document shard sends its remaining
words for segmentation, then concatenates the per-word ids for each of its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from peermart.llm import arrays
from peermart.llm.documents import (
    SHARD_BYTES,
    estimate_shard_count,
    shard_result_schema,
    unpack_shard_texts,
    shard_documents,
    unshard_documents,
)
from peermart.llm.lattice import segment_words
from peermart.llm.pieces import PieceModel, WordCodec
from peermart.scratch import discarding_intermediates, materialize

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The ticket column packs the requesting shard's id and the word's slot in that shard into a long.
_SLOTS_PER_SHARD = 1 << 32

# Each word produces about 30 lattice edges, which the task has to sort.
_WORDS_PER_TASK = 25_000

# Number of text blocks whose word counts a task pre-aggregates at a time.
_BLOCKS_PER_COUNT = 32


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    frequent_words: int = 500_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

    The ids match the SentencePiece library, with three exceptions. A run longer than
    ``MAX_WORD_CHARS`` with no safe split point is encoded in chunks of that length. A model without
    character normalization encodes U+2581 as bytes instead of treating it as a space, so decoding
    is lossless. A model without byte fallback emits one unknown id per unknown character.

    With ``verify``, the ids are decoded and ``round_trip`` records whether they reproduce the text.

    Null text yields null ids and empty text an empty array. Duplicate rows are each encoded. Other
    columns may have any type; those named like an output column are overwritten. Empty input gives
    empty output. ``frequent_words`` and ``shard_bytes`` affect performance but never the result.
    """
    codec = model.speller
    n_shards = estimate_shard_count(docs, shard_bytes)
    shards = shard_documents(docs, n_shards)
    sc = docs.sparkSession.sparkContext
    frequent_bc = sc.broadcast(_frequent_words(docs, model, frequent_words))
    rare_words = shards.groupBy("shard").applyInArrow(
        lambda shard: _rare_words(shard, codec, frequent_bc.value),
        "word string, ticket long",
    )
    rare_word_ids = (
        segment_words(rare_words, model, n_shards)
        .selectExpr("explode(tickets) AS ticket", "ids")
        .selectExpr(
            f"int(ticket DIV {_SLOTS_PER_SHARD}) AS shard",
            f"int(ticket % {_SLOTS_PER_SHARD}) AS slot",
            "ids",
        )
    )
    encoded = (
        shards.groupBy("shard")
        .cogroup(rare_word_ids.groupBy("shard"))
        .applyInArrow(
            lambda shard, rare_ids: _assemble_token_ids(
                shard, rare_ids, codec, frequent_bc.value, verify
            ),
            shard_result_schema(
                shards, "token_ids array<int>" + ", round_trip boolean" * verify
            ),
        )
    )
    return unshard_documents(encoded, docs)


def token_count(token_ids: Column) -> Column:
    """Return the number of token ids, or 0 for null."""
    return F.coalesce(F.array_size(token_ids), F.lit(0)).cast("long")


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array yields null.

    Control ids are skipped. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes to U+FFFD.
    """
    codec = model.speller

    @F.arrow_udf(BinaryType())
    def piece_bytes(rows: pa.Array) -> pa.Array:
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        blocks = arrays.block_slices(sizes, arrays.BLOCK_BYTES)
        return pa.concat_arrays([codec.spell(rows[block]) for block in blocks])

    return F.make_valid_utf8(piece_bytes(token_ids).cast("string"))


def _frequent_words(docs: DataFrame, model: PieceModel, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words with their token ids."""
    with discarding_intermediates(docs.sparkSession):
        word_levels = materialize(
            _word_frequency_levels(docs, model.speller), "word-counts"
        )
        # Pick a cutoff from at most 512 frequency levels; sorting the words would end in one task.
        n_words, min_level = 0, math.inf
        for level, count in sorted(
            word_levels.groupBy("level").count().collect(), reverse=True
        ):
            if n_words + count > limit:
                break
            n_words, min_level = n_words + count, level
        top_words = word_levels.filter(F.col("level") >= min_level).select(
            "word", F.lit(0).alias("ticket")
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        segmented = segment_words(
            top_words, model, max(n_words // _WORDS_PER_TASK, cores)
        )
        lookup = segmented.drop("tickets").toArrow()
    return lookup.cast(
        pa.schema({"word": pa.large_string(), "ids": _TOKEN_IDS_TYPE})
    ).combine_chunks()


def _word_frequency_levels(docs: DataFrame, codec: WordCodec) -> DataFrame:
    """Return the words that repeat within a task, with a log-scale frequency bucket ``level``."""

    def count_words(texts: pa.Array) -> pa.Table:
        words, _ = codec.split(texts)
        return pa.table(
            {"word": words.dictionary.cast("string"), "n": np.bincount(words.indices)}
        )

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in arrays.text_blocks(batch["text"])
        )
        for block_counts in batched(map(count_words, blocks), _BLOCKS_PER_COUNT):
            grouped = pa.concat_tables(block_counts).group_by("word", use_threads=False)
            totals = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            yield from totals.filter(pc.greater(totals["n"], 1)).to_batches()

    by_word = (
        docs.select("text")
        .mapInArrow(count_repeated_words, "word string, n long")
        .groupBy("word")
    )
    return by_word.agg(F.floor(8 * F.log2(F.sum("n"))).alias("level"))


class _ShardWords:
    """A shard's texts and words. Rare words are sorted so that slots do not depend on row order."""

    def __init__(
        self, shard: pa.Table, codec: WordCodec, frequent_lookup: pa.Table
    ) -> None:
        self.texts = unpack_shard_texts(shard)
        self.words, self.bounds = codec.split(self.texts)
        distinct_words = self.words.dictionary
        match_indices = pc.index_in(frequent_lookup["word"], distinct_words)
        self.frequent_codes = match_indices.drop_null().to_numpy()
        self.frequent_ids = frequent_lookup["ids"].filter(match_indices.is_valid())
        rare_codes = np.delete(np.arange(len(distinct_words)), self.frequent_codes)
        self.rare_codes = rare_codes[
            pc.sort_indices(distinct_words.take(rare_codes)).to_numpy()
        ]


def _rare_words(
    shard: pa.Table, codec: WordCodec, frequent_lookup: pa.Table
) -> pa.Table:
    shard_words = _ShardWords(shard, codec, frequent_lookup)
    words = shard_words.words.dictionary.take(shard_words.rare_codes).cast(pa.string())
    request_ids = shard["shard"][0].as_py() * _SLOTS_PER_SHARD + np.arange(len(words))
    return pa.table({"word": words, "ticket": request_ids})


def _assemble_token_ids(
    shard: pa.Table,
    rare_ids: pa.Table,
    codec: WordCodec,
    frequent_lookup: pa.Table,
    verify: bool,
) -> pa.Table:
    shard_words = _ShardWords(shard, codec, frequent_lookup)
    slots = rare_ids["slot"].to_numpy()
    unknown_codes = np.delete(shard_words.rare_codes, slots)
    unknown_chars = shard_words.words.dictionary.take(unknown_codes).to_pylist()
    fallback_ids = pa.array(
        [codec.fallback_ids(char) for char in unknown_chars], _TOKEN_IDS_TYPE
    )
    encodings = pa.concat_arrays(
        [
            *shard_words.frequent_ids.chunks,
            *rare_ids["ids"].cast(_TOKEN_IDS_TYPE).chunks,
            fallback_ids,
        ]
    )
    encoding_index = np.argsort(
        np.concatenate(
            [shard_words.frequent_codes, shard_words.rare_codes[slots], unknown_codes]
        )
    )
    ids_per_word = encodings.take(encoding_index[shard_words.words.indices.to_numpy()])
    token_ids = pa.ListArray.from_arrays(
        ids_per_word.offsets.take(shard_words.bounds),
        ids_per_word.values,
        mask=shard_words.texts.is_null(),
    )
    result = {
        "others": shard["others"],
        "text": shard_words.texts,
        "token_ids": token_ids,
    }
    if verify:
        matches_text = pc.equal(
            codec.spell(token_ids), shard_words.texts.view(pa.binary())
        )
        result["round_trip"] = matches_text.fill_null(True)
    return pa.table(result)
