"""Exact top-k search by integer inner product, over shards of rows and blocks of queries.

Each task searches one shard's ball tree for one query block, so neither side is broadcast or held
fully in memory. A block searches the shards in rounds of increasing size. Each query's current kth
score is passed to all shards in the next round, which use it as their initial pruning threshold
and return only rows that meet it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from peermart.llm import ball_tree
from peermart.llm.ball_tree import NO_SCORE, TopKResults
from peermart.operators.ordering import top_rows_per_key
from peermart.scratch import materialize, materialize_with_count

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_ROUND_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SearchLayout:
    """Size settings that affect search performance but never the result.

    Every shard is paired with every block, so shuffle volume is lowest when both are as large as a
    task can hold. Each task builds its tree once, with leaves of ``leaf_rows`` rows, and traverses
    it in batches of ``walk_queries`` queries.
    """

    shard_rows: int = 32_768
    block_queries: int = 32_768
    leaf_rows: int = 512
    walk_queries: int = 2_048

    def blocks(self, n_queries: int, cores_per_shard: int) -> int:
        """Return the minimum block count for the queries, or more if cores would be idle."""
        n_batches = math.ceil(n_queries / self.walk_queries)
        return max(
            math.ceil(n_queries / self.block_queries),
            min(n_batches, cores_per_shard),
            1,
        )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or out of long range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored.
    Candidates with the query's own id are excluded, and ties go to the smaller id. Shorter vectors,
    including empty ones, are zero-padded. Duplicate candidates are kept, while queries are
    deduplicated by id, keeping the minimum vector. A row is dropped if its id, its vector or any
    component is null, or if its L2 norm is at least 2^31, since scores could then overflow. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, n_candidates = materialize_with_count(
        _filter_valid_vectors(candidates), "vectors"
    )
    queries_by_id = _filter_valid_vectors(queries).groupBy(
        F.col("vec_id").alias("query_id")
    )
    queries, n_queries = materialize_with_count(
        queries_by_id.agg(F.min("vector").alias("query")), "queries"
    )
    n_shards = max(math.ceil(n_candidates / layout.shard_rows), 1)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = layout.blocks(n_queries, math.ceil(cores / n_shards))

    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    )
    # Stagger each block's starting shard so that every round spreads the load across shards.
    shard_offset = F.pmod(F.col("shard") - F.col("block"), F.lit(n_shards))

    def replicate_and_group(
        df: DataFrame, key_col: str, n_copies: int, offsets: range
    ) -> GroupedData:
        replicated = df.withColumn(
            key_col, F.expr(f"explode(sequence(0L, {n_copies - 1}))")
        )
        return replicated.filter(shard_offset.between(offsets[0], offsets[-1])).groupBy(
            "shard", "block"
        )

    top_hits = candidates.sparkSession.createDataFrame([], _HIT_SCHEMA).limit(0)
    for offsets in _search_rounds(n_shards):
        thresholds = top_hits.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        query_groups = replicate_and_group(
            queries.join(thresholds, "query_id", "left"), "shard", n_shards, offsets
        )
        hits = query_groups.cogroup(
            replicate_and_group(candidates, "block", n_blocks, offsets)
        ).applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, layout), _HIT_SCHEMA
        )
        merged_hits = hits.union(top_hits.select(hits.columns))
        ranked = top_rows_per_key(
            merged_hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        top_hits = materialize(ranked, "best-rows")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _search_rounds(n_shards: int) -> Iterator[range]:
    """Yield shard offsets per round: one first, then grow the total by ``_ROUND_GROWTH_FACTOR``."""
    n_searched = 0
    while n_searched < n_shards:
        offsets = range(
            n_searched, min(max(n_searched * _ROUND_GROWTH_FACTOR, 1), n_shards)
        )
        yield offsets
        n_searched = offsets.stop


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**62))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, layout: SearchLayout
) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    top_k = TopKResults(block["floor"].fill_null(NO_SCORE).to_numpy(), k)
    if len(block) and len(shard):
        points, queries = _to_padded_matrices(shard["vector"], block["query"])
        point_ids = shard["vec_id"].to_numpy()
        ball_tree.search(
            points,
            point_ids,
            queries,
            query_ids,
            top_k,
            layout.leaf_rows,
            layout.walk_queries,
        )
    is_hit = top_k.scores != NO_SCORE
    hit_query_ids = query_ids[np.nonzero(is_hit)[0]]
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": top_k.ids[is_hit],
            "score": top_k.scores[is_hit],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of the same width."""
    lengths_by_column = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(lengths.max() for lengths in lengths_by_column)
    matrices = [
        np.zeros((len(lengths), width), np.int64) for lengths in lengths_by_column
    ]
    for matrix, lengths, column in zip(matrices, lengths_by_column, columns):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices
