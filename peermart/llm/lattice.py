"""Subword segmentation in Spark SQL: build a lattice by equi-join, run Viterbi with ``aggregate``.

For a unigram model, a path's cost is the sum of its pieces' costs. BPE has no additive cost: it
always applies the lowest-ranked merge. Its result is therefore the path whose sorted list of merge
ranks is lexicographically smallest. Extending two paths by the same edge preserves that order,
which is all that Viterbi requires, so the same fold finds the exact BPE segmentation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.llm.pieces import MERGE_ORDER_STRIDE, PieceModel

# Sentinel that ends every list of merge ranks, so that a list sorts before its own prefixes.
_NO_MORE_MERGES = 2**63 - 1


def segment_words(words: DataFrame, model: PieceModel, n_partitions: int) -> DataFrame:
    """Segment each distinct ``word`` and return it with its piece ``ids`` and ``tickets``.

    Words must be pre-tokenized for the model. ``tickets`` collects the ``ticket`` of each row with
    that word. An out-of-vocabulary character has no edge and produces no row. Only the words are
    shuffled: their substrings and edges stay in the word's partition.
    """
    pieces = words.sparkSession.createDataFrame(model.table)
    length = F.length("word")
    start = F.col("start")
    stop = F.col("stop")
    max_stop = F.least(start + model.longest, length)
    edges = (
        words.repartition(n_partitions, "word")
        .groupBy("word")
        .agg(F.collect_list("ticket").alias("tickets"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        # Keep ``tickets`` on the edges that start at position 0 to avoid joining it back later.
        .withColumn("tickets", F.when(start == 0, F.col("tickets")))
        .withColumn("stop", F.explode(F.sequence(start + 1, max_stop)))
        .withColumn("piece", F.substr("word", start + 1, stop - start))
        .join(F.broadcast(pieces), "piece")
    )
    lattices = edges.groupBy("word").agg(
        F.collect_list(F.struct("start", "stop", "id", "cost")).alias("edges"),
        F.first("tickets", ignorenulls=True).alias("tickets"),
    )
    ids = _best_path(F.col("edges"), length, model.is_bpe)
    return lattices.select("word", ids.alias("ids"), "tickets")


def _best_path(edges: Column, length: Column, is_bpe: bool) -> Column:
    """Return the piece ids on the lowest-cost path, using Viterbi. Ties go to the longer piece."""

    def make_path(cost: Column, start: Column, ids: Column) -> Column:
        return F.struct(cost.alias("cost"), start.alias("start"), ids.alias("ids"))

    def extend_path(prefix: Column, edge: Column) -> Column:
        if is_bpe:
            merge_ranks = F.transform(
                edge.cost, lambda rank: rank + edge.start * MERGE_ORDER_STRIDE
            )
            sorted_ranks = F.sort_array(F.concat(prefix.cost, merge_ranks))
            cost = F.when(F.size(edge.cost) == 0, prefix.cost).otherwise(sorted_ranks)
        else:
            cost = prefix.cost + edge.cost
        return make_path(cost, edge.start, F.array_append(prefix.ids, edge.id))

    def viterbi_step(best: Column, stop: Column) -> Column:
        incoming_edges = F.filter(edges, lambda edge: edge.stop == stop)
        paths = F.transform(
            incoming_edges, lambda edge: extend_path(best[edge.start], edge)
        )
        return F.array_append(best, F.array_min(paths))

    initial_cost = F.array(F.lit(_NO_MORE_MERGES)) if is_bpe else F.lit(0).cast("float")
    initial_paths = F.array(
        make_path(initial_cost, F.lit(0), F.array().cast("array<int>"))
    )
    return F.aggregate(
        F.sequence(F.lit(1), length),
        initial_paths,
        viterbi_step,
        lambda best: F.element_at(best, -1).ids,
    )
