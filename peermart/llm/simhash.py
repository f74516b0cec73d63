"""Near-duplicate detection using SimHash fingerprints joined on Golay-code blocking keys.

Split each fingerprint into one more segment than the maximum Hamming distance. By the pigeonhole
principle, two matching fingerprints have an identical segment. Treating the segments as cyclic, one
can be chosen whose next two segments differ in at most two bits. A blocking key therefore combines
a segment with a Golay codeword near the bits that follow it. Matching fingerprints always share a
key, while unrelated ones collide far less often than they would on a segment alone.

Fingerprints are deduplicated before keys are generated, and hot keys are never self-joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peermart.llm import golay
from peermart.llm.arrays import TokenizedTexts, concat_ranges, string_hashes
from peermart.llm.documents import with_text_results
from peermart.llm.linking import EDGES_PER_TASK, find_components
from peermart.operators.joins import lookup_join
from peermart.operators.ordering import first_row_per_key
from peermart.scratch import materialize

_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and maximum Hamming distance (0 to 4) between matching fingerprints.

    The other settings affect performance only. Buckets of up to ``max_bucket`` fingerprints are
    self-joined, and larger ones are connected through midpoints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 64
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "Shingles need a word, and the distance must be from 0 to 4"
            )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long holding the bits set in over half of the text's shingle hashes.

    ASCII letters are lowercased, and space-joined shingles are hashed with XXH64, including
    duplicates. A text shorter than a shingle counts as one shingle. Null texts and texts with no
    words get fingerprint 0.
    """
    return with_text_results(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component of near duplicates. Texts
    are never truncated. Null and empty texts match on fingerprint 0, and duplicate rows get
    identical results. Rows with a null id add no edges and get a null component. Other columns are
    ignored. Empty input gives an empty result.
    """
    fingerprints = with_fingerprints(
        docs.select("doc_id", "text"), config.shingle_words
    )
    return group_fingerprints(
        materialize(fingerprints.drop("text"), "fingerprints"), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the minimum-id document in each of ``near_duplicate_groups``, with all its columns.

    Ties on that id keep the first row ordered by text. Rows with a null id are all kept.
    """
    groups = near_duplicate_groups(docs, config)
    min_ids = groups.filter("doc_id = component_id").select("doc_id")
    deduped = first_row_per_key(
        docs.join(min_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    return docs.filter(F.isnull("doc_id")).unionByName(deduped)


def group_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    by_fingerprint = docs.filter(F.isnotnull("doc_id")).groupBy("fingerprint")
    distinct = by_fingerprint.agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = find_components(
        _find_similar_pairs(distinct.select("fingerprint"), config),
        config.links_per_task,
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    grouped = (
        distinct.join(members, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .select(
            "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    grouped = materialize(grouped, "grouped-fingerprints")
    min_ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = lookup_join(grouped, min_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    labelled = lookup_join(
        docs, materialize(labels, "components"), ["fingerprint"], "left"
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_indices = words.text_of[starts]
    shingles = words.phrases(
        starts, np.minimum(words.counts, shingle_words)[text_indices]
    )
    hash_bytes = string_hashes(shingles).astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hash_bytes.T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``key``, ``fingerprint`` batches. Fingerprints within ``max_distance`` share a key."""
    n_segments = max(max_distance, 2) + 1
    width = _BITS // n_segments
    unsigned = fingerprints.view(np.uint64)
    for segment in range(n_segments):
        start_bit = segment * _BITS // n_segments
        rotated = (unsigned >> start_bit | unsigned << (-start_bit % _BITS)).view(
            np.int64
        )
        indices, rows = golay.nearby_indices(
            rotated >> width & (1 << golay.WORD_BITS) - 1
        )
        segment_keys = segment << width | rotated[rows] & (1 << width) - 1
        keys = segment_keys << golay.INDEX_BITS | indices
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[rows]})


def _find_similar_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return verified ``low``, ``high`` edges that connect all matching fingerprints."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from generate_blocking_keys(
                batch["fingerprint"].to_numpy(), config.max_distance
            )

    keyed = fingerprints.mapInArrow(generate_keys, "key long, fingerprint long")
    shared_keys = materialize(
        keyed.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    buckets = materialize(lookup_join(keyed, shared_keys, ["key"]), "buckets")
    is_hot_key = F.col("count") > config.max_bucket
    unskewed = buckets.filter(~is_hot_key).select("key", "fingerprint")
    pairs = (
        unskewed.toDF("key", "low")
        .join(unskewed.toDF("key", "high"), "key")
        .filter("low < high")
    )
    skewed = buckets.filter(is_hot_key).select("fingerprint").distinct()
    candidates = pairs.drop("key").unionByName(
        _midpoint_pairs(skewed, config.max_distance)
    )
    return candidates.filter(
        F.expr("bit_count(low ^ high)") <= config.max_distance
    ).distinct()


def _midpoint_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect all fingerprints within ``max_distance``, at a cost linear in their number.

    Two fingerprints match if and only if some midpoint is within half that distance of each,
    rounded down for one and up for the other. Fingerprints that share a midpoint are all paired
    with a hub: the smallest fingerprint within the rounded-down radius.
    """
    masks = np.array(golay.error_patterns(_BITS, (max_distance + 1) // 2), np.uint64)
    flip_mask = F.explode(
        F.expr(f"array({', '.join(f'{s}L' for s in masks.view(np.int64))})")
    )
    expanded = fingerprints.select("fingerprint", flip_mask.alias("step"))
    hub_candidate = F.when(
        F.bit_count("step") <= max_distance // 2, F.col("fingerprint")
    )
    hub = F.min(hub_candidate).over(Window.partitionBy(F.expr("fingerprint ^ step")))
    edges = expanded.select("fingerprint", hub.alias("hub")).filter(
        "fingerprint != hub"
    )
    return edges.selectExpr(
        "least(fingerprint, hub) AS low", "greatest(fingerprint, hub) AS high"
    )
