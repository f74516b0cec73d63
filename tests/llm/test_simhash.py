"""Test SimHash fingerprints, blocking keys and components against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from peermart.llm import golay, simhash
from peermart.llm.simhash import SimHashConfig
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import assert_same_rows


def to_signed_int64(fingerprints):
    return np.array(list(fingerprints), np.uint64).view(np.int64)


def flip_random_bits(rng, fingerprint, count, bits=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bits, count))


def test_fingerprints_match_reference(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A B C D", "ÄB äb x", prose(rng, 300) * 30]
    texts += [prose(rng, rng.randint(1, 60)) for _ in range(50)]
    for row in simhash.with_fingerprints(create_docs_df(spark, texts)).collect():
        assert row.fingerprint % 2**64 == by_hand.fingerprint(row.text)


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(0).integers(0, 1 << 23, 5000)
    assert set(np.bincount(golay.nearby_indices(words)[1])) == {1, 6}


@pytest.mark.parametrize("distance", [2, 3, 4])
def test_fingerprints_within_hamming_distance_share_blocking_key(distance):
    rng = random.Random(distance)
    for base in (rng.getrandbits(64) for _ in range(5)):
        neighbors = {base ^ error_mask for error_mask in golay.error_patterns(64, 2)}
        neighbors |= {flip_random_bits(rng, base, distance) for _ in range(3000)}
        keys = defaultdict(set)
        for batch in simhash.generate_blocking_keys(
            to_signed_int64(neighbors), distance
        ):
            for key, fingerprint in zip(*batch.to_pydict().values()):
                keys[fingerprint % 2**64].add(key)
        assert all(keys[base] & keys[neighbor] for neighbor in neighbors)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(max_bucket=2, links_per_task=150),
        SimHashConfig(max_distance=3, max_bucket=40),
        SimHashConfig(max_distance=0),
    ],
)
def test_connected_components_match_brute_force(spark, as_if_large, settings):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [
        0,
        0,
        1,
        2**63,
        2**64 - 1,
    ]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([0, 1, 2, 2, 2, 3, 4]))
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(0, 7), range(0, 64, 3))
        for _ in range(300)
    ]
    fingerprints_by_id = dict(
        zip(rng.sample(range(5000), len(fingerprints)), fingerprints)
    )
    rows = list(zip(fingerprints_by_id, to_signed_int64(fingerprints).tolist()))
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    actual_df = simhash.group_fingerprints(fingerprints_df, settings).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        actual_df,
        by_hand.cluster_fingerprints(fingerprints_by_id, settings.max_distance).items(),
    )


def test_dense_cluster_avoids_generating_all_pairs(spark):
    cluster_df = spark.range(1 << 12).toDF("fingerprint")
    similar_pair_count = (1 << 12) * (12 + 66) // 2
    assert (
        simhash._find_similar_pairs(cluster_df, SimHashConfig(max_bucket=1)).count()
        < similar_pair_count / 3
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rng = random.Random(3)
    long_text = prose(rng, 200_000)
    short_text = prose(rng, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (9, long_text.upper()),
        (1, None),
        (2, ""),
    ]
    rows += [(7, short_text), (7, short_text), (None, short_text)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {"fingerprint": F.lit("own"), "component_id": F.lit(0)}
    )
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        [(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (7, 7), (7, 7), (None, None)],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.drop("text"), [(doc_id, "own", 0) for doc_id in (1, 3, 7, None)]
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(create_docs_df(spark, [])).collect() == []
