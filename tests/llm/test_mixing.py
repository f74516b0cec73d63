"""Tests for source mixing: targets, exponentially tilted rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from peermart.llm.mixing import apply_mix, plan_mix
from tests.llm import by_hand
from tests.llm.corpus import get_physical_plan
from tests.support import assert_same_rows

SCHEMA = "doc_id long, source string, text string"
# In code point order, null last. "Z" hits its upsampling cap, as does "b" after redistribution.
COUNTS = {
    "Z": 5,
    "a": 900,
    "aa": 100,
    "b": 180,
    "é": 0,
    "～": 150,
    "😀": 400,
    None: 200,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (source, "word " * int(rng.lognormvariate(3, 0.8)))
        for source, count in COUNTS.items()
        for _ in range(count)
    ]
    rows += [("é", None), ("é", " "), ("a", "long " * 8000)]
    dup_id_rows = [(9000, "aa", "the same row")] * 3 + [
        (None, "b", "no id"),
        (None, "b", "nor here"),
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)] + dup_id_rows, SCHEMA
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, (5, 2, 1))


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def test_targets_are_allocated_by_weight_and_met(docs, plan):
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len(by_hand.split_words(row.text))
    targets = by_hand.compute_mix_targets(sizes, dict(zip(COUNTS, [5, 2, 1] * 3)))
    assert [source for source in COUNTS if targets[source] == 3 * sizes[source]] == [
        "Z",
        "b",
        "é",
    ]
    assert plan.count() == docs.count()
    for source, rows in group_by_source(plan).items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        sampled_words = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_words - targets[source])
            <= max(row.size for row in rows) / 2 + 1
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in rows)


def assert_consistent_tilt(rows, target_words):
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        target_words, abs=0.5
    )
    tilts = [
        math.log(row.rate) / row.size for row in rows if row.size and 0 < row.rate < 3
    ]
    assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rates_are_exponential_in_size_and_meet_target(docs):
    for rows in group_by_source(plan_mix(docs, (5, 2, 1), keep_lengths=False)).values():
        assert_consistent_tilt(rows, rows[0].target)


def test_preserves_length_bucket_proportions_per_source(plan):
    for rows in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.5
        )
        for bits in {row.size.bit_length() for row in rows if row.size}:
            bucket = [row for row in rows if row.size.bit_length() == bits]
            share = sum(row.size for row in bucket) / rows[0].source_size
            assert_consistent_tilt(bucket, share * rows[0].target)


def test_downsampling_retains_long_documents(spark):
    sizes = [10] * 4000 + [1000] * 40
    docs = spark.createDataFrame(
        [(n, "only", "w " * size) for n, size in enumerate(sizes)], SCHEMA
    )
    copies_by_size = plan_mix(docs, [1], total_share=0.25).groupBy("size").sum("copies")
    assert dict(copies_by_size.collect()) == {10: 1000, 1000: 10}


def test_plan_is_independent_of_partitioning(docs, plan, as_if_large):
    assert_same_rows(plan_mix(docs.repartition(7), (5, 2, 1)), plan, tolerance=0)


def test_replicates_documents_as_planned_without_python_udfs(docs, plan):
    conflicting = docs.withColumns(
        {name: F.lit(7) for name in ("key", "row", "copies", "size")}
    )
    mixed = apply_mix(conflicting, plan)
    assert mixed.columns == conflicting.columns
    planned_copies = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    assert not any(
        name in get_physical_plan(mixed) for name in ("Python", "Arrow", "Pandas")
    )


def test_named_weights_with_skewed_duplicate_texts(spark):
    sources = ["hot"] * 3000 + ["cold"] * 700 + ["unwanted"] * 10
    docs = spark.createDataFrame(
        [(n, s, "two words") for n, s in enumerate(sources)], SCHEMA
    )
    weights = spark.createDataFrame(
        [("hot", 1), ("cold", 1), ("absent", 9)], ["source", "weight"]
    )
    groups = group_by_source(plan_mix(docs, weights, total_share=0.5))
    copies = {
        source: sum(row.copies for row in rows) for source, rows in groups.items()
    }
    assert copies == pytest.approx(
        {"hot": 927.5, "cold": 927.5, "unwanted": 0}, abs=0.5
    )


def test_meets_target_just_below_upsampling_cap(spark):
    docs = spark.createDataFrame(
        [(n, "only", "w " * n**3) for n in range(1, 30)], SCHEMA
    )
    (rows,) = group_by_source(plan_mix(docs, [1], total_share=2.99)).values()
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        rows[0].target, rel=1e-5
    )


def test_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert apply_mix(docs, plan_mix(docs, (5, 2, 1))).collect() == []
