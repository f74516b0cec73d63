"""Tests for substring deduplication against a brute-force n-gram index."""

import random
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peermart.llm import passages
from peermart.llm.arrays import TokenizedTexts
from peermart.llm.documents import unpack_shard_texts, shard_documents
from peermart.llm.passages import PassageSearchConfig, remove_repeated_passages
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, get_physical_plan, prose
from tests.support import assert_same_rows


def overlapping_rows():
    rng = random.Random(1)
    source = prose(rng, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "loop " * 40,
        "loop " * 13,
        "loop " * 12,
        "x y " * 30,
    ]
    for _ in range(120):
        start = rng.randrange(len(source))
        passage = rng.choice([" ", "\n", "  "]).join(
            source[start : start + rng.randint(8, 60)]
        )
        prefix, suffix = (prose(rng, rng.randint(0, 30)) for _ in range(2))
        texts.append(f"{prefix} {passage} {suffix}")
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(40)]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    tied = prose(rng, 40)
    null_id_text = prose(rng, 40)
    return rows + [
        (2000, tied),
        (2000, tied),
        (None, tied),
        (None, null_id_text),
        (2**62, null_id_text),
    ]


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(hot_anchor=3, shard_bytes=2000, automaton_bytes=300),
        PassageSearchConfig(window=1),
        PassageSearchConfig(window=2),
        PassageSearchConfig(window=50, anchor_words=1),
    ],
)
def test_retained_words_match_reference(spark, search):
    rows = overlapping_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = remove_repeated_passages(docs, search).collect()
    expected = [
        (
            doc_id,
            len(by_hand.split_words(text)),
            len(by_hand.split_words(text)) - len(retained),
            retained,
        )
        for (doc_id, text), retained in zip(
            rows, by_hand.deduplicate_passages(rows, search.window)
        )
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, by_hand.split_words(r.text)) for r in result
    ]
    assert_same_rows(actual, expected)


def test_spans_whitespace_and_conflicting_columns(spark):
    docs = create_docs_df(
        spark, ["a b c", "x\ty\na  b\nc z\n\nw a b c ", None, "xa b c"]
    )
    conflicting = {name: F.lit(7) for name in ("n_words", "shard", "others", "a.b")}
    result = remove_repeated_passages(
        docs.withColumns(conflicting), PassageSearchConfig(window=3)
    )
    assert sorted(result.collect()) == [
        (0, "a b c", 7, 7, 7, 3, 0, []),
        (1, "x\ty\nz\n\nw ", 7, 7, 7, 10, 6, [(2, 3), (7, 3)]),
        (2, None, 7, 7, 7, 0, 0, []),
        (3, "xa b c", 7, 7, 7, 3, 0, []),
    ]


def test_long_texts_are_searched_without_truncation(spark):
    words = [f"w{n}" for n in range(200_000)]
    texts = [" ".join(words[-13:]), " ".join(words), " ".join(words[150_000:])]
    result = remove_repeated_passages(create_docs_df(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert sorted(result.collect()) == [(0, 0), (1, 13), (2, 50_000)]


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_empty_null_or_short_input_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_repeated_passages(create_docs_df(spark, texts)).collect()
    ] == texts


def test_common_phrase_in_varied_contexts_does_not_skew_buckets(spark):
    rng = random.Random(2)
    config = PassageSearchConfig(hot_anchor=50)
    line = "this very same line is in every text"
    texts = [f"{prose(rng, 15)} {line} {prose(rng, 15)}" for _ in range(500)]
    shards = shard_documents(create_docs_df(spark, texts), 1)
    anchors = passages._find_repeated_anchors(shards, config).toArrow()
    buckets = passages._find_candidates(shards.toArrow(), anchors, config, 20)["bucket"]
    assert max(buckets.value_counts().field("counts").to_pylist()) < len(buckets) / 10


def test_duplicate_text_is_one_pattern_regardless_of_shard_row_order(spark):
    config = PassageSearchConfig()
    copied = " ".join(f"w{n}" for n in range(300))
    rows = [(1, copied), (5, "some other words"), (5, f"own {copied}"), (None, "no id")]
    shards = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    anchors = passages._find_repeated_anchors(shards, config).toArrow()
    table = shards.toArrow()
    candidates = [
        passages._find_candidates(part, anchors, config, 1)
        for part in (table[:1], table[1:])
    ]
    confirmed = passages._confirm_candidates(
        pa.concat_tables(candidates), config.window
    )
    words = TokenizedTexts(unpack_shard_texts(passages._sort_shard(table[1:])))
    assert passages._extract_passage_texts(words, confirmed, config.window)[
        0
    ].to_pylist() == [copied]
    for order in permutations([1, 2, 3]):
        deduped = passages._remove_shard_passages(
            table.take(list(order)), confirmed, config
        )["text"]
        assert sorted(deduped.to_pylist()) == ["no id", "own ", "some other words"]


def test_documents_are_shuffled_once(spark, given_tables):
    docs = spark.read.parquet(f"{given_tables}/sf0.001/documents.parquet")
    assert (
        get_physical_plan(remove_repeated_passages(docs)).count("ReusedExchange") == 2
    )
