"""Tests for repetition metrics against a reference implementation, and for the filter rules."""

import random

import pytest
from pyspark.sql import functions as F

from peermart.llm.repetition import apply_repetition_rules, measure_repetition
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é🙂 ", "\n", "\r\n", "#|", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "same row", "same row", prose(rng, 1000) * 200]
    docs = create_docs_df(spark, texts).withColumns(
        {"doc_id": F.lit(None), "n_words": F.lit("stale")}
    )
    metrics = measure_repetition(docs, [2, 5]).collect()
    assert [row.text for row in metrics] == texts
    for row in metrics:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == by_hand.compute_repetition_counts(row.text)
        words = by_hand.split_words(row.text)
        for size in (2, 5):
            n_chars = sum(
                len(words[pos]) for pos in by_hand.find_repeated_positions(words, size)
            )
            assert row[f"gram_coverage_{size}"] == pytest.approx(
                n_chars / max(row.word_chars, 1)
            )


def test_rules_set_expected_filter_flags(spark):
    def unique_words(count, prefix="w"):
        return " ".join(f"{prefix}{n:03}" for n in range(count))

    def with_repeats(n_unique):
        return " ".join(f"a b c {n}" for n in range(10)) + " " + unique_words(n_unique)

    cases = {
        unique_words(49): (True, False),
        unique_words(50): (False, True),
        with_repeats(20): (False, True),
        with_repeats(19): (True, False),
        f"{unique_words(70)} {unique_words(15, 'x')} {unique_words(15, 'x')}": (
            False,
            False,
        ),
        unique_words(60) + f"\n{'y' * 100}" * 3: (False, False),
        unique_words(60).replace(" ", "# "): (False, False),
        None: (True, False),
    }
    result = apply_repetition_rules(create_docs_df(spark, cases)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in result} == cases


def test_empty_input(spark):
    assert apply_repetition_rules(create_docs_df(spark, [])).collect() == []
