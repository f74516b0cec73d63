"""Tests for the predefined jobs on the generated tables."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from peermart.llm import queries, queries_sql
from peermart.llm.pieces import DEFAULT_MODEL
from tests.llm import by_hand
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(given_tables):
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in queries.COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.archive_pages, queries_sql.ARCHIVED_PAGES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["passages", "archives", "embeddings"],
)
def test_job_matches_reference_sql(spark, folder, sql, job, statement):
    assert_same_rows(job(spark, folder), sql(statement))


@pytest.mark.parametrize(
    "job, column, truth, least",
    [
        (queries.quality_scores, "predicted", "quality FROM labels", 0.95),
        (queries.document_languages, "lang_pred", "lang FROM documents", 0.98),
        (queries.toxicity_scores, "predicted", "toxic FROM labels", 0.95),
    ],
)
def test_held_out_accuracy(spark, folder, sql, texts, job, column, truth, least):
    rows = job(spark, folder).collect()
    labels = dict(sql(f"SELECT doc_id, {truth}"))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        sum(row[column] == labels[row.doc_id] for row in held_out)
        >= least * len(held_out)
        > 0
    )


def test_near_duplicate_components(spark, folder, texts):
    fingerprints = {doc_id: by_hand.fingerprint(text) for doc_id, text in texts.items()}
    component_ids = by_hand.cluster_fingerprints(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert_same_rows(queries.near_duplicate_components(spark, folder), expected)


def test_source_mix(spark, folder, sql, texts):
    source_by_id = dict(sql("SELECT doc_id, source FROM documents"))
    sizes, sampled_words = Counter(), Counter()
    rows = queries.source_mix(spark, folder).collect()
    for row in rows:
        assert (
            row.size == len(by_hand.split_words(texts[row.doc_id]))
            and row.taken <= 3 * row.size
        )
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
    targets = by_hand.compute_mix_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    )
    assert {source_by_id[row.doc_id]: row.target for row in rows} == pytest.approx(
        targets
    )
    assert sampled_words == pytest.approx(targets, rel=0.02)


def test_repetition_filter_results(spark, folder, sql, texts):
    rows = queries.repetition_filter_results(spark, folder).collect()
    expected = {
        doc_id: by_hand.compute_repetition_counts(text)
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row[1:6] for row in rows} == expected
    quality = dict(sql("SELECT doc_id, quality FROM labels"))
    keep_flags = [
        row.kept for row in rows if quality.get(row.doc_id) and not row.base_failed
    ]
    assert sum(keep_flags) >= 0.99 * len(keep_flags)


def test_document_tokens(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    encoded = zip(texts, tokenizer.encode(list(texts.values())))
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.document_tokens(spark, folder), expected)
