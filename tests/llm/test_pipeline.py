"""Tests for the corpus pipeline: per-stage edge cases and end-to-end runs."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peermart.llm import tokens
from peermart.llm.pieces import PieceModel
from tests.llm.by_hand import split_words
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, multilingual_rows, prose

CONFLICTING_COLUMNS = (
    "row key label shard others size copies fingerprint n_removed lang_pred a.b".split()
)


def create_docs_with_conflicting_columns(spark, rows):
    return spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit(7) for name in CONFLICTING_COLUMNS}
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean = multilingual_rows(120)
    long_text = prose(rng, 5000)
    passage = prose(rng, 60)
    unique_text = prose(rng, 80)
    injected = {200: "1234 ...", 201: None, 202: long_text, 203: f"{long_text} more"}
    injected |= {
        204: f"{prose(rng, 80)} {passage}",
        205: f"{passage} {unique_text}",
        206: passage,
    }
    rows = clean + [
        (n, text, "west", "source 0", len(text or "")) for n, text in injected.items()
    ]
    create_docs_with_conflicting_columns(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_output(stage):
        return (
            spark.read.parquet(str(tmp_path / "out" / stage))
            .orderBy("doc_id")
            .collect()
        )

    for stage, expected_ids in [
        ("language_id", [202, 203, 204, 205, 206]),
        ("near_dedup", [202, 204, 205, 206]),
        ("substring_dedup", [202, 204, 205]),
    ]:
        assert [row[:5] for row in read_output(stage)[:120]] == clean
        assert [row.doc_id for row in read_output(stage)[120:]] == expected_ids
    assert read_output("substring_dedup")[-1][1:5] == (
        unique_text,
        "west",
        "source 0",
        len(unique_text),
    )
    mixed = read_output("source_mixing")
    sizes = [
        sum(len(split_words(r.text)) for r in mixed if r.source[-1] == n)
        for n in "0123"
    ]
    assert [13 * size / sum(sizes) for size in sizes] == pytest.approx(
        [5, 2, 1, 5], rel=0.1
    )
    assert sorted(row.doc_id for row in result.collect()) == [
        row.doc_id for row in mixed
    ]
    decoded = tokens.decode(F.col("token_ids"), PieceModel.load())
    assert result.filter(decoded == F.col("text")).count() == len(mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, name, stage):
    rows = multilingual_rows(40)
    rows += [
        (100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], (None,) * 5, (None, *rows[1][1:])]
    rows.append((200, prose(random.Random(2), 200_000), "west", "source 0", None))
    nested = "named_struct('at', timestamp'2019-01-01', 'tags', map('a', array(1.5)), 'no', NULL)"
    docs = create_docs_with_conflicting_columns(spark, rows).withColumn(
        "nested", F.expr(nested)
    )
    result = stage(spark, docs, "")
    added_dtypes = [("token_ids", "array<int>"), ("n_tokens", "bigint")] * (
        name == "sentencepiece"
    )
    assert result.dtypes == docs.dtypes + added_dtypes
    passthrough = [row[5 : len(docs.columns)] for row in result.collect()]
    assert passthrough and passthrough == [docs.first()[5:]] * len(passthrough)


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
