"""Test tokenization against the SentencePiece library and verify lossless round trips."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from peermart.llm import tokens
from peermart.llm.lattice import segment_words
from peermart.llm.pieces import DEFAULT_MODEL, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    get_physical_plan,
    prose,
)


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(serialized):
    return PieceModel(serialized)


@pytest.fixture(scope="module")
def texts(model):
    """Return prose, repeated substrings with tied merge scores, and random piece concatenations."""
    rng = random.Random(1)
    pieces = model.table["piece"].to_pylist()
    corpus = [*filter(None, EDGE_CASE_TEXTS), "<s> <0x41> </s>"]
    corpus += [prose(rng, 200, lang) for lang in SYLLABLES]
    corpus += [
        f"x{unit * count}y"
        for unit in (" ", "a", "-", "ab", "\r\n")
        for count in range(40)
    ]
    corpus += ["".join(rng.choices(pieces, k=20)) for _ in range(300)]
    return corpus + ["".join(rng.choices("aeln =-*", k=80)) for _ in range(300)]


def assert_matches_reference_tokenizer(spark, texts, serialized, **settings):
    reference = SentencePieceProcessor(model_proto=serialized)
    encoded_rows = tokens.encode(
        create_docs_df(spark, texts), PieceModel(serialized), **settings
    ).collect()
    assert len(encoded_rows) == len(texts)
    for row in encoded_rows:
        assert row.token_ids == reference.encode(row.text), row.text


@pytest.mark.parametrize("settings", [{}, {"frequent_words": 0, "shard_bytes": 5000}])
def test_bpe_token_ids_match_sentencepiece(spark, texts, serialized, settings):
    assert_matches_reference_tokenizer(spark, texts, serialized, **settings)


def test_unigram_token_ids_match_sentencepiece(spark, texts, serialized):
    # Reuse the vocabulary as a unigram model with random scores and whitespace normalization.
    rng = random.Random(2)
    unigram = model_format.ModelProto.FromString(serialized)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    unigram.normalizer_spec.remove_extra_whitespaces = True
    for piece in unigram.pieces:
        piece.score = -rng.randint(256, 4096) / 256
    assert_matches_reference_tokenizer(spark, texts, unigram.SerializeToString())


def test_round_trip_preserves_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b ▁",
        "ab" * 100_000,
        prose(random.Random(3), 300_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit(7) for name in ("token_ids", "shard", "word")}
    )
    encoded_df = tokens.encode(docs_df, model, verify=True)
    result = encoded_df.withColumn(
        "back", tokens.decode(F.col("token_ids"), model)
    ).collect()
    assert sorted(repr((row.doc_id, row.back)) for row in result) == sorted(
        map(repr, rows)
    )
    assert {row.text: row.token_ids for row in result if not row.text} == {
        None: None,
        "": [],
    }
    assert {(row.shard, row.word, row.round_trip) for row in result} == {(7, 7, True)}


def test_decodes_special_and_invalid_token_ids(spark, model, serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    word_ids = reference.encode("word")
    utf8_lead_byte_id = reference.piece_to_id("<0xE2>")
    rows = [
        ([1, *word_ids, 2],),
        ([*word_ids, None, -1, 10**6],),
        ([utf8_lead_byte_id],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        tokens.decode("ids", model)
    )
    assert [row[0] for row in decoded_df.collect()] == ["word", "word" + " ⁇ " * 3, "�"]


def test_lattice_runs_in_jvm_and_shuffles_only_words(spark, model):
    plan = get_physical_plan(
        segment_words(
            create_docs_df(spark, ["some", "words"]).toDF("ticket", "word"), model, 4
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_empty_input(spark, model):
    assert tokens.encode(create_docs_df(spark, []), model).collect() == []
