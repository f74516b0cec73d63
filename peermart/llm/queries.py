"""Predefined jobs that run each operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.llm import (
    language_id,
    mixing,
    passages,
    quality_network,
    repetition,
    revisits,
    simhash,
    tokens,
    top_k,
    toxicity,
    warc,
)
from peermart.llm.documents import assign_fold, single_spaced
from peermart.llm.pieces import PieceModel
from peermart.operators.joins import repartition_small_input
from peermart.scratch import output_folder
from peermart.sources.tables import table_path

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "quality", "toxic"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
}

# Source weights for the default mix, assigned cyclically to sources in code point order.
MIX_WEIGHTS = (5, 2, 1)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(COLUMNS[name])


def _select_texts(docs: DataFrame) -> DataFrame:
    return repartition_small_input(docs.select("doc_id", "text"), "doc_id")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 5) == 0
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    network = quality_network.train_quality_network(docs, labels)
    return quality_network.score_quality(_select_texts(docs), network).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 75% of the documents and predict every document's language."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 4) == 2
    classifier = language_id.train_language_classifier(docs.filter(~held_out))
    return language_id.identify_languages(_select_texts(docs), classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining text hash."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = simhash.near_duplicate_groups(
        _select_texts(_read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back and return the records."""
    folder = output_folder(spark, output, "archives")
    revisits.write_deduplicated(_read_table(spark, data_dir, "pages"), folder)
    return revisits.resolve_revisits(warc.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mix samples from each document."""
    plan = mixing.plan_mix(_read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a classifier chain on 80% of the labels and score documents for spam, then toxicity.

    The labels have no toxicity subtypes, so the first category, spam, is derived from quality 0.
    """
    docs = _read_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 5) == 0
    labels = _read_table(spark, data_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    chain = toxicity.train_toxicity_chain(
        docs, labels.filter(~held_out), ["spam", "toxic"]
    )
    return toxicity.score_toxicity(_select_texts(docs), chain).select(
        "doc_id",
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= threshold).cast("int").alias("predicted"),
        "spam_score",
        held_out.alias("held_out"),
    )


def repetition_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the default rules."""
    results = repetition.apply_repetition_rules(
        _select_texts(_read_table(spark, data_dir, "documents"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [name for name in results.columns if "coverage" in name]
    return results.select("doc_id", *count_cols, "base_failed", "kept", *coverage_cols)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode(docs, PieceModel.load(model_path), verify=True)
    n_tokens = tokens.token_count(F.col("token_ids")).alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` neighbours of every 20th embedding by quantized inner product."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k
    )
