"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.functions.text import sql_name
from peermart.llm import language_id, mixing, passages, simhash, tokens
from peermart.llm.pieces import PieceModel
from peermart.llm.queries import MIX_WEIGHTS
from peermart.operators.joins import repartition_small_input
from peermart.scratch import discarding_intermediates, output_folder
from peermart.sources.folders import write_table
from peermart.sources.tables import table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    This removes null and empty texts, and texts where two languages tie. Rows with a null id or
    ``lang`` are excluded from training but still classified. Each row is classified independently
    on its full text, so duplicate rows get the same result. Other columns are unchanged, and empty
    input produces empty output.
    """
    classifier = language_id.train_language_classifier(docs)
    return language_id.filter_identified(
        repartition_small_input(docs, "doc_id"), classifier
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates.

    Texts are hashed in full, and null and empty texts form one cluster. For duplicate rows or ids,
    the first row ordered by text is kept. Rows with a null id are always kept. Other columns are
    unchanged, and empty input produces empty output.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    Texts are searched in full. Null and empty texts pass through, as do rows with a null id. Rows
    that share an id are not deduplicated against each other. ``n_chars`` is recomputed, other
    columns are unchanged, and empty input produces empty output.
    """
    nested = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduped = passages.remove_repeated_passages(nested).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    result = deduped.select("row.*", "text").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return result.select(*map(sql_name, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id.

    Texts are never truncated, and null or empty texts are emitted once. A null source is treated
    as its own source. Null ids and duplicate rows get no special handling, and ties are broken by
    row hash. Other columns are unchanged, and empty input produces empty output.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, MIX_WEIGHTS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, overwriting them if they already exist.

    Every text is encoded in full, regardless of duplicates or other column values. ``token_ids`` is
    null for a null text and empty for an empty text; ``n_tokens`` is 0 for both. Empty input
    produces empty output.
    """
    encoded = tokens.encode(docs, PieceModel.load())
    return encoded.withColumn("n_tokens", tokens.token_count(F.col("token_ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Extra columns pass through unchanged unless their names collide with the last stage's outputs.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
