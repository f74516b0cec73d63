"""Spark helpers shared by the corpus operators: word expressions, per-text UDFs and sharding."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from peermart.functions.text import sql_name
from peermart.llm.arrays import text_blocks

# Target bytes of text per corpus shard, which a task holds in memory at once.
SHARD_BYTES = 4 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SHARD_BYTES``, unless the session already sets a limit.

    Batches can reach 64 MB by default, and each is copied several times, off-heap and in the
    Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SHARD_BYTES)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace (space and U+0009 to U+000D). Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def single_spaced(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``."""
    return F.crc32(doc_id.cast("string")) % num_folds


def with_text_results(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping[str, ArrayLike]], schema: str
) -> DataFrame:
    """Add the columns that ``compute`` derives from blocks of full texts, without a shuffle.

    Nulls are passed to ``compute`` as empty strings. Result columns overwrite columns of ``docs``
    with the same name.
    """
    prefer_small_batches(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(block), schema=arrow_schema)
            for block in text_blocks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    results = text_results(F.col("text").cast("string"))
    return docs.withColumns({name: results[name] for name in result_type.names})


def row_hash() -> Column:
    """Hash a document's id and text together to avoid skew from duplicate texts or ids."""
    return F.xxhash64("doc_id", "text")


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the shard count for about ``shard_bytes`` of text each, at least one per core."""
    row_overhead = 64
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each document's ``shard``, compressed text (``packed``) and other columns (``others``).

    A row's shard depends only on that row, so the assignment is deterministic across task retries.
    Texts are compressed with Zstandard, which uses a third less space than the shuffle codec.
    """
    prefer_small_batches(docs.sparkSession)
    other_columns = [sql_name(name) for name in docs.columns if name != "text"]
    return docs.select(
        F.pmod(row_hash(), F.lit(num_shards)).cast("int").alias("shard"),
        F.arrow_udf(_pack_texts, BinaryType())(F.col("text").cast("string")).alias(
            "packed"
        ),
        F.struct(*other_columns).alias("others"),
    )


def _pack_texts(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    compressed = (
        compressor.compress(text.as_buffer()) if text.is_valid else None
        for text in texts
    )
    return pa.array(compressed, pa.binary())


def unpack_shard_texts(shard: pa.Table) -> pa.StringArray:
    """Decompress the texts in a shard."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = (
        None if text is None else decompress(text)
        for text in shard["packed"].to_pylist()
    )
    return pa.array(texts, pa.binary()).view(pa.string())


def shard_result_schema(shards: DataFrame, result_ddl: str) -> StructType:
    """Build the input schema for ``unshard_documents``: ``others``, ``text`` and result columns."""
    return StructType(
        [shards.schema["others"], *StructType.fromDDL(f"text string, {result_ddl}")]
    )


def unshard_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` and append the results, replacing same-named columns."""
    result_columns = [
        name for name in results.columns if name not in ("others", "text")
    ]
    original_columns = [
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    return results.select(*original_columns, *result_columns)
