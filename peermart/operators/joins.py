"""Join and partitioning helpers that handle skewed keys and tables too large to broadcast."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.text import sql_name
from peermart.scratch import materialize
from peermart.session import shuffle_partitions

# A stream cannot be scanned for hot keys in advance, so every key gets this many salt buckets.
STREAM_SALTS = 16

# Salt buckets target an eighth of the average task size, since several may land in the same task.
_PARTS_PER_TASK = 8
_MIN_HOT_KEY_ROWS = 100

_SMALL_LOOKUP_BYTES = 256 * 1024

# Spark's minimum file split size. Less input than this per core leaves cores idle.
_BYTES_PER_CORE = 4 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is the file size for a stored or materialized table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, or known to be none."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= max(threshold, 0)


class KeySkew:
    """The skew of a DataFrame's join keys, measured lazily and cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, keys

    @cached_property
    def ways(self) -> Column:
        """The number of salt buckets for a row's key: scaled by frequency for hot keys, else one.

        A single pass approximates the counts and selects only keys that are certainly frequent.
        This gives at most 10,000 hot keys, none of them unique, and a few buckets per task overall.
        """
        if self._rows.isStreaming:
            return F.lit(STREAM_SALTS)
        n_tasks = shuffle_partitions(self._rows.sparkSession)
        top_k = min(max(n_tasks, 100), 10_000)
        key_hash = f"xxhash64({', '.join(map(sql_name, self._keys))})"
        sketch = f"approx_top_k({key_hash}, {top_k}, {8 * top_k})"
        total, frequent_keys = self._rows.selectExpr("count(*)", sketch).first()
        keys_by_salt_count = defaultdict(list)
        for key, count in frequent_keys or ():
            if count >= max(total / top_k, _MIN_HOT_KEY_ROWS):
                n_salts = 2 ** math.ceil(
                    math.log2(1 + _PARTS_PER_TASK * n_tasks * count / total)
                )
                keys_by_salt_count[min(n_salts, n_tasks)].append(f"{key}L")
        cases = [
            f"WHEN {key_hash} IN ({', '.join(keys)}) THEN {n}"
            for n, keys in keys_by_salt_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: KeySkew | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    A lookup within the broadcast threshold is broadcast. A larger one is shuffled, with the hot
    keys of ``rows`` salted across tasks. Detecting those keys takes an extra scan of the key
    columns, so ``rows`` should be cheap to recompute; joins with similar key distributions can
    share one ``skew``. ``how`` is inner, left, left_semi or left_anti.
    """
    if any(_column_type(rows, key) != _column_type(lookup, key) for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, to be salted alike"
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    n_salts = (skew or KeySkew(rows, keys)).ways
    # Salting by input partition ID also spreads exact duplicates and is stable across retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _column_type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def small_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on low-cardinality keys, which are all hot and so shuffle poorly.

    A sufficiently small lookup is broadcast even if the session disables automatic broadcasts.
    """
    if estimated_bytes(lookup) <= _SMALL_LOOKUP_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def foreign_key_join(
    rows: DataFrame, parents: DataFrame, key: str, how: str
) -> DataFrame:
    """Return the rows whose non-null key is in ``parents`` (left_semi) or is not (left_anti).

    Nearly all keys are expected to match. If the parent keys are too large to broadcast, this
    joins against the few orphan keys instead, so the rows need not be shuffled.
    """
    non_null_rows = rows.filter(F.isnotnull(key))
    parent_keys = parents.select(key)
    if fits_broadcast(parent_keys):
        return non_null_rows.join(F.broadcast(parent_keys), key, how)
    orphan_keys = materialize(
        non_null_rows.select(key).distinct().join(parent_keys, key, "left_anti"),
        "missing",
    )
    return lookup_join(
        non_null_rows,
        orphan_keys,
        [key],
        "left_anti" if how == "left_semi" else "left_semi",
    )


def repartition_small_input(
    rows: DataFrame, *partition_by: Column | str, bytes_per_core: int = _BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Rows with equal ``partition_by`` values go to the same task. An input that exceeds
    ``bytes_per_core`` per core already has enough splits and is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) > n_cores * bytes_per_core:
        return rows
    return rows.repartition(n_cores, *partition_by)
