"""A merge-on-read Parquet table that supports upserts without rewriting the whole table."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.operators.ordering import latest
from peermart.sources.folders import NumberedOutputs, read_folders, list_subfolders

# Bucket count for tables that grow with the input.
LARGE_BUCKET_COUNT = 256


class KeyedTable:
    """A table that writes each batch to a new folder and returns the latest row per key on read.

    Rows are ordered by the ``version`` columns, if any, then by batch, and are hashed into
    ``buckets`` on the first key column. Every ``snapshot_every`` batches, changed buckets are
    compacted into a snapshot, which bounds the number of batches a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        buckets: int = 1,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._schema = f"{schema}, _batch bigint"
        self._keys = keys
        self._order = [*version, "_batch"]
        self._buckets = buckets
        self._snapshot_every = snapshot_every
        self._changes = NumberedOutputs(spark, f"{folder}/changes")
        self._snapshots = NumberedOutputs(spark, f"{folder}/snapshots")

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch containing at most one row per key.

        Batch IDs must increase, and increment by one by default. Replaying the last batch is
        idempotent.
        """
        batch_id = self._changes.next_number() if batch_id is None else batch_id
        self._changes.write(
            df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        change_paths = self._recent_changes(math.inf)
        if len(change_paths) >= self._snapshot_every:
            changed_buckets = self._buckets_of(
                read_folders(self._spark, change_paths, self._schema)
            )
            merged_df = self._merge(
                self._last_snapshots(changed_buckets, math.inf), change_paths
            )
            bucketed_df = merged_df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            self._snapshots.write(bucketed_df, batch_id, partition_by=["bucket"])

    def read(
        self, before: float = math.inf, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state prior to batch ``before``.

        If ``like`` is given, return only rows that match it on all of its columns, which must
        include the first key column.
        """
        buckets = range(self._buckets) if like is None else self._buckets_of(like)
        snapshot_paths = self._last_snapshots(buckets, before)
        return self._merge(snapshot_paths, self._recent_changes(before), like).drop(
            "_batch"
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self._keys[0]), F.lit(self._buckets))

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self._bucket()).distinct().collect()]

    def _recent_changes(self, before: float) -> list[str]:
        """Return the paths of the batches written since the latest snapshot, prior to ``before``."""
        snapshot_id = next(
            (n for n, _ in self._snapshots.newest_first() if n < before), -1
        )
        recent_batches = takewhile(
            lambda entry: entry[0] > snapshot_id, self._changes.newest_first()
        )
        return [folder for batch_id, folder in recent_batches if batch_id < before]

    def _last_snapshots(self, buckets: Collection[int], before: float) -> list[str]:
        """Return the path of each bucket's latest snapshot prior to ``before``, if it has one."""
        missing, paths = {f"bucket={bucket}" for bucket in buckets}, []
        for batch_id, folder in takewhile(
            lambda _: missing, self._snapshots.newest_first()
        ):
            matched = missing.intersection(
                list_subfolders(self._spark, folder) if batch_id < before else ()
            )
            paths += [f"{folder}/{name}" for name in sorted(matched)]
            missing -= matched
        return paths

    def _merge(
        self,
        snapshot_paths: list[str],
        change_paths: list[str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        stored_df = read_folders(
            self._spark, snapshot_paths + change_paths, self._schema
        )
        df = (
            stored_df
            if like is None
            else stored_df.join(like, like.columns, "left_semi")
        )
        if len(change_paths) + bool(snapshot_paths) > 1:
            df = latest(df, self._keys, self._order)
        return df.select(stored_df.columns)
