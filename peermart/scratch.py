"""Intermediate tables on shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peermart.session import is_local
from peermart.sources.folders import exists, hadoop_path, write_table

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="peermart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{scratch_root(spark)}/peermart-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output``, which must not exist yet, or a scratch path if it is None."""
    if output is None:
        return scratch_folder(spark, prefix)
    if exists(spark, output):
        raise FileExistsError(f"The output folder {output} exists already")
    return output


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this context.

    Intended for jobs that persist their results elsewhere. DataFrames that depend on the deleted
    tables cannot be read afterwards.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = hadoop_path(spark, folder)
            file_system.delete(path, True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to a new scratch table and read them back.

    This truncates the lineage, keeps later reads consistent and gives Spark accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession, prefix)
    materialized_df = write_table(rows, folder)
    _scoped_folders.get([]).append(folder)
    return materialized_df


def materialize_if_nonempty(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize rows, applying ``limit(0)`` if empty so Spark can optimize away joins."""
    materialized_df, row_count = materialize_with_count(rows, prefix)
    return materialized_df if row_count else materialized_df.limit(0)


def materialize_with_count(
    rows: DataFrame, prefix: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize rows and count those matching ``condition`` during the write."""
    materialized_df, metrics = materialize_with_aggregates(
        rows, prefix, matching=f"count_if({condition})"
    )
    return materialized_df, metrics["matching"]


def materialize_with_aggregates(
    rows: DataFrame, prefix: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute the named SQL aggregates during the write."""
    observation = Observation()
    agg_exprs = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    return materialize(rows.observe(observation, *agg_exprs), prefix), observation.get
