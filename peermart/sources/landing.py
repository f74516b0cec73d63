"""Landing zone for source files, with a manifest of their metadata.

Files are ingested through ``land`` or copied directly into the folder. Each task opens the files in
its manifest partition, so file contents are never shuffled and processed files are not re-read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from peermart.model import STANDARD_LAYOUT
from peermart.operators.joins import repartition_small_input
from peermart.scratch import materialize, materialize_with_aggregates, scratch_folder
from peermart.sources.decoding import decode_files, file_format
from peermart.sources.folders import NumberedOutputs, has_other_entries, qualify_path
from peermart.sources.keyed_table import KeyedTable
from peermart.sources.task_files import TaskFolder, list_files

MANIFEST_SCHEMA = (
    "file_id bigint, service string, area_id bigint, path string, landed_at timestamp_ntz,"
    " size_bytes bigint, stored_as string"
)

_FILE_VERSION_KEYS = ["path", "size_bytes", "modified_at"]
_SEEN_FILES_SCHEMA = (
    "path string, size_bytes bigint, modified_at timestamp, digest string, file_id bigint,"
    " landed_at timestamp_ntz"
)

# Subfolder where ``land`` stores its files and their manifest entries.
_INTERNAL_FOLDER = "_landed"
_FILES_PER_FOLDER = 1000

# Workbooks expand about 20x when decompressed, so tasks get far less than a typical file split.
BYTES_PER_TASK = 16 * 1024 * 1024
_TASKS_PER_BUCKET = 256

# Larger CSV files are divided into splits of this size.
PART_BYTES = BYTES_PER_TASK


class Landing:
    """A landing folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        manifest_path = f"{self.folder}/{_INTERNAL_FOLDER}/manifest"
        self._manifest = KeyedTable(spark, manifest_path, MANIFEST_SCHEMA, ["file_id"])

    def land(self, files: DataFrame) -> None:
        """Write the content of each source_files row to a file and upsert its manifest entry.

        Files are named by ID because source paths may be duplicated or point outside the folder.
        """
        stored_as = F.format_string(
            f"{_INTERNAL_FOLDER}/files/{uuid.uuid4().hex[:8]}/%d/%d.%s",
            F.expr(f"file_id DIV {_FILES_PER_FOLDER}"),
            "file_id",
            F.coalesce(file_format(), F.lit("bin")),
        )
        entries = repartition_small_input(files).select(
            "file_id",
            "service",
            "area_id",
            "path",
            "landed_at",
            F.length("content").cast("bigint").alias("size_bytes"),
            F.when(F.col("content").isNotNull(), stored_as).alias("stored_as"),
            "content",
        )
        write_contents = partial(_store_contents, folder=TaskFolder(self.folder))
        self._manifest.upsert(entries.mapInArrow(write_contents, MANIFEST_SCHEMA))

    def manifest(self, file_log: NumberedOutputs | None = None) -> DataFrame:
        """Return one row per file, whether ingested through ``land`` or copied into the folder.

        Metadata for copied files is parsed from the path: ``area_7/SMP2019.ods`` is service SMP in
        area 7, and files outside an area folder default to area 0. ``file_log`` records their
        digests, so a file's ID is stable as long as its path and content are unchanged.
        """
        landed = self._manifest.read()
        if not has_other_entries(self.spark, self.folder, _INTERNAL_FOLDER):
            return landed
        file_log = file_log or NumberedOutputs(
            self.spark, scratch_folder(self.spark, "seen")
        )
        area_id = F.regexp_extract("path", "(?:^|/)area_([0-9]+)/", 1).try_cast(
            "bigint"
        )
        path_metadata = {
            "service": F.regexp_extract("path", r"(?:^|/)([A-Za-z]*+)[^/]*+\z", 1),
            "area_id": F.coalesce(area_id, F.lit(0)),
            "stored_as": F.col("path"),
        }
        return landed.union(
            self._identify(file_log).withColumns(path_metadata).select(landed.columns)
        )

    def decode(
        self, manifest: DataFrame, preamble_rows: int = STANDARD_LAYOUT.preamble_rows
    ) -> DataFrame:
        """Run ``decode_files`` on the given manifest rows.

        Large CSV files are split across tasks. An unsplittable file is streamed by a single task.
        """
        size = F.col("size_bytes")
        is_large_csv = (file_format() == "csv") & (size > PART_BYTES)
        total_bytes, has_large_csv = manifest.agg(
            F.sum(size), F.bool_or(is_large_csv)
        ).first()
        folder = TaskFolder(self.folder)

        def decode_with(
            reader: Callable, files: DataFrame, size_col: Column
        ) -> DataFrame:
            return decode_files(
                _repartition_by_size(files, size_col, total_bytes),
                preamble_rows,
                "stored_as",
                reader,
            )

        if not has_large_csv:
            return decode_with(folder.content, manifest, size)
        splits = _split_files(manifest.filter(is_large_csv & F.isnotnull("stored_as")))
        splits = decode_with(folder.read_part, splits, F.expr("stop - start"))
        merged_blocks = _merge_file_splits(materialize(splits, "decoded-parts"))
        remaining_files = manifest.join(
            merged_blocks.select("file_id").distinct(), "file_id", "left_anti"
        )
        return merged_blocks.unionByName(
            decode_with(folder.content, remaining_files, size)
        )

    def _identify(self, file_log: NumberedOutputs) -> DataFrame:
        """List files and assign IDs, hashing only those with a new path, size or mtime."""
        folder = TaskFolder(self.folder)
        listed_files = list_files(self.spark, folder, _INTERNAL_FOLDER)
        known_files = file_log.read(_SEEN_FILES_SCHEMA)
        new_files = listed_files.join(known_files, _FILE_VERSION_KEYS, "left_anti")
        new_files, totals = materialize_with_aggregates(
            new_files, "new", n="count(*)", size="sum(size_bytes)"
        )

        @F.arrow_udf(StringType())
        def compute_digest(paths: pa.Array) -> pa.Array:
            return pa.array(map(folder.digest, paths.to_pylist()), pa.string())

        if totals["n"]:
            partitioned_files = _repartition_by_size(
                new_files, F.col("size_bytes"), totals["size"]
            )
            hashed_files = partitioned_files.withColumn(
                "digest", compute_digest("path")
            )
            known_digests = known_files.select(
                "path", "digest", "file_id", "landed_at"
            ).distinct()
            joined_files = hashed_files.join(known_digests, ["path", "digest"], "left")
            identity_columns = {
                "file_id": F.coalesce("file_id", F.xxhash64(*_FILE_VERSION_KEYS)),
                "landed_at": F.coalesce(
                    "landed_at", F.col("modified_at").cast("timestamp_ntz")
                ),
            }
            file_log.write(joined_files.withColumns(identity_columns))
        return listed_files.join(file_log.read(_SEEN_FILES_SCHEMA), _FILE_VERSION_KEYS)


def _repartition_by_size(
    files: DataFrame, size: Column, total_bytes: int | None
) -> DataFrame:
    """Repartition files across all cores, limiting each task to roughly ``BYTES_PER_TASK``.

    Files are hashed into buckets, and each bucket is divided into tasks by cumulative size.
    """
    num_tasks = math.ceil((total_bytes or 0) / BYTES_PER_TASK)
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if num_tasks <= num_cores:
        return files.repartition(num_cores)
    num_buckets = math.ceil(num_tasks / _TASKS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64(*files.columns), F.lit(num_buckets))
    size = F.zeroifnull(size)
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy(bucket).orderBy(*files.columns)) - size
    )
    task_id = (bucket + num_buckets * F.floor(preceding_bytes / BYTES_PER_TASK)).cast(
        "int"
    )
    return (
        files.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _split_files(files: DataFrame) -> DataFrame:
    start_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(PART_BYTES))
    stop_offset = F.least(F.col("start") + PART_BYTES, "size_bytes")
    split = F.struct(
        F.col("stored_as").alias("name"), "start", stop_offset.alias("stop")
    )
    return files.withColumn("start", F.explode(start_offsets)).withColumn(
        "stored_as", split
    )


def _merge_file_splits(blocks: DataFrame) -> DataFrame:
    """Renumber rows consecutively across splits, keeping only files whose splits are all valid.

    A boundary inside a quoted field leaves an unclosed quote in the preceding split, so if no split
    has an error, every boundary fell between records. Other files must be validated as a whole.
    """
    file_window = Window.partitionBy("file_id")
    headers_match = F.min("headers").over(file_window) == F.max("headers").over(
        file_window
    )
    offsets = (
        blocks.groupBy("file_id", "start", "problem", "headers")
        .agg(F.sum(F.size("rows")).alias("size"))
        .withColumn(
            "offset", F.sum("size").over(file_window.orderBy("start")) - F.col("size")
        )
        .withColumn(
            "is_sound", headers_match & (F.count("problem").over(file_window) == 0)
        )
        .filter("is_sound AND size > 0")
        .select("file_id", "start", "offset")
    )
    valid_blocks = blocks.join(offsets, ["file_id", "start"])
    return valid_blocks.withColumn("rows_before", F.expr("rows_before + offset")).drop(
        "start", "offset"
    )


def _store_contents(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["stored_as"], batch["content"]):
            if content.is_valid:
                folder.write(name.as_py(), content.as_py())
        yield batch.drop_columns(["content"])
