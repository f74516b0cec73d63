"""Executor-side utilities for listing, reading and writing files in a shared folder."""

from __future__ import annotations

import codecs
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from peermart.scratch import materialize_with_count
from peermart.sources.formats import MAX_RECORD_SIZE

# Hadoop does not escape spaces, "#" or "?" in paths, so they cannot be parsed as URLs.
_LOCATION_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?/?(.*)", re.DOTALL)

_BUFFER_BYTES = 256 * 1024
_LISTING_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_folder": "bool",
        "size_bytes": "int64",
        "modified_nanos": "int64",
    }
)


class TaskFolder:
    """File system client for Python workers that connects lazily on first use."""

    def __init__(self, folder: str):
        scheme, authority, self._path = _LOCATION_PATTERN.fullmatch(folder).groups("")
        self._root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        self._connection = None

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        self._connection = self._connection or FileSystem.from_uri(self._root)
        file_system, root = self._connection
        return file_system, posixpath.join(root or "/", self._path, name)

    def entries(self, name: str) -> Iterator[tuple[str, FileInfo]]:
        """Yield a subfolder's direct children with their paths relative to the base folder."""
        file_system, path = self._locate(name)
        for entry in file_system.get_file_info(
            FileSelector(path, allow_not_found=True)
        ):
            yield posixpath.join(name, entry.base_name), entry

    def open(self, name: str) -> io.BufferedReader | None:
        """Open a file, or return None if it is missing.

        Other errors may be transient, so they propagate and fail the task.
        """
        file_system, path = self._locate(name)
        try:
            return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)
        except FileNotFoundError:
            return None

    def digest(self, name: str) -> str | None:
        if (file := self.open(name)) is None:
            return None
        with file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    def content(self, name: str) -> bytes | io.BufferedReader | None:
        """Return a stream for CSV files, which can be arbitrarily large, and bytes otherwise."""
        file = self.open(name)
        if file is None or name.lower().endswith(".csv"):
            return file
        with file:
            return file.read()

    def read_part(self, split: dict) -> bytes | None:
        """Read the header line and the data lines that begin in the byte range ``[start, stop)``.

        Return None if the file is missing, does not begin with a header, or has an oversized line
        at a split boundary.
        """
        if (file := self.open(split["name"])) is None:
            return None
        with file:
            header = file.readline(MAX_RECORD_SIZE)
            start, stop = (
                _next_line_offset(file, max(1, split[bound]))
                for bound in ("start", "stop")
            )
            if not header.strip(codecs.BOM_UTF8 + b"\r\n") or None in (start, stop):
                return None
            file.seek(start)
            return header + file.read(stop - start)

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically, so failed or duplicate tasks never expose partial content."""
        file_system, path = self._locate(name)
        temp_path = f"{path}.{uuid.uuid4().hex}.part"
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, path)


def _next_line_offset(file: io.BufferedReader, offset: int) -> int | None:
    """Return the byte offset of the first line that starts at or after ``offset``."""
    file.seek(offset - 1)
    bytes_read = len(file.readline(MAX_RECORD_SIZE))
    return offset - 1 + bytes_read if bytes_read < MAX_RECORD_SIZE else None


def list_files(
    spark: SparkSession, folder: TaskFolder, excluded_folder: str
) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for all files, including empty ones.

    The listing is distributed and breadth-first. It skips ``excluded_folder`` and Hadoop's
    ``.crc`` checksum files.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            rows = [
                dict(
                    zip(
                        _LISTING_SCHEMA.names,
                        (path, e.type == FileType.Directory, e.size, e.mtime_ns),
                    )
                )
                for path, e in folder.entries(name)
                if path != excluded_folder
            ]
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

    listings = []
    folders = spark.sql("SELECT '' AS path")
    num_folders = 1
    while num_folders:
        partitioned_folders = folders.repartition(
            min(num_folders, 4 * spark.sparkContext.defaultParallelism)
        )
        entries = partitioned_folders.mapInArrow(
            list_folders, from_arrow_schema(_LISTING_SCHEMA)
        )
        entries, num_folders = materialize_with_count(entries, "listing", "is_folder")
        listings.append(entries)
        folders = entries.where("is_folder").select("path")
    modified_at = "timestamp_millis(modified_nanos DIV 1000000) AS modified_at"
    return (
        reduce(DataFrame.union, listings)
        .where("NOT is_folder AND path NOT RLIKE '(^|/)[.][^/]*[.]crc$'")
        .selectExpr("path", "size_bytes", modified_at)
    )
