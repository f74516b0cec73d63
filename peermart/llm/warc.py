"""Read and write WARC 1.1 archives (ISO 28500), with each record in a separate gzip member.

I/O goes through Spark's text source and sink, so archives can be on any file system Spark supports,
are streamed regardless of size, and become visible only when the write job commits.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peermart.llm.documents import prefer_small_batches
from peermart.sources.folders import hadoop_path

_ARCHIVE_SUFFIX = ".warc.gz"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


def serialize_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null headers and adding the block's Content-Length.

    Line breaks in header values are percent-encoded to prevent header injection.
    """

    def format_header(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    fields = {**headers, "Content-Length": F.octet_length(block)}
    lines = [
        format_header(name, value.cast("string")) for name, value in fields.items()
    ]
    header_bytes = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header_bytes, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def write_archives(records: DataFrame, folder: str, compression_level: int = 4) -> None:
    """Write the binary ``record`` column to a new folder, one archive per partition."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (
                _compress_record(record.as_py(), compression_level)
                for record in batch["record"]
            )
            yield pa.record_batch(
                {"line": pa.array((m[:-1] for m in members), pa.binary())}
            )

    prefer_small_batches(records.sparkSession)
    # The text sink appends a separator to every row, which restores the zero byte stripped above.
    lines = records.select("record").mapInArrow(compress, "line binary")
    lines.select(F.col("line").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    file_system, output_dir = hadoop_path(records.sparkSession, folder)
    for path in (status.getPath() for status in file_system.listStatus(output_dir)):
        if path.getName().endswith(".txt"):
            archive_path = path.toString().removesuffix(".txt") + _ARCHIVE_SUFFIX
            if not file_system.rename(
                path, hadoop_path(records.sparkSession, archive_path)[1]
            ):
                raise OSError(f"Could not name the archive {archive_path}")


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero
    for records of 16 MiB or more, so an empty member is appended.
    """
    member = gzip.compress(record, level, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc.gz`` files into rows of ``archive``, ``headers`` and ``block``.

    Header names are lowercased, and a duplicate header keeps its last value. A corrupt archive
    fails the job with an error naming the file, so records are never silently dropped.
    """
    prefer_small_batches(spark)
    fragments = spark.read.text(
        folder, lineSep=_BLANK_LINE.decode(), pathGlobFilter=f"*{_ARCHIVE_SUFFIX}"
    )
    # Gzip files are not splittable, so one task reads all fragments of an archive, in order.
    binary_fragments = fragments.select(
        "_metadata.file_path", F.col("value").cast("binary")
    )
    return binary_fragments.mapInArrow(
        _parse_fragments, from_arrow_schema(_RECORD_SCHEMA)
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that rejoins fragments split on blank lines, whether in headers or blocks."""

    def __init__(self, fragments: Iterable[bytes]) -> None:
        self._pieces = (fragment + _BLANK_LINE for fragment in fragments)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fragments = (
        (path.as_py(), data.as_py())
        for batch in batches
        for path, data in zip(*batch.columns)
    )
    rows, buffered_bytes = [], 0
    for archive, archive_fragments in groupby(fragments, itemgetter(0)):
        stream = io.BufferedReader(
            _ReassembledStream(map(itemgetter(1), archive_fragments))
        )
        for headers, block in _parse_records(stream, archive):
            rows.append({"archive": archive, "headers": headers, "block": block})
            buffered_bytes += len(block) + sum(map(len, headers.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(
    stream: io.BufferedReader, archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, stream):
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{archive} has a record without a version or a length")
        block = stream.read(int(length))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{archive} has a record that does not end at its stated length"
            )
        yield headers, block


def _parse_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers
