"""Decode workbooks and CSV files with per-file headers in Arrow batches.

Spark has no workbook reader, and its CSV reader applies one header to all files and cannot reject
an entire file. Files are therefore parsed into string rows here; all later work runs in the JVM.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.model import STANDARD_LAYOUT
from peermart.sources.formats import (
    Cells,
    Records,
    UnreadableFile,
    csv_records,
    record_size,
    workbook_records,
)

DECODED_SCHEMA = (
    "rows_before int, headers array<string>, rows array<array<string>>, problem string"
)
_DECODED_TYPES = {
    "rows_before": pa.int32(),
    "headers": pa.list_(pa.string()),
    "rows": pa.list_(pa.list_(pa.string())),
    "problem": pa.string(),
}

# Bound task memory by limiting rows per block and buffer size (cells plus characters).
BLOCK_ROWS = 256
MAX_BUFFER_SIZE = 2 * 1024 * 1024

# CSV content may also be a seekable stream.
Content = bytes | BinaryIO | None

# Each block is (size, row offset, headers, rows).
Blocks = Iterator[tuple[int, int, Cells, list[Cells]]]


def file_format(path_col: str = "path") -> Column:
    """Return ``csv`` or ``ods`` based on the case-insensitive file extension, otherwise null."""
    return F.nullif(F.regexp_extract(F.lower(path_col), r"\.(csv|ods)\z", 1), F.lit(""))


def decode_files(
    files_df: DataFrame,
    preamble_rows: int = STANDARD_LAYOUT.preamble_rows,
    source: str = "content",
    fetch: Callable[[Any], Content] = bytes,
) -> DataFrame:
    """Decode each file into blocks of data ``rows``, with ``headers`` and a ``rows_before`` offset.

    ``files_df`` must have a ``path`` column and the column named by ``source``, which ``fetch``
    resolves to the file content. All columns except ``source`` are passed through. A file without
    data rows produces one empty block, whose ``problem`` is the error message if the file is
    unreadable, or null if it is just empty.
    """
    if preamble_rows < 0:
        raise ValueError("preamble_rows must not be negative")
    passthrough_df = files_df.drop(source)
    decode = partial(_decode_batches, fetch=fetch, preamble_rows=preamble_rows)
    input_df = files_df.select(
        F.col(source).alias("_source"),
        file_format().alias("_format"),
        *passthrough_df.columns,
    )
    return input_df.mapInArrow(
        decode, f"{passthrough_df.schema.toNullable().toDDL()}, {DECODED_SCHEMA}"
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    fetch: Callable[[Any], Content],
    preamble_rows: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = (
            fetch(cell.as_py()) if cell.is_valid else None for cell in batch["_source"]
        )
        blocks = (
            (size, index, *block)
            for index, (content, fmt) in enumerate(
                zip(contents, batch["_format"].to_pylist())
            )
            for size, *block in _decode_file(content, fmt, preamble_rows)
        )
        passthrough = batch.drop_columns(["_source", "_format"])
        for chunk in _chunk_by_size(blocks):
            _, indexes, *columns = zip(*chunk)
            decoded = passthrough.take(pa.array(indexes))
            for (name, arrow_type), values in zip(_DECODED_TYPES.items(), columns):
                decoded = decoded.append_column(name, pa.array(values, arrow_type))
            yield decoded


def _chunk_by_size(blocks: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group ``(size, ...)`` tuples into chunks, flushing once ``MAX_BUFFER_SIZE`` is reached."""
    chunk, size = [], 0
    for block in blocks:
        chunk.append(block)
        size += block[0]
        if size >= MAX_BUFFER_SIZE:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _decode_file(
    content: Content, fmt: str | None, preamble_rows: int
) -> Iterator[tuple]:
    """Yield a file's blocks, or a single error block if it is unreadable.

    A corrupt file must not emit any rows, so files too large to buffer are validated, then reread.
    """
    try:
        blocks = _read_blocks(content, fmt, preamble_rows)
        buffered = next(_chunk_by_size(blocks))
        has_more = bool(deque(blocks, maxlen=1))
    except UnreadableFile as error:
        yield 0, 0, [], [], str(error)
        return
    for block in _read_blocks(content, fmt, preamble_rows) if has_more else buffered:
        yield *block, None


def _read_blocks(content: Content, fmt: str | None, preamble_rows: int) -> Blocks:
    if content is None:
        raise UnreadableFile("there is no content")
    if fmt == "csv":
        return _records_to_blocks(csv_records(content), 0)
    if fmt == "ods":
        return _records_to_blocks(workbook_records(content), preamble_rows)
    raise UnreadableFile("the format is not supported")


def _records_to_blocks(records: Records, preamble_rows: int) -> Blocks:
    """Group non-empty rows after the header into blocks. Repeated blank rows are never expanded."""
    size, row_offset, headers, rows = 0, 0, [], []
    rows_to_skip = preamble_rows + 1
    for cells, repeats in records:
        if rows_to_skip:
            skipped = min(repeats, rows_to_skip)
            headers = cells
            rows_to_skip = rows_to_skip - skipped
            repeats = repeats - skipped
        for _ in range(repeats if any(cells) else 0):
            if len(rows) == BLOCK_ROWS or size >= MAX_BUFFER_SIZE:
                yield size + record_size(headers), row_offset, headers, rows
                size = 0
                row_offset = row_offset + len(rows)
                rows = []
            rows.append(cells)
            size += record_size(cells)
    yield size + record_size(headers), row_offset, headers, rows
