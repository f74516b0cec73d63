"""Parsers for semicolon-delimited CSV files and OpenDocument workbooks.

Both parsers yield ``(cells, repeats)``: a record, with None for empty cells, and its consecutive
repeat count. They raise ``UnreadableFile`` on corrupt input.
"""

from __future__ import annotations

import codecs
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree

Cells = list[str | None]
Records = Iterator[tuple[Cells, int]]

# Limits, in cells plus characters, on one record and on total repeat expansion. Real spreadsheets
# stay within them, but a few corrupt bytes can declare sizes far beyond a task's memory.
MAX_RECORD_SIZE = 2**24
MAX_EXPANDED_SIZE = 2**28


class UnreadableFile(Exception):
    """Raised when a file is corrupt or not in the expected format."""


def record_size(cells: Cells) -> int:
    """Return a record's cell count plus its character count."""
    return len(cells) + sum(map(len, filter(None, cells)))


def _validate_record_size(size: int) -> None:
    if size > MAX_RECORD_SIZE:
        raise UnreadableFile("a record is impossibly long")


# Matches an optional quoted part, unquoted text, then the field terminator. The csv module cannot
# report an unclosed quote without also rejecting text after a closing quote.
_CSV_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|(?!"))([^;\n]*?)(;|\r?\n|\Z)')
_COMPLETE_LINE = re.compile(rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^;]*+(?:;|\Z))++')
_UNQUOTED_LINE = re.compile(r'([^"\r\n]*+)(?:\r?\n|\Z)')


def csv_records(content: bytes | BinaryIO) -> Records:
    """Stream UTF-8 CSV records, skipping empty lines. No record may be wider than the header."""
    header_width = None
    for record in _raw_csv_records(_rewind_stream(content)):
        try:
            fields = _csv_fields(record.decode())
        except UnicodeDecodeError as error:
            raise UnreadableFile("the text is not UTF-8") from error
        if fields:
            header_width = header_width or len(fields)
            if len(fields) > header_width:
                raise UnreadableFile("a record is longer than the header")
            yield [field or None for field in fields], 1


def _rewind_stream(content: bytes | BinaryIO) -> BinaryIO:
    stream = io.BytesIO(content) if isinstance(content, bytes) else content
    stream.seek(0)
    return stream


def _raw_csv_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record's bytes, finding the closing quote before buffering a multiline record."""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    lines = iter(partial(stream.readline, MAX_RECORD_SIZE + 1), b"")
    for line in lines:
        _validate_record_size(len(line))
        if b'"' not in line or _COMPLETE_LINE.fullmatch(line):
            yield line
            continue
        start = stream.tell() - len(line)
        if not any(_COMPLETE_LINE.fullmatch(b'"' + next_line) for next_line in lines):
            raise UnreadableFile("a quote is left open")
        size = stream.tell() - start
        _validate_record_size(size)
        stream.seek(start)
        yield stream.read(size)


def _csv_fields(record: str) -> list[str]:
    if line_match := _UNQUOTED_LINE.fullmatch(record):
        return line_match[1].split(";") if line_match[1] else []
    fields = []
    for field_match in _CSV_FIELD.finditer(record):
        quoted, unquoted, terminator = field_match.groups("")
        fields.append(quoted.replace('""', '"') + unquoted)
        if terminator != ";":
            break
    return fields


# XML namespaces, tags and attributes from the OpenDocument standard.
_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"
_SHEETS_XPATH = f"*/{_OFFICE}body/{_OFFICE}spreadsheet/{_TABLE}table"
_ROW = _TABLE + "table-row"
_COMMENT = _OFFICE + "annotation"
_ROW_GROUPS = (
    _TABLE + "table-header-rows",
    _TABLE + "table-row-group",
    _TABLE + "table-rows",
)
_CELL = _TABLE + "table-cell"
_COVERED_CELL = _TABLE + "covered-table-cell"
_ROW_REPEATS = _TABLE + "number-rows-repeated"
_CELL_REPEATS = _TABLE + "number-columns-repeated"
_VALUE_TYPE = _OFFICE + "value-type"
_VALUE = _OFFICE + "value"
_DATE = _OFFICE + "date-value"
_NUMERIC_TYPES = ("float", "percentage", "currency")
_PARAGRAPHS = (_TEXT + "p", _TEXT + "h")
_WHITESPACE = {_TEXT + "s": " ", _TEXT + "tab": "\t", _TEXT + "line-break": "\n"}

XML_PIECE_BYTES = 64 * 1024

# Exceptions raised by the zip and XML libraries on corrupt in-memory data.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def workbook_records(content: bytes) -> Records:
    """Yield the rows of a workbook's first sheet, omitting trailing empty cells.

    The XML is parsed incrementally, and completed rows are removed from the tree. The entire
    document is read so that corruption in later sheets is also detected.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    budget = _ExpansionBudget()
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            "content.xml"
        ) as xml:
            while chunk := xml.read(XML_PIECE_BYTES):
                parser.feed(chunk)
                yield from _pop_records(document, budget, unfinished=True)
        parser.close()
        yield from _pop_records(document, budget, unfinished=False)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFile(f"the workbook is damaged: {error}") from error
    if document.find(_SHEETS_XPATH) is None:
        raise UnreadableFile("the document has no sheet")


class _ExpansionBudget:
    """Enforces per-row and per-workbook size limits before repeated content is expanded."""

    def __init__(self) -> None:
        self.in_row, self._in_workbook = 0, 0

    def take(self, size: int, within_row: bool = True) -> None:
        self.in_row += size if within_row else 0
        self._in_workbook += size
        _validate_record_size(self.in_row)
        if self._in_workbook > MAX_EXPANDED_SIZE:
            raise UnreadableFile("the sheet repeats impossibly much")


def _pop_records(
    document: ElementTree.Element, budget: _ExpansionBudget, unfinished: bool
) -> Records:
    for sheet_index, sheet in enumerate(document.findall(_SHEETS_XPATH)):
        for row in _pop_complete_rows(sheet, unfinished):
            if sheet_index == 0:
                cells = _row_cells(row, budget)
                repeats = _repeat_count(row, _ROW_REPEATS)
                if repeats > 1:
                    budget.take((repeats - 1) * record_size(cells), within_row=False)
                yield cells, repeats


def _pop_complete_rows(
    parent: ElementTree.Element, unfinished: bool
) -> Iterator[ElementTree.Element]:
    """Remove and yield fully parsed rows. If ``unfinished``, the last child may be incomplete."""
    parsed_children = parent[:-1] if unfinished else parent[:]
    del parent[: len(parsed_children)]
    for child in parsed_children:
        if child.tag == _ROW:
            yield child
        elif child.tag in _ROW_GROUPS:
            yield from _pop_complete_rows(child, unfinished=False)
    if len(parent) and parent[0].tag in _ROW_GROUPS:
        yield from _pop_complete_rows(parent[0], unfinished=True)


def _row_cells(row: ElementTree.Element, budget: _ExpansionBudget) -> Cells:
    cells, pending_blanks, budget.in_row = [], 0, 0
    for cell in row:
        text = _cell_text(cell, budget) if cell.tag == _CELL else None
        if text:
            repeats = _repeat_count(cell, _CELL_REPEATS)
            if pending_blanks > 1 or repeats > 1:
                budget.take(pending_blanks + (repeats - 1) * (1 + len(text)))
            cells += [None] * pending_blanks + [text] * repeats
            pending_blanks = 0
        elif cell.tag in (_CELL, _COVERED_CELL):
            pending_blanks += _repeat_count(cell, _CELL_REPEATS)
    return cells


def _cell_text(cell: ElementTree.Element, budget: _ExpansionBudget) -> str:
    """Return the unformatted value for numbers, ``yyyy-MM`` for dates, or the paragraph text."""
    value_type = cell.get(_VALUE_TYPE)
    if value_type in _NUMERIC_TYPES and (value := cell.get(_VALUE)):
        return value
    if value_type == "date" and (date := cell.get(_DATE)):
        return "-".join(date.split("-")[:2])
    return "\n".join(
        _inline_text(child, budget) for child in cell if child.tag in _PARAGRAPHS
    )


def _inline_text(element: ElementTree.Element, budget: _ExpansionBudget) -> str:
    if element.tag in _WHITESPACE:
        count = max(int(element.get(_TEXT + "c", 1)), 0)
        budget.take(count)
        return _WHITESPACE[element.tag] * count
    if element.tag == _COMMENT:
        return ""
    parts = [element.text or ""]
    for child in element:
        parts += (_inline_text(child, budget), child.tail or "")
    return "".join(parts)


def _repeat_count(element: ElementTree.Element, attribute: str) -> int:
    repeats = int(element.get(attribute, 1))
    if repeats < 1:
        raise UnreadableFile("a repeat count is not positive")
    return repeats
