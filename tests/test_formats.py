"""Test parsing CSV files and ODS workbooks into records. All corrupt files are synthetic."""

import tracemalloc
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peermart.sources import formats
from peermart.sources.formats import UnreadableFile, csv_records, workbook_records
from tests import samples
from tests.samples import cell_xml, row_xml


def parse_csv_rows(content):
    return [cells for cells, _ in csv_records(content)]


def parse_non_empty_records(rows_xml):
    content = samples.build_workbook(rows_xml, preamble_rows=0)
    return [record for record in workbook_records(content) if record[0]]


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (b"", []),
        (b"\xef\xbb\xbf\r\n\na;b\r\n\r\nc", [["a", "b"], ["c"]]),
        (b'a;b\n"x;""y""\r\nz";""\n', [["a", "b"], ['x;"y"\r\nz', None]]),
        (b'a;b\nsay "hi;c:\\\n', [["a", "b"], ['say "hi', "c:\\"]]),
        (b'a;b\n"x"y; \n', [["a", "b"], ["xy", " "]]),
        (b"a;b\nx\ry;\n;", [["a", "b"], ["x\ry", None], [None, None]]),
        (b'"a";', [["a", None]]),
        (b'a\n"' + b"x" * 500_000 + b'"', [["a"], ["x" * 500_000]]),
    ],
    ids=range(8),
)
def test_parses_csv_fields(content, rows):
    assert parse_csv_rows(content) == rows


@pytest.mark.parametrize(
    "content", [b"a\n\xe7", b'a\n"open', b'a\n"x""', b"a\nx;y", b"a\nx;"]
)
def test_rejects_malformed_csv(content):
    with pytest.raises(UnreadableFile):
        parse_csv_rows(content)


def test_detects_malformed_csv_in_bounded_memory(tmp_path):
    lines = (b"x" * 999 + b"\n") * 10_000
    (tmp_path / "large.csv").write_bytes(lines + b'"never closed\n' + lines)
    tracemalloc.start()
    with (tmp_path / "large.csv").open("rb") as file, pytest.raises(
        UnreadableFile, match="open"
    ):
        sum(1 for _ in csv_records(file))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(lines) / 100


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.none() | st.text(';"\r\n\\ aç', min_size=1), min_size=3, max_size=3)
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip(rows, line_terminator):
    assert parse_csv_rows(samples.csv_file(rows, line_terminator)) == rows


def test_workbook_cells_return_stored_values():
    cells = (
        cell_xml(85.50001)
        + cell_xml(date(2019, 3, 17))
        + cell_xml("a\n\nb")
        + cell_xml(" ")
    )
    assert parse_non_empty_records(row_xml(cells)) == [
        (["85.50001", "2019-03", "a\n\nb", " "], 1)
    ]


def test_workbook_text_restores_spaces_and_skips_comments():
    cell = """<table:table-cell><office:annotation><text:p>note</text:p></office:annotation
        ><text:p><text:s/>a<text:span>b<text:s text:c="2"/></text:span>c<text:tab/>d<text:line-break
        />e</text:p></table:table-cell>"""
    assert parse_non_empty_records(row_xml(cell)) == [([" ab  c\td\ne"], 1)]


def test_applies_repeat_counts_and_reads_covered_cells_as_null():
    covered_cell = (
        "<table:covered-table-cell><text:p>hidden</text:p></table:covered-table-cell>"
    )
    cells = cell_xml("a", 2) + cell_xml(None, 2) + covered_cell + cell_xml(1)
    assert parse_non_empty_records(row_xml(cells, 3)) == [
        (["a", "a", None, None, None, "1"], 3)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 97, 65_536])
def test_preserves_grouped_row_order_across_xml_chunk_sizes(monkeypatch, piece_bytes):
    monkeypatch.setattr(formats, "XML_PIECE_BYTES", piece_bytes)
    a, b, c, d = (row_xml(cell_xml(text)) for text in "abcd")
    nested_group = f"<table:table-row-group>{c}</table:table-row-group>"
    rows_xml = f"<table:table-header-rows>{a}</table:table-header-rows>"
    rows_xml += f"<table:table-row-group>{b}{nested_group}</table:table-row-group>{d}"
    assert parse_non_empty_records(rows_xml) == [([text], 1) for text in "abcd"]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>Try again later</html>",
        samples.ods_file(samples.SHEET)[:-30],
        samples.ods_file(samples.SHEET).replace(b"content.xml", b"another.xml"),
        samples.build_ods_archive("<office:text><table:table/></office:text>"),
        samples.build_ods_archive(
            "<office:spreadsheet><table:table/><broken></office:spreadsheet>"
        ),
        samples.build_workbook(row_xml(cell_xml("a"), "many")),
        samples.build_workbook(row_xml(cell_xml("a", 10**12))),
        samples.build_workbook(row_xml(cell_xml(None, 10**12) + cell_xml("a"))),
        samples.build_workbook(row_xml(cell_xml("a"), 10**12)),
        samples.build_workbook(
            row_xml(cell_xml("?").replace("?", f'<text:s text:c="{10**12}"/>'))
        ),
    ],
    ids=range(11),
)
def test_rejects_corrupt_workbook(content):
    with pytest.raises(UnreadableFile):
        list(workbook_records(content))


def test_single_byte_corruption_never_silently_changes_records():
    valid_content = samples.ods_file(samples.SHEET)
    expected = list(workbook_records(valid_content))
    for offset in range(len(valid_content)):
        for mask in (0x01, 0x06, 0xFF):
            corrupt_content = bytearray(valid_content)
            corrupt_content[offset] ^= mask
            try:
                assert list(workbook_records(bytes(corrupt_content))) == expected
            except UnreadableFile:
                continue
