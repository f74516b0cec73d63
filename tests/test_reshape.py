"""Test that a hand-verified sheet produces the same tidy rows from every input format."""

import pytest

from peermart.model import GROUP_HEADER, LABEL_HEADER, Layout
from peermart.operators import files, reshape, sheet_audits
from peermart.sources import decoding
from peermart.sources.tables import read_sheets, default_labels
from tests import samples
from tests.support import assert_same_rows, collect_rows

# KELVOTE has no index in January. For ZUMARVA in February, the first index row holds a dash, so
# the value comes from the second.
TIDY_ROWS = [
    (2019, 1, "ZUMARVA", 90.5, 80.0, 2),
    (2019, 2, "ZUMARVA", 88.0, None, 1),
    (2019, 2, "KELVOTE", 60.0, 55.0, 2),
]


def assert_tidy(wide_df):
    labels_df = default_labels(wide_df.sparkSession)
    tidy_df = reshape.with_year_and_month(
        reshape.build_tidy_rows(wide_df, labels_df, keys=[]), keys=[]
    )
    columns = ("year", "month", "group_name", "performance_index", "answered_5d_rate")
    assert_same_rows(
        tidy_df.select(*columns, reshape.count_non_null_metrics()), TIDY_ROWS
    )


def decode(spark, path, content, **options):
    file_df = spark.createDataFrame(
        [(1, path, content)], ["file_id", "path", "content"]
    )
    return decoding.decode_files(file_df, **options)


@pytest.fixture
def sheet_set(spark, tmp_path):
    header, *data_rows = ([cell and str(cell) for cell in row] for row in samples.SHEET)
    sheet = {"sheet_id": 1, "service": "SMP", "area_id": 1, "headers": header[2:]}
    rows = [
        {
            "sheet_id": 1,
            "source_row": row_number,
            "group_name": group,
            "label": label,
            "cells": cells,
        }
        for row_number, (group, label, *cells) in enumerate(data_rows, 1)
    ]
    data_dir = samples.write_tables(tmp_path, sheets=[sheet], sheet_rows=rows[::-1] * 2)
    return read_sheets(spark, data_dir)


def test_reshapes_sheet_with_reversed_and_duplicate_rows(sheet_set):
    assert_tidy(sheet_set.wide_rows())


def test_stage_counts(sheet_set):
    assert collect_rows(sheet_audits.stage_counts(sheet_set)) == [
        ("SMP", 1, 7, 28, 14, 12, 7, 4, 3)
    ]


@pytest.mark.parametrize("preamble_rows", [8, 0])
def test_reshapes_ods_workbook(spark, preamble_rows):
    content = samples.ods_file(samples.SHEET, preamble_rows)
    decoded_df = decode(spark, "a.ODS", content, preamble_rows=preamble_rows)
    assert_tidy(reshape.file_wide_rows(decoded_df))


def test_supports_custom_layout_and_metrics(spark):
    layout = Layout("Operator", "Measure", preamble_rows=2)
    rows = [["Measure", "Operator", "2020-05"], ["Calls", "A", 4], ["Minutes", "B", 9]]
    decoded_df = decode(
        spark, "a.ods", samples.ods_file(rows, 2), preamble_rows=layout.preamble_rows
    )
    labels_df = spark.createDataFrame(
        [("Calls", "calls"), ("Minutes", "time")], ["label", "metric"]
    )
    wide_df = reshape.file_wide_rows(decoded_df, layout)
    tidy_df = reshape.build_tidy_rows(
        wide_df, labels_df, keys=[], metrics=["calls", "time"], required="calls"
    )
    assert collect_rows(tidy_df.drop("period")) == [("A", 4.0, None)]


def test_reshapes_csv_file(spark):
    assert_tidy(
        reshape.file_wide_rows(decode(spark, "a.CSV", samples.csv_file(samples.SHEET)))
    )


def test_reshapes_dataframe_with_one_column_per_month(spark):
    header, *data_rows = samples.SHEET
    rows = [
        (row_number, *row, *[None] * (6 - len(row)))
        for row_number, row in enumerate(data_rows)
    ]
    schema = ", ".join(["source_row int", *(f"`{name}` string" for name in header)])
    assert_tidy(reshape.frame_wide_rows(spark.createDataFrame(rows, schema)))


def test_missing_id_column_error_lists_available_columns(spark):
    df = spark.createDataFrame([(1, "X", 2.0)], ["source_row", GROUP_HEADER, "2019-01"])
    with pytest.raises(ValueError, match=f"{LABEL_HEADER}.*2019-01"):
        reshape.frame_wide_rows(df)


def test_repeated_ods_row_can_span_preamble_header_and_data(spark):
    content = samples.build_workbook(
        samples.row_xml(samples.cell_xml("x"), 11), preamble_rows=0
    )
    rows_df = files.extract_labelled_rows(decode(spark, "a.ods", content))
    assert_same_rows(
        rows_df, [(1, row_number, None, None, ["x"], ["x"]) for row_number in (1, 2)]
    )


def test_decoding_is_all_or_nothing_when_file_exceeds_buffer(spark):
    row_count = decoding.MAX_BUFFER_SIZE // 3
    content = samples.csv_file(
        [["n"], *([row_number] for row_number in range(1, row_count + 1))]
    )
    rows_df = reshape.data_rows(decode(spark, "a.csv", content))
    assert (
        rows_df.count()
        == rows_df.filter("source_row = int(cells[0])").count()
        == row_count
    )
    malformed_df = decode(spark, "a.csv", content + b'"')
    assert collect_rows(malformed_df.select("rows", "problem")) == [
        ([], "a quote is left open")
    ]
