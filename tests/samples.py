"""Builders for small test tables and files. All names, values and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from peermart.model import (
    GROUP_HEADER,
    LABEL_HEADER,
    METRIC_NAMES,
    METRICS,
    SERVICE_CODES,
)
from peermart.sources.tables import SCHEMAS, table_path

LABELS = {metric.name: metric.label for metric in METRICS}
INDEX = LABELS["performance_index"]
RATE = LABELS["answered_5d_rate"]
BASE_TIMESTAMP = datetime(2019, 7, 1, 12)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(15,0)": pa.decimal128(15, 0),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder, **tables):
    """Write all input tables to Parquet from lists of dictionaries. Missing columns are null."""
    lookup_tables = {
        "service_catalog": [
            {"service": code, "source_order": order}
            for order, code in enumerate(SERVICE_CODES, 1)
        ],
        "metric_labels": [
            {"label": label, "metric": name} for name, label in LABELS.items()
        ],
    }
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split(" ") for column in schema_ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        arrow_table = pa.Table.from_pylist(
            {**lookup_tables, **tables}.get(name, []), schema
        )
        pq.write_table(arrow_table, table_path(folder, name), row_group_size=100)
    return str(folder)


def month_rows(*periods):
    """Build dim_month rows from (year, month) pairs, with IDs starting at 1."""
    return [
        {
            "month_id": month_id,
            "year": year,
            "month": month,
            "period": date(year, month, 1),
        }
        for month_id, (year, month) in enumerate(periods, 1)
    ]


def service_rows(*names):
    return [
        {"service_id": service_id, "service": name}
        for service_id, name in enumerate(names, 1)
    ]


def group_rows(*names):
    return [
        {"group_id": group_id, "group_name": name}
        for group_id, name in enumerate(names, 1)
    ]


def fact_rows(*facts):
    """Build fact rows with IDs starting at 1, defaulting to service 1 and area 1."""
    typed_facts = [
        {
            k: Decimal(str(v)) if k in METRIC_NAMES and v is not None else v
            for k, v in fact.items()
        }
        for fact in facts
    ]
    defaults = {"service_id": 1, "area_id": 1}
    return [{"fact_id": n, **defaults, **fact} for n, fact in enumerate(typed_facts, 1)]


def staged_rows(*rows):
    """Build staged rows with IDs starting at 1, defaulting to batch 1 and January 2019."""
    defaults = {
        "batch_id": 1,
        "service": "SMP",
        "area_id": 1,
        "staged_at": BASE_TIMESTAMP,
    }
    defaults |= {"year": 2019, "month": 1}
    return [{"row_id": n, **defaults, **row} for n, row in enumerate(rows, 1)]


def file_rows(*files):
    """Build source_files rows from (service, path, content) tuples, with IDs starting at 1."""
    columns = ("service", "path", "content")
    return [
        {
            "file_id": file_id,
            "area_id": 1,
            "landed_at": BASE_TIMESTAMP,
            **dict(zip(columns, file)),
        }
        for file_id, file in enumerate(files, 1)
    ]


def csv_file(rows, line_terminator="\n"):
    def format_field(cell):
        text = "" if cell is None else str(cell)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    return "".join(
        ";".join(map(format_field, row)) + line_terminator for row in rows
    ).encode()


def cell_xml(cell, repeats=1):
    repeat_attr = f'table:number-columns-repeated="{repeats}"'
    if cell is None:
        return f"<table:table-cell {repeat_attr}/>"
    value_attrs, display_text = 'office:value-type="string"', cell
    if isinstance(cell, date):
        value_attrs, display_text = (
            f'office:value-type="date" office:date-value="{cell}"',
            "a date",
        )
    elif not isinstance(cell, str):
        value_attrs, display_text = (
            f'office:value-type="float" office:value="{cell}"',
            "rounded",
        )
    paragraphs = "".join(
        f"<text:p>{escape(line)}</text:p>" for line in display_text.split("\n")
    )
    return (
        f"<table:table-cell {value_attrs} {repeat_attr}>{paragraphs}</table:table-cell>"
    )


def row_xml(cells_xml, repeats=1):
    padding = cell_xml(None, 16_000)
    start_tag = f'<table:table-row table:number-rows-repeated="{repeats}">'
    return f"{start_tag}{cells_xml}{padding}</table:table-row>"


def build_ods_archive(body_xml):
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    body = f"<office:body>{body_xml}</office:body>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "content.xml",
            f"<office:document-content {namespaces}>{body}</office:document-content>",
        )
    return buffer.getvalue()


def build_workbook(rows_xml, preamble_rows=8):
    """Build an ODS workbook with a preamble, a million trailing blank rows and a second sheet."""
    preamble = row_xml(cell_xml("Title"), preamble_rows) if preamble_rows else ""
    sheets = (
        preamble + rows_xml + row_xml("", 1_000_000),
        row_xml(cell_xml("Notes"), 20),
    )
    tables = "".join(f"<table:table>{sheet}</table:table>" for sheet in sheets)
    return build_ods_archive(f"<office:spreadsheet>{tables}</office:spreadsheet>")


def ods_file(rows, preamble_rows=8):
    return build_workbook(
        "".join(row_xml("".join(map(cell_xml, row))) for row in rows), preamble_rows
    )


SHEET = [
    [GROUP_HEADER, LABEL_HEADER, "2019-01", "2019-02", "2019 Total", "Obs"],
    ["ZUMARVA", INDEX, 90.5, "-", 1, "x"],
    ["ZUMARVA", INDEX, 70, 88],
    ["ZUMARVA", RATE, 80, "85,5"],
    ["KELVOTE", INDEX, None, 60],
    ["KELVOTE", RATE, 50, 55],
    [None, INDEX, 1, 1],
    ["KELVOTE", "Unknown metric", 3, 3],
]

_STORED_NAMES = (
    *(
        "ZUMARVA",
        "KELVOTE",
        "Bravonel",
        "TWIN",
        "TWIN",
        "Twin",
        "TUV",
        "TAV",
        "",
        " ",
        "a",
    ),
    *(
        "CONEXÃO SUL",
        "conexao  sul ",
        "CONEXA\u0303O\u00a0SUL",
        "100% FIBRA",
        "A\\B",
        "İZ",
        "ΟΔΟΣ",
    ),
    *('say "hi"; ok', "two\nlines", "cr\r\nlf\r", "#😀 net ", "#😁 net ", "\uffee"),
    *("L" * 101, "L" * 103),
)
_NEW_NAMES = (
    *(
        "zumarva",
        "BRAVONEL",
        "Novo",
        "NOVO",
        "T_V",
        "%",
        "___",
        "N%",
        "ZU\\MARVA",
        "A\\B",
        "X\\Y",
    ),
    *(
        "x\\y",
        "XY",
        "end\\",
        "two_lines",
        "#_ net%",
        "100\\% FIBRA",
        "😀" * 100,
        "😀" * 101,
        None,
    ),
)
_CELLS = (
    *(
        "85",
        "85.0",
        "1e2",
        " 7 ",
        "+.5",
        "5.",
        "-0",
        "0",
        "72.125",
        "1.00005",
        "60",
        "91.5",
        "3",
    ),
    *(
        None,
        "-",
        "85,5",
        "1.234,5",
        "85 %",
        "1.234%",
        "1.234.567",
        "85%%",
        "12.34,5",
        "NaN",
        "1d",
    ),
    *("1e999", "5\n", "\t5", "٥", " ", "9" * 400, "remark " * 500),
)
_HEADERS = (
    *(
        "2019-01",
        "2019-1",
        "2019-02",
        "2019-03",
        "2019-04",
        "2019-05",
        "0001-01",
        "9999-12",
        None,
    ),
    *(
        "0000-01",
        "2019-13",
        "2019-0",
        "2019-01 ",
        "2019-01\n",
        "05/2019",
        "2019 Total",
        "Obs",
    ),
)
_STAGED_VALUES = (
    None,
    float("nan"),
    0.0,
    -0.0,
    2.5,
    -2.5,
    1.00005,
    50.0,
    81.25,
    100.0,
    1e-7,
)
_OVERSIZED = (
    float("inf"),
    -float("inf"),
    999999.99995,
    999999.99994,
    1e15,
    999999999999999.4,
)
_PERIODS = (
    *((2018 + n // 12, n % 12 + 1) for n in range(18) if n != 5),
    (1, 1),
    (9999, 12),
)


def awkward_tables(seed=7):
    """Generate all input tables, sampling from small value pools so that edge cases co-occur."""
    rng = random.Random(seed)
    sheets, sheet_rows = _generate_edge_case_sheets(rng)
    staged = (_generate_edge_case_staged_row(rng) for _ in range(900))
    return {
        "dim_month": month_rows(*rng.sample(_PERIODS, len(_PERIODS))),
        "dim_service": service_rows(
            "Celular (smp)", "%STFC%", "TV cabo", "TV satélite", "all"
        ),
        "dim_group": group_rows(*_STORED_NAMES, "UNUSED"),
        "fact_performance": fact_rows(
            *(_generate_edge_case_fact(rng) for _ in range(900))
        ),
        "staged_metrics": _add_duplicates(rng, staged_rows(*staged)),
        "sheets": sheets,
        "sheet_rows": _add_duplicates(rng, sheet_rows),
        "source_files": _generate_edge_case_files(rng),
        "staged_corrections": _generate_edge_case_corrections(rng),
    }


def _generate_edge_case_corrections(rng):
    return [
        {
            "correction_id": correction_id,
            "row_id": rng.randint(1, 920),
            "corrected_at": BASE_TIMESTAMP + timedelta(days=rng.randint(0, 2)),
            "metric": rng.choice([*METRIC_NAMES, None, "COMPLAINTS", " answered"]),
            "value": rng.choice(_OVERSIZED if rng.random() < 0.001 else _STAGED_VALUES),
        }
        for correction_id in range(15_000)
    ]


def _add_duplicates(rng, rows):
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_edge_case_fact(rng):
    rates = (
        None,
        0,
        0.0001,
        33.3333,
        33.3434,
        50,
        50.01,
        100,
        104,
        -1,
        rng.randint(1, 99),
    )
    counts = (None, 0, -3, 1, 2, 3, 3, 200, rng.randint(1, 10**6))
    return {
        "month_id": rng.choice([None, 99, *range(1, len(_PERIODS))]),
        "service_id": rng.choice([None, 99, 1, 1, 1, 2, 2, 5]),
        "group_id": rng.choice(
            [None, 999, *[1] * 12, *range(1, len(_STORED_NAMES) + 1)]
        ),
        "area_id": rng.choice([1, 1, -2]),
        **{
            metric.name: rng.choice(rates if metric.scale else counts)
            for metric in METRICS
        },
    }


def _generate_edge_case_staged_row(rng):
    new_or_invalid_periods = [(2018, 6), (2030, 1), (0, 1), (2019, 13), (None, 1)]
    year, month = rng.choice([*_PERIODS[-6:] * 3, *new_or_invalid_periods])
    services = (
        "SMP",
        "SMP",
        "smp",
        "stfc",
        "Srq",
        "SRQ",
        "%",
        "TV",
        "",
        None,
        "S" * 51,
    )
    metrics = dict.fromkeys(METRIC_NAMES, rng.choice(_STAGED_VALUES))
    metrics[rng.choice(METRIC_NAMES)] = rng.choice(
        _OVERSIZED if rng.random() < 0.03 else [50.0]
    )
    return {
        "batch_id": rng.randint(-2, 40),
        "service": rng.choice(services),
        "area_id": rng.choice([1, 1, -2]),
        "staged_at": BASE_TIMESTAMP
        + timedelta(days=rng.choice([0, 0, 27, 28, 29, 400])),
        "year": year,
        "month": month,
        "group_name": rng.choice([*_STORED_NAMES, *_NEW_NAMES, *["ZUMARVA"] * 20]),
        **metrics,
    }


def _generate_edge_case_lines(rng, max_cells, group_names):
    labels = (
        *LABELS.values(),
        *[INDEX, RATE] * 4,
        RATE.upper(),
        f" {INDEX}\u00a0",
        "Other",
        None,
    )
    return [
        (
            rng.choice(group_names),
            rng.choice(labels),
            rng.choices(_CELLS, k=rng.randint(0, max_cells)),
        )
        for _ in range(rng.choice([0, 5, 60, 60]))
    ]


def _generate_edge_case_sheets(rng):
    sheets, rows = [], []
    for sheet_id in range(24):
        headers = rng.choices(_HEADERS, k=rng.choice([0, 9, 9, 9]))
        sheet = {
            "sheet_id": sheet_id,
            "service": rng.choice(["SMP", "SMP", "smp"]) if sheet_id else "NO HEADERS",
            "area_id": rng.choice([1, 2]),
            "landed_at": BASE_TIMESTAMP + timedelta(days=rng.randint(0, 3)),
            "headers": headers if sheet_id else None,
        }
        sheets.append(sheet)
        lines = _generate_edge_case_lines(
            rng, 14, ("ZUMARVA", "Zumarva", "KELVOTE", "", None)
        )
        rows += [
            dict(
                sheet_id=sheet_id,
                source_row=n,
                group_name=name,
                label=label,
                cells=cells or None,
            )
            for n, (name, label, cells) in enumerate(lines, 1)
        ]
    return sheets[:-2], rows


def _generate_edge_case_files(rng):
    group_names = (
        "ZUMARVA",
        "Kelvote",
        "KELVOTE",
        'say "hi"; ok',
        "two\nlines",
        "L" * 101,
        " ",
        None,
    )
    header = [GROUP_HEADER, LABEL_HEADER, "2019-01"]
    files = [
        ("SCM", "first.csv", csv_file(SHEET)),
        ("SCM", "../again (revisão).CSV", csv_file(SHEET)),
        ("SMP", "same.ods", ods_file(SHEET)),
        ("SMP", "same.ods", ods_file(SHEET, preamble_rows=6)),
        (
            "SMP",
            "overflow.csv",
            csv_file([header, ["Only here", INDEX, 1], ["X", INDEX, 1e6]]),
        ),
        (
            "STFC",
            "after.csv",
            csv_file([header, ["ONLY HERE", INDEX, 2], ["L" * 101, INDEX, 1e6]]),
        ),
        ("STFC", "long.csv", csv_file([header, ["L" * 101, INDEX, 1]])),
        ("STFC", "no index.csv", csv_file([header, ["X", RATE, 1]])),
        (
            "STFC",
            "misspelled.csv",
            csv_file([["Grupo", LABEL_HEADER, "2019-01"], ["X", INDEX, 1]]),
        ),
        ("STFC", "header only.csv", csv_file([header])),
        ("SMP", "zero.csv", b""),
        ("SMP", "zero.ods", b""),
        ("SMP", "failed.csv", None),
        ("SMP", "failed.csv", None),
        ("SMP", "other.xlsx", csv_file(SHEET)),
        ("SMP", "cut.ods", ods_file(SHEET)[:200]),
        ("SMP", "latin.csv", csv_file(SHEET).decode().encode("latin-1")),
        ("SMP", "open.csv", csv_file(SHEET) + b'"never closed;1\n'),
        ("SMP", "wide.csv", csv_file(SHEET) + b";;;;;;;\n"),
        ("smp", "lower.csv", csv_file(SHEET)),
        (None, "none.csv", csv_file(SHEET)),
        (None, "none.csv", csv_file(SHEET)),
    ]
    for file_index in range(14):
        rows = [
            [LABEL_HEADER, GROUP_HEADER, *rng.choices([*_HEADERS, GROUP_HEADER], k=9)]
        ]
        rows += [
            [label, name, *cells]
            for name, label, cells in _generate_edge_case_lines(rng, 9, group_names)
        ]
        csv_entry = ("drawn.csv", b"\xef\xbb\xbf" + csv_file(rows, "\r\n"))
        ods_entry = ("drawn.ods", ods_file(rows))
        files.append(
            (rng.choice(SERVICE_CODES), *(csv_entry if file_index % 2 else ods_entry))
        )
    return file_rows(*files)
