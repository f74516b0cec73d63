"""Brute-force reference implementations of non-SQL jobs, sharing no logic with the library."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from statistics import mean
from xml.dom import minidom

from peermart.model import GROUP_HEADER, LABEL_HEADER, METRICS, PEERS, SERVICE_CODES
from tests.support import read_table_rows


def read_file(file):
    """Parse a source_files row into a header and equal-width data rows, or None if unreadable."""
    readers = {".csv": _csv_grid, ".ods": _ods_grid}
    reader = readers.get(file["path"][-4:].lower())
    try:
        grid = (
            reader(file["content"]) if reader and file["content"] is not None else None
        )
    except (UnicodeDecodeError, csv.Error, zipfile.BadZipFile):
        grid = None
    if grid is None:
        return None
    width = max(map(len, grid), default=0)
    padded = [
        [cell or None for cell in row] + [None] * (width - len(row)) for row in grid
    ]
    header, *rows = padded or [[]]
    return header, [row for row in rows if any(row)]


def _csv_grid(content):
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    grid = [row for row in csv.reader(text, delimiter=";", strict=True) if row]
    return None if any(len(row) > len(grid[0]) for row in grid) else grid


def _ods_grid(content):
    document = minidom.parseString(
        zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
    )
    grid = []
    first_sheet = document.getElementsByTagName("table:table")[0]
    for row in first_sheet.getElementsByTagName("table:table-row"):
        cells = []
        for cell in row.childNodes:
            column_repeats = int(
                cell.getAttribute("table:number-columns-repeated") or 1
            )
            cells += [_ods_cell(cell)] * column_repeats
        cells = "\0".join(cells).rstrip("\0").split("\0")
        row_repeats = int(row.getAttribute("table:number-rows-repeated") or 1)
        grid += [cells] * (row_repeats if any(cells) else min(row_repeats, 9))
    return grid[8:]


def _ods_cell(cell):
    def extract_text(node):
        if node.nodeName == "text:s":
            return " " * int(node.getAttribute("text:c") or 1)
        return node.nodeValue or "".join(map(extract_text, node.childNodes))

    if cell.nodeName == "table:covered-table-cell":
        return ""
    raw_value = (
        cell.getAttribute("office:value") or cell.getAttribute("office:date-value")[:7]
    )
    return raw_value or "\n".join(map(extract_text, cell.childNodes))


@cache
def read_files(data_dir):
    """Return each source_files row paired with its ``read_file`` result."""
    return [
        (file, read_file(file)) for file in read_table_rows(data_dir, "source_files")
    ]


def number(text):
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def period(header):
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", header or "")
    is_valid = match and int(match[1]) > 0 and 1 <= int(match[2]) <= 12
    return date(int(match[1]), int(match[2]), 1) if is_valid else None


def unpivot_month_cells(header, rows):
    """Yield (row, column, period, group, label, value) per month cell, in column-major order."""
    if GROUP_HEADER not in header or LABEL_HEADER not in header:
        return
    for column, month in enumerate(map(period, header)):
        for row_number, row in enumerate(rows, 1):
            group = row[header.index(GROUP_HEADER)]
            label = row[header.index(LABEL_HEADER)]
            if month and group and label:
                yield row_number, column + 1, month, group, label, number(row[column])


def build_tidy_rows(header, rows):
    """Pivot a file into (period, group, twelve metric values) rows, in load order."""
    values = defaultdict(dict)
    for _, _, month, group, label, value in unpivot_month_cells(header, rows):
        if value is not None:
            values[month, group].setdefault(label, value)
    pivoted = [
        (*key, [values[key].get(m.label) for m in METRICS]) for key in sorted(values)
    ]
    return [row for row in pivoted if row[2][0] is not None]


def to_mart_type(value, metric):
    """Cast a value to the metric's decimal type. Raise OverflowError if it does not fit."""
    if value is None or math.isnan(value):
        return None
    if math.isfinite(value):
        quantum = Decimal(1).scaleb(-metric.scale)
        rounded = Decimal(repr(value)).quantize(
            quantum, ROUND_HALF_UP, Context(prec=400)
        )
        if abs(rounded) < 10 ** (metric.precision - metric.scale):
            return rounded + 0
    raise OverflowError(metric.name)


@cache
def load_files(data_dir):
    """Simulate a sequential load into an empty mart and return the facts and per-file outcomes."""
    service_order = {code: index for index, code in enumerate(SERVICE_CODES)}
    files = sorted(read_files(data_dir), key=lambda entry: entry[0]["file_id"])
    files.sort(key=lambda entry: service_order.get(entry[0]["service"], 0))
    canonical, facts, outcomes = {}, [], []
    for file, sheet in files:
        status, n_read, rows, loaded = None, 0, [], []
        if file["service"] not in service_order:
            status = "unknown_service"
        elif sheet is None:
            status = "unreadable"
        elif not sheet[1]:
            status = "empty"
        else:
            n_read, rows = len(sheet[1]), build_tidy_rows(*sheet)
            status = (
                None
                if {GROUP_HEADER, LABEL_HEADER} <= set(sheet[0])
                else "missing_header"
            )
        valid = [
            (p, canonical.setdefault(g.lower(), g), v)
            for p, g, v in rows
            if len(g) <= 100
        ]
        try:
            service, area = file["service"], file["area_id"]
            loaded = [
                (month, service, group, area, *map(to_mart_type, values, METRICS))
                for month, group, values in valid
            ]
        except OverflowError:
            status = "overflow"
        status = status or ("loaded" if loaded else "nothing_to_load")
        counts = (n_read, len(rows), len(rows) - len(valid), len(loaded))
        outcomes.append((file["file_id"], file["service"], status, *counts))
        facts += loaded
    return facts, outcomes


def build_peer_report(facts):
    """Build the peer report rows from the facts returned by ``load_files``."""
    rates = defaultdict(list)
    for month, _, group, *_, rate, _ in facts:
        if rate is not None:
            rates[month, group].append(rate)
    previous = {}
    changes = {month: {} for month, _ in rates}
    for month, group in sorted(rates):
        current = mean(rates[month, group])
        if previous.get(group):
            changes[month][group] = float(
                100 * (current - previous[group]) / previous[group]
            )
        previous[group] = current
    report = []
    for month, change in sorted(changes.items()):
        market_mean = mean(change.values()) if change else None
        gaps = [
            market_mean - change[peer] if peer in change else None for peer in PEERS
        ]
        report.append((month, market_mean, *gaps))
    return report


def matches(pattern, name):
    """Return whether a SQL LIKE pattern matches the whole name, ignoring case."""
    name, ends = name.lower(), {0}
    for token in re.findall(r"\\.|.", pattern.lower(), re.DOTALL):
        if token == "\\" or not ends:
            return False
        if token == "%":
            ends = set(range(min(ends), len(name) + 1))
        else:
            ends = {
                end + 1
                for end in ends - {len(name)}
                if token == "_" or name[end] == token[-1]
            }
    return len(name) in ends


def resolve_members_by_pattern(names, existing_members, max_length=math.inf):
    """Look up or create a member for each name in order, returning (status, member_name) pairs."""
    members, results = list(existing_members), []
    cached_matches = cache(matches)
    for name in names:
        matched = [member for member in members if cached_matches(name, member)]
        if len(matched) > 1:
            results.append(("ambiguous", None))
        elif matched:
            results.append(("found", matched[0]))
        elif name in members or len(name) > max_length:
            results.append(("refused", None))
        else:
            members.append(name)
            results.append(("created", name))
    return results


def replay_load(rows, services, groups):
    """Load well-formed rows in order by pattern; return the facts, new services and new groups."""
    keys = list(dict.fromkeys((row["batch_id"], row["service"]) for row in rows))
    by_key = dict(
        zip(
            keys,
            resolve_members_by_pattern([f"%{code}%" for _, code in keys], services, 50),
        )
    )
    matched = [
        (row, name)
        for row in rows
        if (name := by_key[row["batch_id"], row["service"]][1])
    ]
    group_results = resolve_members_by_pattern(
        [row["group_name"] for row, _ in matched], groups
    )
    batches, failed = defaultdict(list), set()
    for (row, service), (_, group) in zip(matched, group_results):
        try:
            if group is not None:
                values = [to_mart_type(row[metric.name], metric) for metric in METRICS]
                fact = (row["period"], service, group, row["area_id"], *values)
                batches[row["batch_id"]].append(fact)
        except OverflowError:
            failed.add(row["batch_id"])
    facts = [fact for batch in batches.keys() - failed for fact in batches[batch]]
    lookups = (by_key.values(), group_results)
    return facts, *(
        [name for status, name in lookup if status == "created"] for lookup in lookups
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def find_similar_pairs(members, limit=2):
    """Return (id, id, name, name, distance) for (id, name) members within ``limit`` edits."""
    keyed = sorted((member_id, name, name.lower()) for member_id, name in members)
    return [
        (a[0], b[0], a[1], b[1], distance)
        for index, a in enumerate(keyed)
        for b in keyed[index + 1 :]
        if abs(len(a[2]) - len(b[2])) <= limit
        and (distance := edit_distance(a[2], b[2])) <= limit
    ]


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if roots[a] != roots[b]:
                roots[a] = roots[b] = min(roots[a], roots[b])
                changed = True
    return roots
