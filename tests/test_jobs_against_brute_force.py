"""Compare jobs that cannot be expressed in SQL with row-by-row Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from peermart.model import GROUP_HEADER, LABEL_HEADER, METRICS, SERVICE_CODES
from peermart.plans import dimensions, end_to_end, extract, load, streams, transform
from peermart.plans.shared_sql import SHEET_CELLS_CTE, STAGED_ROWS_CTE
from peermart.sources.mart import Mart
from tests import brute_force
from tests.support import assert_same_rows, query_duckdb, collect_rows


def iter_readable_files(data_dir, services=None):
    for file, sheet in brute_force.read_files(data_dir):
        if sheet and (services is None or file["service"] in services):
            yield file, *sheet


def find_column_index(header, name):
    return header.index(name) if name in header else None


def test_extract_returns_nonempty_cells_or_one_error_per_file(spark, data_dir):
    expected = []
    for file, sheet in brute_force.read_files(data_dir):
        key = (file["file_id"], file["service"])
        if file["service"] not in SERVICE_CODES:
            expected.append((*key, 0, 0, None, None, "unknown_service"))
        elif sheet is None:
            expected.append((*key, 0, 0, None, None, "unreadable"))
        else:
            expected += [
                (*key, row_num, col_num, header, cell, None)
                for row_num, row in enumerate(sheet[1], 1)
                for col_num, (header, cell) in enumerate(zip(sheet[0], row), 1)
                if cell
            ]
    assert_same_rows(extract.extract_source_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "suffix"),
    [(extract.scan_ods_workbooks, ".ods"), (extract.scan_csv_sheets, ".csv")],
)
def test_scans_return_rows_with_source_file_headers(spark, data_dir, job, suffix):
    expected = []
    for file, header, rows in iter_readable_files(data_dir):
        id_indexes = [
            find_column_index(header, GROUP_HEADER),
            find_column_index(header, LABEL_HEADER),
        ]
        value_indexes = [
            i for i, name in enumerate(header) if name and i not in id_indexes
        ]
        for row_num, row in enumerate(
            rows if file["path"].lower().endswith(suffix) else [], 1
        ):
            keys = [None if i is None else row[i] for i in id_indexes]
            headers_and_cells = (
                [header[i] for i in value_indexes],
                [row[i] for i in value_indexes],
            )
            expected.append((file["file_id"], row_num, *keys, *headers_and_cells))
    assert_same_rows(job(spark, data_dir), expected)


def test_header_check_locates_identifier_columns(spark, data_dir):
    expected = []
    for file, header, rows in iter_readable_files(data_dir):
        group_index, label_index = find_column_index(
            header, GROUP_HEADER
        ), find_column_index(header, LABEL_HEADER)
        aliases = {group_index: "group_name", label_index: "label"}
        columns = [
            aliases.get(i, name.lower()) for i, name in enumerate(header) if name
        ]
        positions = [None if i is None else i + 1 for i in (group_index, label_index)]
        month_count = sum(brute_force.period(name) is not None for name in header)
        if rows:
            expected.append(
                (
                    file["file_id"],
                    *positions,
                    None not in positions,
                    month_count,
                    columns,
                )
            )
    assert_same_rows(extract.check_required_headers(spark, data_dir), expected)


def test_long_observations_unions_sheets_and_files(spark, data_dir):
    sheets_sql = f"""
        WITH {SHEET_CELLS_CTE}
        SELECT 'sheet', sheet_id, source_row, source_col, service, area_id, period, group_name,
            label, metric, value
        FROM sheet_cells LEFT JOIN metric_labels USING (label)
        WHERE period IS NOT NULL AND group_name IS NOT NULL AND label IS NOT NULL
    """
    expected = query_duckdb(data_dir, sheets_sql).fetchall()
    metric_by_label = {metric.label: metric.name for metric in METRICS}
    for file, header, rows in iter_readable_files(data_dir, SERVICE_CODES):
        for (
            row_num,
            col_num,
            period,
            group,
            label,
            value,
        ) in brute_force.unpivot_month_cells(header, rows):
            source = (
                "file",
                file["file_id"],
                row_num,
                col_num,
                file["service"],
                file["area_id"],
            )
            expected.append(
                (*source, period, group, label, metric_by_label.get(label), value)
            )
    assert_same_rows(transform.long_observations(spark, data_dir), expected)


def test_stream_ingest_emits_tidy_rows_exactly_once(spark, data_dir):
    expected = [
        (file["file_id"], file["service"], file["area_id"], period, group, *values)
        for file, header, rows in iter_readable_files(data_dir, SERVICE_CODES)
        for period, group, values in brute_force.build_tidy_rows(header, rows)
    ]
    assert_same_rows(streams.stream_ingest_files(spark, data_dir), expected)


def test_etl_facts_match_sequential_load(spark, data_dir):
    assert_same_rows(
        end_to_end.run_etl(spark, data_dir), brute_force.load_files(data_dir)[0]
    )


def test_etl_reports_status_for_every_file(spark, data_dir):
    expected = brute_force.load_files(data_dir)[1]
    assert_same_rows(end_to_end.run_etl_status(spark, data_dir), expected)


def test_peer_report_from_files_is_complete_and_sorted(spark, data_dir):
    report = collect_rows(end_to_end.files_to_peer_report(spark, data_dir))
    expected = brute_force.build_peer_report(brute_force.load_files(data_dir)[0])
    assert_same_rows(report, expected)
    assert [row[0] for row in report] == [row[0] for row in expected]


def test_resumed_etl_matches_uninterrupted_run(spark, data_dir):
    metrics_by_key = defaultdict(list)
    for period, service, group, _, *metrics in brute_force.load_files(data_dir)[0]:
        metrics_by_key[service, period, group].append(metrics)
    expected = []
    for key, rows in metrics_by_key.items():
        complaints = [row[4] for row in rows if row[4] is not None]
        totals = (sum(row[0] for row in rows), sum(complaints) if complaints else None)
        expected.append((*key, len(rows), *totals))
    assert_same_rows(end_to_end.resume_etl_after_stop(spark, data_dir), expected)


def test_group_load_by_pattern_matches_sequential_load(spark, data_dir):
    ordered_sql = f"WITH {STAGED_ROWS_CTE} SELECT row_id, group_name FROM well_formed ORDER BY arrival"
    staged_names = dict(query_duckdb(data_dir, ordered_sql).fetchall())
    existing_names = dict(query_duckdb(data_dir, "FROM dim_group").fetchall())
    results = brute_force.resolve_members_by_pattern(
        staged_names.values(), existing_names.values()
    )
    expected = [(row_id, *result) for row_id, result in zip(staged_names, results)]
    assert_same_rows(
        dimensions.load_groups_by_running_pattern(spark, data_dir), expected
    )


def test_replayed_load_matches_sequential_load(spark, data_dir, tmp_path):
    staged = query_duckdb(
        data_dir, f"WITH {STAGED_ROWS_CTE} FROM well_formed ORDER BY arrival"
    )
    rows = [dict(zip(staged.columns, row)) for row in staged.fetchall()]
    existing_names = [
        [name for _, name in query_duckdb(data_dir, f"FROM {table}").fetchall()]
        for table in ("dim_service", "dim_group")
    ]
    expected_facts, *created_names = brute_force.replay_load(rows, *existing_names)
    assert_same_rows(
        load.replay_original_load(spark, data_dir, str(tmp_path / "mart")),
        expected_facts,
    )
    star = Mart(spark, str(tmp_path / "mart")).star()
    for dim_df, existing, created in zip(
        (star.services, star.groups), existing_names, created_names
    ):
        assert sorted(name for _, name in dim_df.collect()) == sorted(
            existing + created
        )
    assert star.facts.count() == star.facts.select("fact_id").distinct().count()


def test_similar_names_match_all_pairs_comparison(spark, data_dir):
    expected = brute_force.find_similar_pairs(
        query_duckdb(data_dir, "FROM dim_group").fetchall()
    )
    assert_same_rows(dimensions.similar_group_names(spark, data_dir), expected)


def test_clusters_link_similar_names_transitively(spark, data_dir):
    names = dict(query_duckdb(data_dir, "FROM dim_group").fetchall())
    edges = [pair[:2] for pair in brute_force.find_similar_pairs(names.items())]
    roots = brute_force.find_component_roots(names, edges)
    cluster_sizes = Counter(roots.values())
    fact_group_ids = query_duckdb(
        data_dir, "SELECT group_id FROM fact_performance"
    ).fetchall()
    fact_counts = Counter(roots.get(group_id) for (group_id,) in fact_group_ids)
    expected = [
        (group_id, root, names[root], cluster_sizes[root], fact_counts[root])
        for group_id, root in roots.items()
    ]
    assert_same_rows(dimensions.cluster_group_spellings(spark, data_dir), expected)
