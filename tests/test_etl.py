"""Test the main ETL job and CLI on a source directory, including recovery from mid-load failures."""

import os

import pytest

from peermart import cli
from peermart.etl import FileLoader, load_folder
from peermart.model import FACTS, GROUP_HEADER, GROUPS, LABEL_HEADER
from peermart.plans import end_to_end
from peermart.sources.landing import Landing
from peermart.sources.mart import Mart
from peermart.sources.tables import SCHEMAS
from tests import samples
from tests.support import assert_same_rows, get_file_sizes, collect_rows


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "área 100% #1"
    (folder / "area_7").mkdir(parents=True)
    (folder / "area_7" / "SMP2019 (revisão).ods").write_bytes(
        samples.ods_file(samples.SHEET)
    )
    (folder / "SCM2019.csv").write_bytes(samples.csv_file(samples.SHEET))
    (folder / "STFC2019.ods").write_bytes(b"A made-up broken download")
    (folder / "notes.txt").write_bytes(b"Not a sheet")
    return folder


def collect_load_statuses(loader):
    return sorted(
        collect_rows(loader.outcomes().select("service", "status", "rows_loaded"))
    )


@pytest.mark.parametrize("locations", [("", "mart"), ("source", " "), (None, "mart")])
def test_rejects_empty_settings(spark, locations):
    with pytest.raises(ValueError, match="must not be empty"):
        load_folder(spark, *locations)


def test_missing_source_does_not_create_mart(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder(spark, str(tmp_path / "nowhere"), str(tmp_path / "mart"))
    assert not (tmp_path / "mart").exists()


def test_incremental_load_processes_only_new_files(spark, source, tmp_path):
    locations = (str(source), str(tmp_path / "my mart ç"))
    loader = load_folder(spark, *locations)
    initial_statuses = [
        ("SCM", "loaded", 3),
        ("SMP", "loaded", 3),
        ("STFC", "unreadable", 0),
    ]
    assert collect_load_statuses(loader) == [
        *initial_statuses,
        ("notes", "unknown_service", 0),
    ]
    assert {fact.area_id for fact in loader.mart.read(FACTS).collect()} == {0, 7}

    initial_file_sizes = get_file_sizes(locations[1])
    load_folder(spark, *locations)
    assert get_file_sizes(locations[1]) == initial_file_sizes

    (source / "STFC2019.ods").write_bytes(samples.ods_file(samples.SHEET))
    loader = load_folder(spark, *locations)
    assert ("STFC", "loaded", 3) in collect_load_statuses(loader)
    assert loader.mart.read(FACTS).select("fact_id").distinct().count() == 9


def test_records_status_for_empty_corrupt_and_late_arriving_files(spark, tmp_path):
    source = tmp_path / "source"
    sheet = samples.csv_file(samples.SHEET)
    landed_files = samples.file_rows(("SMP", "landed.csv", sheet))
    Landing(spark, str(source)).land(
        spark.createDataFrame(landed_files, SCHEMAS["source_files"])
    )
    (source / "files" / "_deep").mkdir(parents=True)
    (source / "files" / "_deep" / "SCM later.csv").write_bytes(sheet)
    (source / "SMP.ods").touch()
    (source / "SMP.csv").touch()
    # This synthetic workbook is only a few hundred bytes but declares 10**12 cells.
    oversized_workbook = samples.build_workbook(
        samples.row_xml(samples.cell_xml("x", 10**12))
    )
    (source / "STFC.ods").write_bytes(oversized_workbook)
    assert collect_load_statuses(
        load_folder(spark, str(source), str(tmp_path / "mart"))
    ) == [
        ("SCM", "loaded", 3),
        ("SMP", "empty", 0),
        ("SMP", "loaded", 3),
        ("SMP", "unreadable", 0),
        ("STFC", "unreadable", 0),
    ]


def test_changed_modification_times_do_not_trigger_reload(spark, source, tmp_path):
    locations = (str(source), str(tmp_path / "mart"))
    initial_statuses = collect_load_statuses(load_folder(spark, *locations))
    for path in source.rglob("*"):
        os.utime(path, (1e9, 1e9))
    loader = load_folder(spark, *locations)
    assert (
        collect_load_statuses(loader) == initial_statuses
        and loader.mart.read(FACTS).count() == 6
    )


def test_resumed_run_logs_match_uninterrupted_run(spark, tmp_path):
    rows = [["L" * 101, samples.INDEX, 1], ["Too big", samples.INDEX, 1e6]]
    sheet = samples.csv_file([[GROUP_HEADER, LABEL_HEADER, "2019-01"], *rows])
    files = samples.file_rows(
        *((code, "sheet.csv", sheet) for code in ("SMP", "STFC", "SCM"))
    )
    data_dir = samples.write_tables(tmp_path / "tables", source_files=files)
    loaders = []
    for job in (end_to_end.run_etl, end_to_end.resume_etl_after_stop):
        job(spark, data_dir, str(tmp_path / job.__name__))
        loaders.append(
            FileLoader(None, Mart(spark, str(tmp_path / job.__name__)), None, None)
        )
    assert (loaders[0].skipped_rows().count(), loaders[0].held_rows().count()) == (3, 6)
    assert_same_rows(loaders[1].skipped_rows(), loaders[0].skipped_rows())
    assert_same_rows(loaders[1].held_rows(), loaders[0].held_rows())


def run_interrupted_load(spark, locations, fact_filter):
    """Run the job and simulate a crash after writing only the facts that match `fact_filter`."""
    original_append = Mart.append

    def append_then_fail(mart, table, df):
        original_append(mart, table, df.filter(fact_filter) if table is FACTS else df)
        if table is FACTS:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Mart, "append", append_then_fail)
        load_folder(spark, *locations)


def test_resume_fails_on_missing_files_or_conflicting_ids(spark, source, tmp_path):
    locations = (str(source), str(tmp_path / "mart"))
    run_interrupted_load(spark, locations, "fact_id = 1")
    (tmp_path / "other").mkdir()
    with pytest.raises(RuntimeError, match="changed or gone"):
        load_folder(spark, str(tmp_path / "other"), locations[1])
    mart = Mart(spark, locations[1])
    mart.append(FACTS, mart.read(FACTS).replace(1, 2, "fact_id"))
    with pytest.raises(RuntimeError, match="Another job"):
        load_folder(spark, *locations)


@pytest.mark.parametrize("stored_facts", ["false", "fact_id % 2 = 0", "true"])
def test_interrupted_fact_write_resumes_without_loss_or_duplicates(
    spark, source, tmp_path, stored_facts
):
    locations = (str(source), str(tmp_path / "mart"))
    run_interrupted_load(spark, locations, stored_facts)
    before = [set(collect_rows(table)) for table in Mart(spark, locations[1]).star()]

    loader = load_folder(
        spark, *locations, namespace=f"restarted_{os.urandom(4).hex()}"
    )
    after = [collect_rows(table) for table in loader.mart.star()]
    assert [set(rows) for rows in after[:3]] == before[:3]
    assert before[3] <= set(after[3])
    assert sorted(fact[0] for fact in after[3]) == [1, 2, 3, 4, 5, 6]
    assert len(collect_load_statuses(loader)) == 4


def test_cli_end_to_end_from_files_to_published_sheets(spark, source, tmp_path, capsys):
    mart_args = ["--mart", str(tmp_path / "mart")]
    assert cli.main(["load-files", *mart_args, "--source", str(source)]) == 0
    assert "unreadable" in capsys.readouterr().out

    rows = samples.staged_rows(
        {"group_name": "Kelvote", "month": 3, "answered_5d_rate": 66.0}
    )
    staged_path = (
        samples.write_tables(tmp_path / "in", staged_metrics=rows)
        + "/staged_metrics.parquet"
    )
    assert (
        cli.main(
            ["load-staged", *mart_args, "--source", staged_path, "--mode", "upsert"]
        )
        == 0
    )
    assert cli.main(["report", *mart_args, "--peers", "KELVOTE"]) == 0
    assert "|2019-03-01|20.0|0.0|" in capsys.readouterr().out.replace(" ", "")

    assert (
        cli.main(["publish-sheets", *mart_args, "--target", str(tmp_path / "out")]) == 0
    )
    sheets = sorted((tmp_path / "out").glob("year=2019/service_id=*/*.csv"))
    months = [f"2019-{month:02d}" for month in range(1, 13)]
    header = ";".join(["area_id", "group_id", GROUP_HEADER, LABEL_HEADER, *months])
    assert [sheet.read_text("utf-8").splitlines()[0] for sheet in sheets] == [
        header
    ] * 2

    assert cli.main(["check", *mart_args]) == 0
    mart = Mart(spark, mart_args[1]).open()
    mart.append(GROUPS, spark.createDataFrame([(99, "KELVOTE")], GROUPS.schema))
    assert cli.main(["check", *mart_args]) == 1
    assert (
        "dim_group.group_name: 2 rows break the unique rule" in capsys.readouterr().out
    )


def test_cli_replays_load_and_retries_quarantined_batches(spark, tmp_path, capsys):
    correction = {
        "correction_id": 1,
        "row_id": 1,
        "corrected_at": samples.BASE_TIMESTAMP,
    }
    data_dir = samples.write_tables(
        tmp_path / "in",
        staged_metrics=samples.staged_rows(
            {"group_name": "Kelvote", "reopen_rate": 1e9}
        ),
        staged_corrections=[correction | {"metric": "reopen_rate", "value": 1.0}],
    )
    common_args = ["--mart", str(tmp_path / "mart"), "--source"]
    staged_args = [
        f"{data_dir}/staged_metrics.parquet",
        "--running-patterns",
        "--area-buckets",
        "4",
    ]
    assert cli.main(["load-staged", *common_args, *staged_args]) == 0
    assert (
        cli.main(["retry-held", *common_args, f"{data_dir}/staged_corrections.parquet"])
        == 0
    )
    assert "Batches still held: 0" in capsys.readouterr().out
    star = Mart(spark, common_args[1]).star()
    assert (star.services.first().service, star.facts.first().reopen_rate) == (
        "%SMP%",
        1,
    )


def test_cli_rejects_empty_settings():
    with pytest.raises(SystemExit):
        cli.main(["load-files", "--mart", "", "--source", "files"])
