"""Test that streaming jobs match batch results regardless of arrival order and after a crash."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from peermart.operators import files, reshape
from peermart.plans import reports_sql, streams_sql, transform_sql
from peermart.sources.folders import NumberedOutputs
from peermart.sources.keyed_table import KeyedTable
from peermart.sources.tables import read_sheets, read_star, read_table
from peermart.streaming.base import read_parquet_stream
from peermart.streaming.report import LivePeerReport
from peermart.streaming.sheets import FileIngest, SheetPivotJob
from peermart.streaming.staged import DeliveryMonitor, LatestMetricsUpsert
from tests import samples
from tests.support import assert_same_rows, query_duckdb, collect_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("tables"), **samples.awkward_tables(seed=8)
    )


def run_deliveries_with_crash(job, input_df, input_dir):
    """Stream the input through the job in three random deliveries and return its output.

    The job crashes after storing the second delivery, before committing its checkpoint, and is
    then restarted. File modification times are backdated by years for the last delivery.
    """

    def store_then_fail(batch_df, batch_id):
        type(job).store(job, batch_df, batch_id)
        raise InterruptedError

    assert job.read().isEmpty()
    for delivery_index, delivery_df in enumerate(
        input_df.randomSplit([1.0] * 3, seed=1)
    ):
        delivery_df.write.mode("append").parquet(str(input_dir))
        for file in input_dir.glob("*.parquet") if delivery_index == 2 else ():
            os.utime(file, (1e9, 1e9))
        stream_df = read_parquet_stream(job.spark, str(input_dir), input_df.schema)
        if delivery_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(job, "store", store_then_fail)
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        assert not job.read().isEmpty()
    return job.read()


def test_files_are_ingested_exactly_once(spark, tables, tmp_path):
    table_names = ("source_files", "service_catalog", "metric_labels")
    source_files_df, catalog_df, labels_df = (
        read_table(spark, tables, name) for name in table_names
    )
    job = FileIngest(spark, str(tmp_path / "job"), catalog_df, labels_df)
    decoded_df = files.decode_supported(source_files_df, catalog_df)
    expected_df = reshape.build_tidy_rows(
        reshape.file_wide_rows(decoded_df), labels_df, reshape.FILE_KEYS
    )
    assert_same_rows(
        run_deliveries_with_crash(job, source_files_df, tmp_path / "inbox"), expected_df
    )
    faults_by_file_id = dict(
        collect_rows(job.failed_files().select("file_id", "fault"))
    )
    assert len(faults_by_file_id) == job.failed_files().count()
    assert set(faults_by_file_id.values()) == {
        "unknown_service",
        "unreadable",
        "missing_header",
    }


def test_sheet_pivot_uses_row_position_not_arrival_order(
    spark, tables, tmp_path, as_if_large
):
    source = read_sheets(spark, tables)
    job = SheetPivotJob(spark, str(tmp_path / "job"), source.sheets, source.labels)
    expected = query_duckdb(tables, transform_sql.TIDY_SHEETS).fetchall()
    assert_same_rows(
        run_deliveries_with_crash(job, source.rows, tmp_path / "inbox"), expected
    )


def test_late_versions_do_not_replace_newer_ones(spark, tables, tmp_path):
    staged_df = read_table(spark, tables, "staged_metrics")
    job = LatestMetricsUpsert(spark, str(tmp_path / "job"))
    expected = query_duckdb(tables, streams_sql.LATEST_METRICS).fetchall()
    assert_same_rows(
        run_deliveries_with_crash(job, staged_df, tmp_path / "inbox"), expected
    )
    daily_counts = query_duckdb(tables, streams_sql.DELIVERY_COUNTS).fetchall()
    assert job.malformed_rows().select("row_id").distinct().count() == sum(
        row[4] for row in daily_counts
    )


def test_duplicates_across_batches_count_as_one_row(spark, tables, tmp_path):
    staged_df = read_table(spark, tables, "staged_metrics")
    job = DeliveryMonitor(spark, str(tmp_path / "job"))
    expected = query_duckdb(tables, streams_sql.DELIVERY_COUNTS).fetchall()
    assert_same_rows(
        run_deliveries_with_crash(job, staged_df, tmp_path / "inbox"), expected
    )


def test_late_arriving_facts_update_report(spark, tables, tmp_path):
    star = read_star(spark, tables)
    job = LivePeerReport(spark, str(tmp_path / "job"), star)
    expected = query_duckdb(tables, reports_sql.PEER_CHANGE_REPORT).fetchall()
    assert_same_rows(
        run_deliveries_with_crash(job, star.facts, tmp_path / "inbox"), expected, 1e-8
    )


def test_versioned_outputs_ignore_incomplete_and_duplicate_writes(spark, tmp_path):
    outputs = NumberedOutputs(spark, str(tmp_path))
    for version in (0, 1, 1):
        outputs.write(spark.range(version, version + 1), version)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(5).write.options(**no_marker_options).parquet(
        str(tmp_path / "0000000002-stopped")
    )
    assert_same_rows(outputs.read("id bigint"), [(0,), (1,)])
    assert outputs.next_number() == 2


def test_keyed_table_snapshots_limit_files_read(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch_id in range(6):
        table.upsert(
            spark.createDataFrame([(batch_id % 4, batch_id)], schema).coalesce(1)
        )
    assert_same_rows(table.read(), [(0, 4), (1, 5), (2, 2), (3, 3)])
    assert_same_rows(table.read(before=4), [(key, key) for key in range(4)])
    assert len(table.read().inputFiles()) <= 2


def test_versioned_outputs_use_latest_write_attempt(spark, tmp_path):
    outputs = NumberedOutputs(spark, str(tmp_path))
    for attempt in range(6):
        outputs.write(spark.range(attempt, attempt + 1), 0)
        assert_same_rows(outputs.read("id bigint"), [(attempt,)])
    for version in (0, 1):
        outputs.record(spark.range(0), has_rows=False, number=version)
    assert outputs.read("id bigint").isEmpty() and outputs.next_number() == 1


def test_keyed_table_prunes_buckets_on_compaction_and_read(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n int", ["id"], (), 8, snapshot_every=2
    )
    for batch_id, key_count in enumerate([100, 100, 1, 1]):
        table.upsert(spark.range(key_count).withColumn("n", F.lit(batch_id)))
    assert_same_rows(table.read(), [(0, 3), *((key, 1) for key in range(1, 100))])
    snapshots = sorted(tmp_path.glob("snapshots/*"))
    assert [len(list(snapshot.glob("bucket=*"))) for snapshot in snapshots] == [8, 1]
    assert len(table.read(like=spark.range(7, 8)).inputFiles()) == 1


def test_single_row_batch_rewrites_only_affected_group_or_day(spark, tables, tmp_path):
    star = read_star(spark, tables)
    staged_df = read_table(spark, tables, "staged_metrics")
    reportable_facts_df = star.facts.filter(
        "group_id = 1 AND month_id = 1 AND answered_5d_rate > 0"
    )
    for job, table_name, initial_df, late_df in [
        (
            LivePeerReport(spark, str(tmp_path / "report"), star),
            "series",
            star.facts,
            reportable_facts_df,
        ),
        (
            DeliveryMonitor(spark, str(tmp_path / "monitor")),
            "counts",
            staged_df,
            staged_df,
        ),
    ]:
        for delivery_df in (initial_df, late_df.limit(1)):
            delivery_df.write.mode("append").parquet(f"{job.folder}-inbox")
            stream_df = read_parquet_stream(
                spark, f"{job.folder}-inbox", initial_df.schema
            )
            job.start(stream_df, state_partitions=3).awaitTermination()
        changelog = NumberedOutputs(spark, f"{job.folder}/{table_name}/changes")
        assert changelog.read_last("_batch bigint").count() == 1
    assert len(list(tmp_path.glob("monitor/progress/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
