"""Test that jobs write intermediate tables to shared scratch space and results to the output path."""

from types import SimpleNamespace

import pytest

from peermart.plans import load, upkeep
from peermart.scratch import discarding_intermediates, materialize, scratch_folder
from peermart.session import run_concurrently
from peermart.sources.database import embedded_database
from peermart.sources.folders import exists
from peermart.sources.tables import read_table
from tests.support import assert_same_rows


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (scratch_folder(session, "rows") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/peermart-app-1/rows-")


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "rows")
    with pytest.raises(ValueError, match="embedded"), embedded_database(
        mock_cluster_session({})
    ):
        pass


def test_discards_only_intermediates_created_inside_context(spark):
    outer_df = materialize(spark.range(3), "kept")
    with discarding_intermediates(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "copy"))
        inner_files = inner_df.inputFiles()
    assert inner_files and not any(exists(spark, file) for file in inner_files)
    assert outer_df.count() == 3


def test_existing_output_folder_is_not_overwritten(spark, data_dir, tmp_path):
    with pytest.raises(FileExistsError):
        upkeep.create_mart(spark, data_dir, str(tmp_path))


def test_removed_duplicates_are_saved_with_deduplicated_facts(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "repaired")
    upkeep.deduplicate_facts(spark, data_dir, output_dir)
    facts_df = read_table(spark, data_dir, "fact_performance")
    assert_same_rows(
        spark.read.schema(facts_df.schema).parquet(output_dir).select(facts_df.columns),
        facts_df,
    )


def test_all_rows_of_failed_batches_are_quarantined_intact(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "held")
    failed_batches_df = load.isolate_failed_batches(spark, data_dir, output_dir).filter(
        "status = 'failed'"
    )
    staged_df = read_table(spark, data_dir, "staged_metrics")
    expected_df = (
        staged_df.join(failed_batches_df, "batch_id", "left_semi")
        .select(staged_df.columns)
        .distinct()
    )
    quarantined_df = spark.read.parquet(output_dir)
    assert (
        quarantined_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(quarantined_df).isEmpty()
    )
