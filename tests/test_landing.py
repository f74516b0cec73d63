"""Test file landing and decoding, including split reads of large files. Corrupt files are synthetic."""

import pytest
from pyspark.sql import functions as F

from peermart.operators import reshape
from peermart.plans import end_to_end
from peermart.sources import landing as landing_module
from peermart.sources.decoding import decode_files
from peermart.sources.landing import Landing
from peermart.sources.tables import SCHEMAS
from tests import brute_force, samples
from tests.support import assert_same_rows, get_file_sizes, collect_rows


def create_source_files_df(spark, *files):
    rows = samples.file_rows(*(("SMP", *file) for file in files))
    return spark.createDataFrame(rows, SCHEMAS["source_files"])


def test_landing_is_idempotent_and_prevents_path_traversal(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "deep" / "landing"))
    for _ in range(2):
        landing.land(
            create_source_files_df(
                spark, ("../../out.csv", b"a\n1"), ("gone.csv", None)
            )
        )
    decoded_df = landing.decode(landing.manifest()).select("file_id", "rows", "problem")
    assert sorted(collect_rows(decoded_df)) == [
        (1, [["1"]], None),
        (2, [], "there is no content"),
    ]
    assert get_file_sizes(tmp_path) == get_file_sizes(landing.folder)


@pytest.mark.parametrize("part_bytes", [1, 7, 100])
def test_split_csv_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, part_bytes
):
    base_csv = samples.csv_file(
        [["n", "ç"], *([i, 'a;"b"'] for i in range(60))], "\r\n"
    )
    contents = [
        b"\xef\xbb\xbf" + base_csv + b"\n;\nlast",
        base_csv + b'"two\nlines;x\n";y\n' * 30,
        b'"a\nb";c\n' + b'x";y\n' * 40,
        b"\n" + b"same\n" * 60,
        base_csv + b"1;2;3\n" + base_csv,
        base_csv + b'"never closed\n',
        b"only;header" + b"\n;" * 100,
    ]
    files_df = create_source_files_df(
        spark, *(("large.csv", content) for content in contents)
    )
    landing = Landing(spark, str(tmp_path))
    landing.land(files_df)
    monkeypatch.setattr(landing_module, "PART_BYTES", part_bytes)
    split_df = landing.decode(landing.manifest())
    whole_df = decode_files(files_df)
    assert split_df.filter("file_id = 1").count() > 5
    status_cols = ("file_id", "problem")
    assert_same_rows(
        split_df.select(*status_cols).distinct(),
        whole_df.select(*status_cols).distinct(),
    )
    data_cols = ("file_id", "source_row", "headers", "cells")
    assert_same_rows(
        *(reshape.data_rows(df).select(*data_cols) for df in (split_df, whole_df))
    )


def test_etl_loads_same_facts_from_split_files(spark, tmp_path, monkeypatch):
    data_dir = samples.write_tables(tmp_path, **samples.awkward_tables())
    monkeypatch.setattr(landing_module, "PART_BYTES", 200)
    assert_same_rows(
        end_to_end.run_etl(spark, data_dir), brute_force.load_files(data_dir)[0]
    )


def test_repartition_by_size_balances_bytes_per_partition(spark):
    target_bytes = landing_module.BYTES_PER_TASK
    files_df = spark.range(6000).withColumn(
        "size", F.expr(f"if(id % 10 = 0, {target_bytes // 2}, 1000)")
    )
    repartitioned_df = landing_module._repartition_by_size(
        files_df, F.col("size"), files_df.agg(F.sum("size")).first()[0]
    )
    sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .sum("size")
        .collect()
    ]
    assert (
        len(sizes) > 280
        and sorted(sizes)[-20] <= 1.5 * target_bytes
        and max(sizes) <= 3 * target_bytes
    )
