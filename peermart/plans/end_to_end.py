"""End-to-end ETL jobs that load source files into a new mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.etl import FileLoader, load_folder
from peermart.operators.star import named_facts
from peermart.scratch import output_folder, scratch_folder
from peermart.sources.landing import Landing
from peermart.sources.mart import Mart
from peermart.sources.tables import read_table


def _land_source_files(spark: SparkSession, data_dir: str) -> Landing:
    landing = Landing(spark, scratch_folder(spark, "landing"))
    landing.land(read_table(spark, data_dir, "source_files"))
    return landing


def _read_reference_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "catalog": read_table(spark, data_dir, "service_catalog"),
        "labels": read_table(spark, data_dir, "metric_labels"),
    }


def _load_new_mart(
    spark: SparkSession, data_dir: str, output: str | None
) -> FileLoader:
    mart_dir = output_folder(spark, output, "mart")
    return load_folder(
        spark,
        _land_source_files(spark, data_dir).folder,
        mart_dir,
        **_read_reference_tables(spark, data_dir),
    )


def run_etl(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land all source files, load them into a new mart and return its facts."""
    return named_facts(_load_new_mart(spark, data_dir, output).mart.star())


def run_etl_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a new mart, and return each file's load status and row counts from its audit table."""
    return _load_new_mart(spark, data_dir, output).outcomes().drop("detail")


def files_to_peer_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a new mart, and read the peer report from its view."""
    return _load_new_mart(spark, data_dir, output).mart.report()


def resume_etl_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a load, restart it twice and aggregate the mart's facts.

    The load is interrupted after the first service is loaded, between writing the second service's
    dimension members and its facts.
    """
    reference_tables = _read_reference_tables(spark, data_dir)
    mart = Mart(spark, output_folder(spark, output, "mart"))
    landing = _land_source_files(spark, data_dir)
    _simulate_interrupted_load(FileLoader(landing, mart.declare(), **reference_tables))
    for _ in range(2):
        loader = load_folder(spark, landing.folder, mart.location, **reference_tables)
    return (
        named_facts(loader.mart.star())
        .groupBy("service", "period", "group_name")
        .agg(
            F.count("*").alias("facts"),
            F.sum("performance_index").cast("decimal(38,4)").alias("index_sum"),
            F.sum("complaints").cast("decimal(38,0)").alias("complaints"),
        )
    )


def _simulate_interrupted_load(loader: FileLoader) -> None:
    services = [row.service for row in loader.catalog.orderBy("source_order").take(2)]
    manifest = loader.manifest()
    loader.run(manifest.filter(F.col("service").isin(services[:1])))
    if prepared := loader.prepare(manifest.filter(F.col("service").isin(services[1:]))):
        loader.store_members(prepared)
