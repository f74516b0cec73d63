"""Data mart storage: four Parquet tables and a report view in the Spark catalog, plus job logs."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.functions.text import sql_name, sql_string_literal
from peermart.model import (
    FACTS,
    GRAIN_KEYS,
    GROUPS,
    MART_TABLES,
    METRICS,
    PEERS,
    REPORT_METRIC,
    REPORT_VIEW,
    StarSchema,
    Table,
)
from peermart.operators.joins import estimated_bytes
from peermart.operators.trends import peer_report_query
from peermart.scratch import output_folder
from peermart.session import is_local, require_settings, run_concurrently
from peermart.sources.folders import (
    NumberedOutputs,
    exists,
    make_folder,
    qualify_path,
    list_subfolders,
)

_COLUMN_COMMENTS = {m.name: f"COMMENT {sql_string_literal(m.comment)}" for m in METRICS}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Target size of an area bucket over a few years of data, giving one or two files per partition.
_BUCKET_BYTES = 8 * 1024**3
_MAX_AREA_BUCKETS = 1024
_CLUSTER_AREA_BUCKETS = 64


class Mart:
    """A data mart stored in a folder. Supports a single writer at a time.

    Facts are partitioned by month and area bucket. Data files are never modified or deleted:
    rewrites are copy-on-write, with the affected partitions written to a new folder and their
    catalog locations updated once the write completes.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        require_settings(location=location)
        self.spark = spark
        self.location = qualify_path(spark, location)
        if namespace is None:
            namespace = (
                f"mart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
            )
        require_settings(namespace=namespace)
        self.namespace = namespace

    @classmethod
    def copy_of(
        cls,
        star: StarSchema,
        location: str | None = None,
        area_buckets: int | None = None,
    ) -> Mart:
        """Copy a star schema unchanged into a new mart, in the scratch folder by default."""
        spark = star.facts.sparkSession
        # Spark returns a very large estimate when a table's size is unknown.
        size_bytes = estimated_bytes(star.facts)
        estimated_buckets = (
            min(math.ceil(size_bytes / _BUCKET_BYTES), _MAX_AREA_BUCKETS)
            if size_bytes < 2**56
            else None
        )
        mart = cls(spark, output_folder(spark, location, "mart"))
        mart.declare(area_buckets=area_buckets or estimated_buckets)
        run_concurrently(
            spark, *(partial(mart.append, t, star.rows(t)) for t in MART_TABLES)
        )
        return mart

    def declare(
        self,
        metric: str = REPORT_METRIC,
        peers: Sequence[str] = PEERS,
        area_buckets: int | None = None,
    ) -> Mart:
        """Create any missing catalog objects and replace the report view, preserving existing data.

        ``area_buckets`` is fixed at creation and defaults to 64 on a cluster or 1 in local mode.
        """
        if not exists(self.spark, self._folder(FACTS)):
            num_buckets = area_buckets or (
                1 if is_local(self.spark) else _CLUSTER_AREA_BUCKETS
            )
            make_folder(self.spark, f"{self.location}/area_buckets/{num_buckets:d}")
        self._register_tables()
        qualified_names = {
            table.name: self.name_of(table.name) for table in MART_TABLES
        }
        query = peer_report_query(qualified_names, metric, peers)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(REPORT_VIEW)} AS {query}")
        return self

    def open(self) -> Mart:
        """Register an existing mart's tables in the session catalog without modifying its view."""
        if not exists(self.spark, self._folder(FACTS)):
            raise FileNotFoundError(f"There is no mart at {self.location}")
        self._register_tables()
        return self

    @cached_property
    def area_buckets(self) -> int:
        """Number of partitions per month, as set when the mart was created."""
        return max(
            map(int, list_subfolders(self.spark, f"{self.location}/area_buckets")),
            default=1,
        )

    def name_of(self, table_or_view: str) -> str:
        return f"{sql_name(self.namespace)}.{table_or_view}"

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name_of(table.name)).selectExpr(*table.columns)

    def star(self) -> StarSchema:
        return StarSchema(*map(self.read, MART_TABLES))

    def report(self) -> DataFrame:
        return self.spark.table(self.name_of(REPORT_VIEW))

    def log(self, name: str) -> NumberedOutputs:
        """Return a job log stored alongside the tables, such as the log of skipped rows."""
        return NumberedOutputs(self.spark, f"{self.location}/logs/{name}")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows in a single write, ignoring columns that are not in the table schema."""
        table_name = self.name_of(table.name)
        df = self._partitioned(df) if table is FACTS else df
        df.selectExpr(*self.spark.table(table_name).columns).write.insertInto(
            table_name
        )

    def append_members(self, members: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.append, *entry) for entry in members.items())
        )

    def append_missing_facts(self, facts: DataFrame) -> None:
        """Idempotently append facts, skipping any already written by an interrupted attempt."""
        min_id, max_id = facts.agg(F.min("fact_id"), F.max("fact_id")).first()
        existing_facts = self.read(FACTS).filter(
            F.col("fact_id").between(min_id, max_id)
        )
        if not existing_facts.join(
            facts, ["fact_id", *GRAIN_KEYS], "left_anti"
        ).isEmpty():
            raise RuntimeError("Another job has used the fact ids of the stopped run.")
        self.append(FACTS, facts.join(existing_facts, "fact_id", "left_anti"))

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the fact partitions matching the month_id and area_id values in ``df``.

        The partition list is bounded by months times buckets, and all other partitions are pruned.
        """
        partition_key = f"concat_ws('/', {', '.join(self._partition_columns)})"
        affected_partitions = (
            self._with_bucket(df).selectExpr(partition_key).distinct().collect()
        )
        key_literals = ", ".join(
            ["NULL", *(sql_string_literal(row[0]) for row in affected_partitions)]
        )
        existing_facts = self.spark.table(self.name_of(FACTS.name))
        return existing_facts.filter(f"{partition_key} IN ({key_literals})").selectExpr(
            *FACTS.columns
        )

    def replace_partitions(self, facts: DataFrame) -> None:
        """Overwrite the partitions present in ``facts``, leaving all others unchanged."""
        rewrites = self._rewrites(FACTS)
        folder = rewrites.write(
            self._partitioned(facts), partition_by=self._partition_columns
        )
        self._follow_fact_rewrites([folder])

    def superseded_folders(self) -> list[str]:
        """List folders superseded by rewrites, safe to delete once no running job reads them."""
        current, superseded = {}, []
        for folder in [self._folder(FACTS), *self._rewrites(FACTS).folders()]:
            for partition in self._partitions_in(folder):
                superseded += [current[partition]] if partition in current else []
                current[partition] = f"{folder}/{partition}"
        return (
            superseded + [self._folder(GROUPS), *self._rewrites(GROUPS).folders()][:-1]
        )

    def replace_groups(self, groups: DataFrame) -> None:
        self._rewrites(GROUPS).write(groups.select(*GROUPS.columns))
        self._follow_group_rewrites()

    def _register_tables(self) -> None:
        """Register the tables. All state is in the folder, so an empty catalog can be rebuilt."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {sql_name(self.namespace)}"
            f" LOCATION {sql_string_literal(self.location)}"
        )
        namespace_location = unquote(
            self.spark.catalog.getDatabase(sql_name(self.namespace)).locationUri
        )
        if qualify_path(self.spark, namespace_location) != self.location:
            raise ValueError(
                f"Namespace {self.namespace} already belongs to {namespace_location}"
            )
        for table in MART_TABLES:
            self._create(table)
        if list_subfolders(self.spark, self._folder(FACTS)):
            self.spark.sql(f"ALTER TABLE {self.name_of(FACTS.name)} RECOVER PARTITIONS")
        self._follow_fact_rewrites(self._rewrites(FACTS).folders())
        self._follow_group_rewrites()

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _create(self, table: Table) -> None:
        column_defs = [
            f"{column} {sql_type} {_COLUMN_COMMENTS.get(column, '')}"
            for column, sql_type in table.types.items()
        ]
        partitioned_by = ""
        if table is FACTS:
            column_defs += [f"{column} int" for column in self._partition_columns[1:]]
            partitioned_by = f"PARTITIONED BY ({', '.join(self._partition_columns)})"
        make_folder(self.spark, self._folder(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table.name)} ({', '.join(column_defs)})"
            f" USING parquet {partitioned_by}"
            f" LOCATION {sql_string_literal(self._folder(table))} COMMENT {sql_string_literal(table.comment)}"
        )

    def _rewrites(self, table: Table) -> NumberedOutputs:
        return NumberedOutputs(self.spark, f"{self.location}/rewrites/{table.name}")

    @property
    def _partition_columns(self) -> list[str]:
        return ["month_id", "area_bucket"] if self.area_buckets > 1 else ["month_id"]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(
            F.hash(F.col("area_id").cast("bigint")), F.lit(self.area_buckets)
        )
        return df.withColumn("area_bucket", bucket) if self.area_buckets > 1 else df

    def _partitioned(self, facts: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files and split oversized partitions."""
        df = self._with_bucket(facts.selectExpr(*FACTS.columns))
        return df.hint("rebalance", *self._partition_columns)

    def _partitions_in(self, folder: str) -> list[str]:
        """List the partition paths in a fact folder, such as ``month_id=3/area_bucket=7``."""
        months = [
            name
            for name in list_subfolders(self.spark, folder)
            if name.startswith("month_id=")
        ]
        if self.area_buckets == 1:
            return months
        return [
            f"{m}/{name}"
            for m in months
            for name in list_subfolders(self.spark, f"{folder}/{m}")
        ]

    def _follow_fact_rewrites(self, folders: list[str]) -> None:
        """Set each partition's catalog location to the last folder that contains it."""
        table_name = self.name_of(FACTS.name)
        locations = {
            _partition_clause(partition): sql_string_literal(f"{folder}/{partition}")
            for folder in folders
            for partition in self._partitions_in(folder)
        }
        if locations:
            partition_clauses = " ".join(
                f"{spec} LOCATION {path}" for spec, path in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
            )
        for spec, path in locations.items():
            self.spark.sql(f"ALTER TABLE {table_name} {spec} SET LOCATION {path}")
        self.spark.catalog.refreshTable(table_name)

    def _follow_group_rewrites(self) -> None:
        _, folder = self._rewrites(GROUPS).last()
        if folder:
            table_name = self.name_of(GROUPS.name)
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {sql_string_literal(folder)}"
            )
            self.spark.catalog.refreshTable(table_name)


def _partition_clause(path: str) -> str:
    return f"PARTITION ({path.replace(_NULL_PARTITION, 'null').replace('/', ', ')})"
