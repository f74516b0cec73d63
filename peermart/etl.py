"""Main ETL job: load landed files into the star schema and write an audit record for each.

A run loads the files not yet recorded in the mart's log, and writes in this order:

1. new dimension members, which later runs reuse, and any skipped or quarantined rows;
2. a checkpoint with the run's files and the last fact id assigned before the run;
3. the facts;
4. the outcome of each file, which marks it as processed.

If a run is interrupted after step 2, the next run replays it with the same files and ids and
appends only the missing facts. Each file is therefore loaded exactly once, wherever a run fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.model import FACTS, PEERS, RAW_METRICS_SCHEMA, STANDARD_LAYOUT, Layout
from peermart.operators import files, reshape, staging
from peermart.operators.loading import Load, prepare_load
from peermart.scratch import discarding_intermediates, materialize
from peermart.session import require_settings, run_concurrently
from peermart.sources.folders import NumberedOutputs, exists
from peermart.sources.landing import Landing
from peermart.sources.mart import Mart
from peermart.sources.tables import default_catalog, default_labels

OUTCOME_SCHEMA = (
    "file_id bigint, service string, status string, rows_read bigint, rows_tidy bigint,"
    " rows_skipped bigint, rows_loaded bigint, detail string"
)
_ROW_SCHEMA = (
    "file_id bigint, service string, area_id bigint, period date, group_name string,"
    f" {RAW_METRICS_SCHEMA}, reject_reason string, overflows boolean"
)
_STARTED_SCHEMA = "file_id bigint, rows_tidy bigint, last_fact_id bigint"


@dataclass(frozen=True)
class FileLoad:
    """The data for one run, prepared but not yet written to the mart."""

    number: int
    load: Load
    verdicts: DataFrame

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per-file audit records, materialized once for both the checkpoint and outcome logs."""
        return materialize(_build_file_outcomes(self.verdicts, self.load), "outcomes")


@dataclass(frozen=True)
class FileLoader:
    """Loads a landing folder into an existing mart, which also stores all load state.

    Files are loaded in the catalog's service order, then by the manifest columns in ``file_order``.
    If ``wildcards`` is set, group names are looked up as patterns.
    """

    landing: Landing
    mart: Mart
    catalog: DataFrame
    labels: DataFrame
    layout: Layout = STANDARD_LAYOUT
    file_order: Sequence[str] = ("file_id",)
    wildcards: bool = False

    def run(self, manifest: DataFrame | None = None) -> None:
        """Load the pending files in ``manifest``, which defaults to the whole landing folder."""
        with discarding_intermediates(self.mart.spark):
            self._finish_stopped_run()
            if file_load := self.prepare(
                self.manifest() if manifest is None else manifest
            ):
                self.store_members(file_load)
                self.store_facts(file_load)

    def manifest(self) -> DataFrame:
        """List the files in the landing folder with their file ids in this mart."""
        return self.landing.manifest(self.mart.log("seen_files"))

    def outcomes(self) -> DataFrame:
        """Return the audit table with the status and row counts of every processed file."""
        return self._finished.read(OUTCOME_SCHEMA)

    def skipped_rows(self) -> DataFrame:
        """Return the rejected tidy rows, each with its ``reject_reason``."""
        return self.mart.log("skipped_file_rows").read(_ROW_SCHEMA)

    def held_rows(self) -> DataFrame:
        """Return all tidy rows from files quarantined because a metric overflows its mart type."""
        return self.mart.log("held_file_rows").read(_ROW_SCHEMA)

    def prepare(self, manifest: DataFrame) -> FileLoad | None:
        """Decode and reshape the manifest's pending files. Return None if there are none."""
        pending = manifest.join(self.outcomes(), "file_id", "left_anti")
        if pending.isEmpty():
            return None
        return self._prepare(pending, self._finished.next_number())

    def store_members(self, file_load: FileLoad) -> None:
        load = file_load.load
        run_number = file_load.number
        log = self.mart.log
        has_skipped = load.batches.skipped > 0
        has_quarantined = load.batches.held > 0
        run_concurrently(
            self.mart.spark,
            lambda: self.mart.append_members(load.members),
            lambda: log("skipped_file_rows").record(
                load.skipped_rows, has_skipped, run_number
            ),
            lambda: log("held_file_rows").record(
                load.held_rows, has_quarantined, run_number
            ),
            lambda: file_load.outcomes,
        )

    def store_facts(self, file_load: FileLoad) -> None:
        last_fact_id = (
            F.lit(file_load.load.last_fact_id).cast("bigint").alias("last_fact_id")
        )
        checkpoint = file_load.outcomes.select("file_id", "rows_tidy", last_fact_id)
        self._started.write(checkpoint, file_load.number)
        self.mart.append(FACTS, file_load.load.facts)
        self._finished.write(file_load.outcomes, file_load.number)

    @property
    def _started(self) -> NumberedOutputs:
        return self.mart.log("started_files")

    @property
    def _finished(self) -> NumberedOutputs:
        return self.mart.log("file_outcomes")

    def _finish_stopped_run(self) -> None:
        run_number = self._finished.next_number()
        if self._started.next_number() <= run_number:
            return
        checkpoint = self._started.read_last(_STARTED_SCHEMA)
        last_fact_id = checkpoint.first().last_fact_id
        replay_manifest = self.manifest().join(checkpoint, "file_id", "left_semi")
        file_load = self._prepare(replay_manifest, run_number, last_fact_id)
        if not checkpoint.join(
            file_load.outcomes, ["file_id", "rows_tidy"], "left_anti"
        ).isEmpty():
            raise RuntimeError(
                "Files of the stopped run have changed or gone. Restore them first."
            )
        self.mart.append_missing_facts(file_load.load.facts)
        self._finished.write(file_load.outcomes, run_number)

    def _prepare(
        self, manifest: DataFrame, run_number: int, last_fact_id: int | None = None
    ) -> FileLoad:
        file_order = list(dict.fromkeys(["source_order", *self.file_order, "file_id"]))
        keys = [*file_order, "service", "area_id"]
        readable = files.mask_unsupported(manifest, self.catalog, "stored_as")
        decoded = materialize(
            self.landing.decode(readable, self.layout.preamble_rows), "decoded"
        )
        tidy = reshape.build_tidy_rows(
            reshape.file_wide_rows(decoded, self.layout), self.labels, keys
        )
        staged = reshape.with_year_and_month(tidy, keys).withColumn(
            "batch_id", F.col("file_id")
        )
        # Materialize so that sampling for ordering and skew does not recompute the pivot.
        staged = materialize(staged, "tidy")
        star = self.mart.star()
        skew = staging.group_skew(staged)
        sort_columns = [*file_order, "period", "group_name"]
        validated = staging.validate_rows(staged, star, self.wildcards, skew)
        load = prepare_load(validated, star, sort_columns, last_fact_id, skew)
        return FileLoad(run_number, load, files.validate_files(decoded, self.layout))


def _build_file_outcomes(validation_results: DataFrame, load: Load) -> DataFrame:
    batches = staging.batch_outcomes(load.rows).withColumnRenamed("batch_id", "file_id")
    load_status = (
        F.when(F.col("status") == "loaded", "loaded")
        .when(F.col("status") == "failed", "overflow")
        .otherwise("nothing_to_load")
    )
    return validation_results.join(batches, "file_id", "left").select(
        "file_id",
        "service",
        F.coalesce("fault", load_status).alias("status"),
        "rows_read",
        F.zeroifnull("rows_staged").alias("rows_tidy"),
        F.zeroifnull("rows_skipped").alias("rows_skipped"),
        F.zeroifnull("rows_loaded").alias("rows_loaded"),
        "detail",
    )


def load_folder(
    spark: SparkSession,
    source_location: str,
    mart_location: str,
    *,
    namespace: str | None = None,
    catalog: DataFrame | None = None,
    labels: DataFrame | None = None,
    peers: Sequence[str] = PEERS,
    area_buckets: int | None = None,
    **options: Any,
) -> FileLoader:
    """Create the mart if needed and load all source files that have not been processed yet.

    Failed files are logged and do not block the others. ``options`` are passed to ``FileLoader``.
    Return the loader, which exposes the results through ``mart`` and ``outcomes()``.
    """
    require_settings(source_location=source_location, mart_location=mart_location)
    if not exists(spark, source_location):
        raise FileNotFoundError(f"There is no source folder at {source_location}")
    loader = FileLoader(
        Landing(spark, source_location),
        Mart(spark, mart_location, namespace).declare(
            peers=peers, area_buckets=area_buckets
        ),
        default_catalog(spark) if catalog is None else catalog,
        default_labels(spark) if labels is None else labels,
        **options,
    )
    loader.run()
    return loader
