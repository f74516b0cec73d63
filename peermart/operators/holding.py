"""Quarantine the rows of failed batches in the mart's logs and load them once corrected.

Both logs are append-only. ``held_rows`` stores each row with the dimension members resolved by its
load, and ``released_rows`` tracks which of those records have since loaded, with their fact IDs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.numbers import any_metric_overflows
from peermart.model import FACTS, METRIC_NAMES
from peermart.operators.loading import Batches, Load
from peermart.operators.ordering import latest, with_global_row_number
from peermart.operators.staging import ARRIVAL_ORDER
from peermart.operators.star import max_id
from peermart.scratch import materialize_with_count
from peermart.sources.folders import NumberedOutputs
from peermart.sources.mart import Mart
from peermart.sources.tables import SCHEMAS

_QUARANTINE_SCHEMA = (
    f"{SCHEMAS['staged_metrics']}, month_id bigint, service_id bigint, group_id bigint,"
    " reject_reason string, overflows boolean, held_in bigint"
)
_RECORD_KEYS = ["row_id", "held_in"]
_RELEASED_SCHEMA = f"row_id bigint, held_in bigint, {FACTS.schema}"


def _staged_values() -> Column:
    """Return a row's staged values as a struct, which makes a null-safe join key."""
    keys = ("row_id", "batch_id", "service", "area_id", "year", "month", "group_name")
    return F.struct(*keys, *METRIC_NAMES).alias("_as_staged")


@dataclass(frozen=True)
class QuarantinedBatches:
    """Staged batches that failed to load into a mart and were quarantined."""

    mart: Mart

    def rows(self) -> DataFrame:
        """Return the latest version of each staged row that is still quarantined."""
        records = latest(self._records(), ["row_id"], ["held_in"])
        return records.join(
            self._released.read(_RELEASED_SCHEMA), _RECORD_KEYS, "left_anti"
        )

    def has_records(self) -> bool:
        """Return whether any row has ever been quarantined."""
        return self._held.next_number() > 0

    def keep_failing(self, load: Load) -> Load:
        """Flag unchanged rows that previously failed their batch, so that the batch fails again.

        Newer members may make such a row ambiguous, and skipping it would let the batch load.
        """
        if not self.has_records():
            return load
        skipped = load.skipped_rows.filter(any_metric_overflows()).select(
            "arrival", _staged_values()
        )
        prior_failures = self._records().filter("overflows").select(_staged_values())
        repeat_failures = skipped.join(
            prior_failures, "_as_staged", "left_semi"
        ).select("arrival")
        repeat_failures, count = materialize_with_count(
            repeat_failures, "failing-again"
        )
        if not count:
            return load
        flagged = load.rows.join(
            repeat_failures.withColumn("_again", F.lit(True)), "arrival", "left"
        )
        overflows = F.coalesce("_again", "overflows")
        return load.with_rows(flagged.withColumn("overflows", overflows).drop("_again"))

    def hold(self, load: Load) -> None:
        """Quarantine the rows of failed batches, except those already logged with the same values."""
        rows, count = load.held_rows, load.batches.held
        if count and self.has_records():
            existing = self._records().select(_staged_values())
            new_rows = rows.select("*", _staged_values()).join(
                existing, "_as_staged", "left_anti"
            )
            rows, count = materialize_with_count(
                new_rows.drop("_as_staged"), "newly-held"
            )
        log_version = F.lit(self._held.next_number()).cast("bigint")
        self._held.record(rows.withColumn("held_in", log_version), count > 0)

    def release_restaged(self, load: Load) -> None:
        """Release quarantined rows that were restaged and loaded, so a retry cannot reload them."""
        loaded = (
            self.rows().join(load.facts, "row_id", "left_semi").select(_RECORD_KEYS)
        )
        loaded, count = materialize_with_count(loaded, "restaged")
        self._released.record(loaded, count > 0)

    def retry(self, corrections: DataFrame) -> None:
        """Apply staged_corrections rows and load the quarantined batches that no longer overflow.

        The release is logged with its facts before they are appended. If the job stops in between,
        ``finish_release`` appends the missing facts, so each batch loads in full and exactly once.
        """
        self.finish_release()
        corrected = apply_corrections(self.rows(), corrections)
        overflows = F.isnull("reject_reason") & any_metric_overflows()
        rows = with_global_row_number(
            corrected.withColumn("overflows", overflows), ARRIVAL_ORDER, "arrival"
        )
        load = Load(
            rows, {}, Batches.of(rows), max_id(self.mart.read(FACTS), FACTS.id_column)
        )
        released_keys = rows.select(_RECORD_KEYS).join(
            load.held_rows, _RECORD_KEYS, "left_anti"
        )
        released = released_keys.join(load.facts, _RECORD_KEYS, "left").select(
            *_RECORD_KEYS, *FACTS.columns
        )
        released, count = materialize_with_count(released, "released")
        if count:
            self._released.write(released)
            self.finish_release()

    def finish_release(self) -> None:
        """Append the facts of the latest release, unless it is already marked as finished."""
        version = self._released.last()[0]
        finished_log = self.mart.log("finished_releases")
        if finished_log.last()[0] < version:
            facts = self._released.read_last(_RELEASED_SCHEMA).filter(
                "fact_id IS NOT NULL"
            )
            self.mart.append_missing_facts(facts)
            finished_log.write(facts.select(F.count("*").alias("facts")), version)

    def _records(self) -> DataFrame:
        return self._held.read(_QUARANTINE_SCHEMA)

    @property
    def _held(self) -> NumberedOutputs:
        return self.mart.log("held_rows")

    @property
    def _released(self) -> NumberedOutputs:
        return self.mart.log("released_rows")


def apply_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace each raw metric value with its latest correction, if any. Corrections may be null."""
    valid_corrections = corrections.filter(F.col("metric").isin(*METRIC_NAMES))
    latest_corrections = latest(
        valid_corrections, ["row_id", "metric"], ["corrected_at", "correction_id"]
    )
    metric_map = F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias(
        "_figures"
    )
    corrected_columns = {
        name: F.expr(
            f"if(map_contains_key(_figures, '{name}'), _figures['{name}'], {name})"
        )
        for name in METRIC_NAMES
    }
    joined = rows.join(
        latest_corrections.groupBy("row_id").agg(metric_map), "row_id", "left"
    )
    return joined.withColumns(corrected_columns).drop("_figures")
