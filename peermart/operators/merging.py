"""Strategies for merging a prepared load into a mart: append, append new grains, upsert, backfill.

Each writes new dimension members first to preserve referential integrity. Strategies that modify
stored facts read and rewrite only the partitions present in the load. A failed batch keeps failing
while its rows are unchanged, and an empty load writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.model import FACTS, GRAIN_KEYS, METRIC_NAMES, SLICE_KEYS, StarSchema
from peermart.operators.holding import QuarantinedBatches
from peermart.operators.joins import lookup_join
from peermart.operators.loading import Load, candidate_star
from peermart.operators.ordering import first_row_per_key, latest
from peermart.operators.star import latest_facts, filter_known_members, join_dimensions
from peermart.scratch import materialize
from peermart.session import run_concurrently
from peermart.sources.mart import Mart

# When a metric value is restated, the last record in this order is the current one.
RESTATEMENT_ORDER = ("staged_at", "row_id")


def _filter_to_months(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter facts to the months in ``rows``. Distinct months are few enough to collect."""
    month_ids = [row.month_id for row in rows.select("month_id").distinct().collect()]
    return facts.filter(F.col("month_id").isin(month_ids))


@contextmanager
def _merge_context(mart: Mart, load: Load) -> Iterator[Load]:
    """Log skipped and quarantined rows and store new members before the load's facts are written."""
    quarantine = QuarantinedBatches(mart)
    load, had_records = quarantine.keep_failing(load), quarantine.has_records()
    # Log failed batches first, since the new members could mask the cause of the failure.
    run_concurrently(
        mart.spark,
        lambda: mart.log("skipped_rows").record(
            load.skipped_rows, load.batches.skipped > 0
        ),
        lambda: quarantine.hold(load),
    )
    mart.append_members(load.members)
    yield load
    if had_records:
        quarantine.release_restaged(load)


def append(mart: Mart, load: Load) -> None:
    """Append every candidate fact, even if its grain already exists in the mart."""
    with _merge_context(mart, load) as load:
        if load.has_facts:
            mart.append(FACTS, load.facts)


def append_new_grains(mart: Mart, load: Load) -> None:
    """Append the first candidate fact for each grain not yet in the mart. Reruns are idempotent."""
    with _merge_context(mart, load) as load:
        if load.has_facts:
            stored_grains = (
                mart.partitions_of(load.facts).select(*GRAIN_KEYS).distinct()
            )
            deduplicated = first_row_per_key(
                load.facts.select(*FACTS.columns), GRAIN_KEYS, ["fact_id"]
            )
            mart.append(
                FACTS, deduplicated.join(stored_grains, list(GRAIN_KEYS), "left_anti")
            )


def upsert(mart: Mart, load: Load) -> DataFrame:
    """Upsert one fact per incoming grain, keeping its oldest fact_id and latest metric values.

    Returns the fact_id and action (``updated`` or ``inserted``) of every fact written.
    """
    with _merge_context(mart, load) as load:
        candidates = load.facts.select(*FACTS.columns, *RESTATEMENT_ORDER)
        stored = mart.partitions_of(candidates)
        oldest_ids = stored.groupBy(*GRAIN_KEYS).agg(
            F.min("fact_id").alias("stored_id")
        )
        merged = (
            latest(candidates, GRAIN_KEYS, RESTATEMENT_ORDER)
            .join(oldest_ids, list(GRAIN_KEYS), "left")
            .withColumn(
                "action", F.expr("if(stored_id IS NULL, 'inserted', 'updated')")
            )
            .withColumn("fact_id", F.coalesce("stored_id", "fact_id"))
        )
        merged = materialize(merged.select("action", *FACTS.columns), "merged")
        # Grain keys are nearly unique, so this join needs no skew detection.
        unchanged = stored.join(merged, list(GRAIN_KEYS), "left_anti")
        if load.has_facts:
            mart.replace_partitions(unchanged.unionByName(merged.drop("action")))
    return merged.select("fact_id", "action")


def replace_slices(mart: Mart, load: Load) -> DataFrame:
    """Overwrite each incoming (month, service, area) slice with the facts of its latest batch.

    Groups missing from that batch are dropped from the slice. Returns each slice's latest batch_id.
    """
    with _merge_context(mart, load) as load:
        latest_batch_id = F.max(F.struct("staged_at", "batch_id"))["batch_id"].alias(
            "batch_id"
        )
        latest_batches = materialize(
            load.facts.groupBy(*SLICE_KEYS).agg(latest_batch_id), "winning-batches"
        )
        if load.has_facts:
            incoming = lookup_join(
                load.facts, latest_batches, [*SLICE_KEYS, "batch_id"], "left_semi"
            )
            unchanged = lookup_join(
                mart.partitions_of(latest_batches),
                latest_batches,
                SLICE_KEYS,
                "left_anti",
            )
            mart.replace_partitions(
                unchanged.unionByName(incoming.select(*FACTS.columns))
            )
    return latest_batches


def reconcile(load: Load, stored: StarSchema) -> DataFrame:
    """Compare each grain's latest candidate and latest stored fact without modifying the mart.

    Only slices present on both sides are compared; elsewhere, a missing fact is not a discrepancy.
    """
    candidates = load.facts.select(
        *GRAIN_KEYS, *RESTATEMENT_ORDER, F.struct(*METRIC_NAMES).alias("new")
    )
    new = materialize(
        latest(candidates, GRAIN_KEYS, RESTATEMENT_ORDER), "latest-candidates"
    )
    facts = filter_known_members(_filter_to_months(stored.facts, new), stored)
    old = latest_facts(
        lookup_join(facts, new.select(*SLICE_KEYS).distinct(), SLICE_KEYS, "left_semi")
    )
    old = old.select(*GRAIN_KEYS, "fact_id", F.struct(*METRIC_NAMES).alias("old"))
    diff_count_sql = " + ".join(
        f"int(new.{name} IS DISTINCT FROM old.{name})" for name in METRIC_NAMES
    )
    compared = new.join(old, list(GRAIN_KEYS), "full").selectExpr(
        *GRAIN_KEYS,
        "row_id",
        "fact_id",
        f"if(row_id IS NULL OR fact_id IS NULL, NULL, {diff_count_sql}) AS metrics_differing",
    )
    compared = materialize(compared, "compared")
    stored_slices = (
        compared.filter("fact_id IS NOT NULL").select(*SLICE_KEYS).distinct()
    )
    compared = lookup_join(compared, stored_slices, SLICE_KEYS, "left_semi")
    status = (
        F.when(F.isnull("fact_id"), "only_staged")
        .when(F.isnull("row_id"), "only_stored")
        .when(F.col("metrics_differing") == 0, "same")
        .otherwise("differs")
    )
    return join_dimensions(compared, candidate_star(load, stored)).select(
        "period",
        "service",
        "group_name",
        "area_id",
        "row_id",
        "fact_id",
        status.alias("status"),
        "metrics_differing",
    )
