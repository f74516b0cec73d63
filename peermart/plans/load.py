"""Jobs that validate staged rows and load them into a copy of the mart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.functions.numbers import cast_metrics, overflowing_metrics
from peermart.model import METRIC_NAMES, SLICE_KEYS, StarSchema
from peermart.operators import merging, restatements, staging
from peermart.operators.holding import QuarantinedBatches
from peermart.operators.joins import lookup_join
from peermart.operators.loading import Load, candidate_star, prepare_staged_load
from peermart.operators.ordering import with_global_row_number
from peermart.operators.replay import prepare_replayed_load
from peermart.operators.star import (
    NAMED_FACT_COLUMNS,
    max_id,
    named_facts,
    join_dimensions,
    with_month,
    with_service,
)
from peermart.operators.summaries import MonthlyMeans
from peermart.scratch import materialize, output_folder
from peermart.session import run_concurrently
from peermart.sources.folders import write_table
from peermart.sources.mart import Mart
from peermart.sources.tables import read_star, read_table


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_metrics")


def _validate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.validate_rows(
        _read_staged(spark, data_dir), read_star(spark, data_dir)
    )


def _copy_and_prepare(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    prepare: Callable[[DataFrame, StarSchema], Load] = prepare_staged_load,
) -> tuple[Mart, Load]:
    star = read_star(spark, data_dir)
    mart, load = run_concurrently(
        spark,
        lambda: Mart.copy_of(star, output),
        lambda: prepare(_read_staged(spark, data_dir), star),
    )
    return mart, load


def cast_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged row's metrics to the mart's decimal types and list any that overflow."""
    deduplicated = staging.deduplicate_rows(
        _read_staged(spark, data_dir).select("row_id", *METRIC_NAMES)
    )
    return deduplicated.select(
        "row_id", *cast_metrics(), overflowing_metrics().alias("overflowed")
    )


def assign_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to well-formed staged rows, after the highest fact_id."""
    staged = staging.well_formed_rows(_read_staged(spark, data_dir)).select(
        *staging.ARRIVAL_ORDER
    )
    numbered = with_global_row_number(
        staged.distinct(), staging.ARRIVAL_ORDER, "arrival"
    )
    fact_id = F.col("arrival") + max_id(
        read_table(spark, data_dir, "fact_performance"), "fact_id"
    )
    return numbered.select("row_id", "batch_id", fact_id.alias("fact_id"))


def quarantine_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write staged rows partitioned by ``accepted`` and return each row's validation result."""
    validated = _validate_staged(spark, data_dir).select(
        *_read_staged(spark, data_dir).columns, "reject_reason"
    )
    flagged = staging.deduplicate_rows(validated).withColumn(
        "accepted", F.isnull("reject_reason")
    )
    written = write_table(
        flagged, output_folder(spark, output, "quarantine"), ["accepted"]
    )
    return written.select("row_id", "batch_id", "accepted", "reject_reason")


def isolate_failed_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each staged batch's status and quarantine all rows of failed batches for a retry."""
    validated = _validate_staged(spark, data_dir).select(
        "row_id", "batch_id", "reject_reason", "overflows"
    )
    outcomes = materialize(
        staging.batch_outcomes(staging.deduplicate_rows(validated)), "batch-outcomes"
    )
    failed_batches = outcomes.filter("status = 'failed'").select("batch_id")
    staged = _read_staged(spark, data_dir)
    quarantined = lookup_join(staged, failed_batches, ["batch_id"], "left_semi").select(
        staged.columns
    )
    staging.deduplicate_rows(quarantined).write.parquet(
        output_folder(spark, output, "held-rows")
    )
    return outcomes


def load_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged rows as dimension members and typed facts, and return the appended facts."""
    mart, load = _copy_and_prepare(spark, data_dir, output)
    merging.append(mart, load)
    return named_facts(mart.star(), load.last_fact_id)


def replay_original_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emulate a row-by-row wildcard loader so that a migrated mart matches the legacy one.

    Returns the appended facts.
    """
    mart, load = _copy_and_prepare(spark, data_dir, output, prepare_replayed_load)
    merging.append(mart, load)
    return named_facts(mart.star(), load.last_fact_id)


def reload_corrected_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged rows, then retry the failed batches twice with corrections applied.

    Returns the appended facts, with ``attempt`` 1 for the initial load and 2 for the retries.
    """
    mart, load = _copy_and_prepare(spark, data_dir, output)
    merging.append(mart, load)
    max_id_before_retry = max_id(mart.star().facts, "fact_id")
    for _ in range(2):
        QuarantinedBatches(mart).retry(
            read_table(spark, data_dir, "staged_corrections")
        )
    star = mart.star()
    appended = join_dimensions(
        star.facts.filter(F.col("fact_id") > load.last_fact_id), star
    )
    attempt = (
        F.when(F.col("fact_id") > max_id_before_retry, 2).otherwise(1).alias("attempt")
    )
    return appended.select(attempt, *NAMED_FACT_COLUMNS)


def append_new_grains_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only facts with new grain keys, then rerun the load to show that it is idempotent.

    Returns the facts appended across both runs.
    """
    mart, load = _copy_and_prepare(spark, data_dir, output)
    merging.append_new_grains(mart, load)
    merging.append_new_grains(
        mart, prepare_staged_load(_read_staged(spark, data_dir), mart.star())
    )
    return named_facts(mart.star(), load.last_fact_id)


def upsert_restated_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert restated and new facts, and return every fact with its merge action."""
    mart, load = _copy_and_prepare(spark, data_dir, output)
    actions = merging.upsert(mart, load)
    star = mart.star()
    return (
        join_dimensions(star.facts, star, "left")
        .join(actions, "fact_id", "left")
        .select(
            F.coalesce("action", F.lit("kept")).alias("action"),
            F.expr("if(action = 'inserted', NULL, fact_id) AS stored_fact_id"),
            *NAMED_FACT_COLUMNS,
        )
    )


def replace_redelivered_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill redelivered slices, and return every slice's fact counts before and after."""
    mart, load = _copy_and_prepare(spark, data_dir, output)
    applied_batches = merging.replace_slices(mart, load)
    star = mart.star()
    counts_before = read_star(spark, data_dir).facts.groupBy(*SLICE_KEYS).count()
    totals_after = star.facts.groupBy(*SLICE_KEYS).agg(
        F.count("*").alias("facts_after"),
        F.sum("complaints").cast("decimal(38,0)").alias("complaints_after"),
    )
    slices = totals_after.join(counts_before, list(SLICE_KEYS), "left").join(
        applied_batches, list(SLICE_KEYS), "left"
    )
    return with_service(with_month(slices, star.months), star.services).select(
        "period",
        "service",
        "area_id",
        "batch_id",
        F.zeroifnull("count").alias("facts_before"),
        "facts_after",
        "complaints_after",
    )


def reconcile_staged_with_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify redelivered values as equal, changed, new or withdrawn before a reload."""
    star = read_star(spark, data_dir)
    load = prepare_staged_load(_read_staged(spark, data_dir), star, last_fact_id=0)
    return merging.reconcile(load, star)


def refresh_monthly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the mart's monthly group means, then refresh them incrementally from staged facts."""
    star = read_star(spark, data_dir)
    summary = MonthlyMeans(spark, output_folder(spark, output, "monthly-means"))
    load, _ = run_concurrently(
        spark,
        lambda: prepare_staged_load(
            _read_staged(spark, data_dir), star, last_fact_id=0
        ),
        lambda: summary.build(star),
    )
    summary.refresh(candidate_star(load, star), number=1)
    return summary.read()


def restatement_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every published version of each value, with its validity interval."""
    history = restatements.version_history(_read_staged(spark, data_dir))
    return write_table(history, output_folder(spark, output, "history"))
