"""Incrementally update tables from a stream of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.model import RAW_METRICS_SCHEMA
from peermart.operators import staging
from peermart.operators.merging import RESTATEMENT_ORDER
from peermart.operators.ordering import latest
from peermart.operators.restatements import OBSERVATION_KEYS, prepare_observations
from peermart.scratch import discarding_intermediates, materialize
from peermart.session import run_concurrently
from peermart.sources.folders import NumberedOutputs
from peermart.sources.keyed_table import LARGE_BUCKET_COUNT, KeyedTable
from peermart.sources.tables import SCHEMAS
from peermart.streaming.base import StreamJob


class LatestMetricsUpsert(StreamJob):
    """Upserts each observation's latest version. Stateless, as the table compares versions."""

    _SCHEMA = (
        "service_key string, group_key string, area_id bigint, period date, row_id bigint,"
        f" staged_at timestamp_ntz, {RAW_METRICS_SCHEMA}"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        area_first_keys = list(dict.fromkeys(["area_id", *OBSERVATION_KEYS]))
        self._figures = KeyedTable(
            spark,
            f"{folder}/figures",
            self._SCHEMA,
            area_first_keys,
            RESTATEMENT_ORDER,
            LARGE_BUCKET_COUNT,
        )
        self._malformed = NumberedOutputs(spark, f"{folder}/malformed_rows")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest(
            prepare_observations(batch_df), OBSERVATION_KEYS, RESTATEMENT_ORDER
        )
        malformed_df = (
            staging.with_lookup_keys(batch_df)
            .filter(~staging.is_well_formed())
            .select(batch_df.columns)
        )
        run_concurrently(
            self.spark,
            lambda: self._figures.upsert(latest_df, batch_id),
            lambda: self._malformed.write(malformed_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self._figures.read()

    def malformed_rows(self) -> DataFrame:
        return self._malformed.read(SCHEMAS["staged_metrics"])


class DeliveryMonitor(StreamJob):
    """Counts received, distinct, malformed and late rows per day and service.

    Previously seen rows are tracked only in the state store. Each micro-batch adds its counts to
    the running totals of the affected days.
    """

    _KEYS = ["staged_day", "service_key"]
    _COUNTS = ["deliveries", "staged_rows", "malformed_rows", "late_rows"]

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 120):
        super().__init__(spark, folder)
        self._late_after_days = late_after_days
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"staged_day date, service_key string, {count_fields}"
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, self._KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        staged_day = F.col("staged_at").cast("date")
        is_late = F.datediff(staged_day, F.last_day("period")) > self._late_after_days
        flagged_df = staging.with_lookup_keys(stream_df).select(
            staged_day.alias("staged_day"),
            F.coalesce("service_key", F.lit("")).alias("service_key"),
            "row_id",
            (~staging.is_well_formed()).cast("int").alias("malformed_rows"),
            (staging.is_well_formed() & is_late).cast("int").alias("late_rows"),
        )
        # In a stream, current_timestamp() is the micro-batch timestamp, even on a retry. Unlike
        # dropDuplicates, an aggregation combines duplicates before the shuffle.
        grouped = flagged_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            *flagged_df.columns
        )
        deduplicated_df = grouped.agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )
        distinct_counts = deduplicated_df.withColumn("staged_rows", F.lit(1))
        delivery_counts = flagged_df.selectExpr(
            *self._KEYS, "1 AS deliveries", "true AS is_new"
        )
        return distinct_counts.unionByName(delivery_counts, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS]
        with discarding_intermediates(self.spark):
            batch_counts = materialize(
                batch_df.filter("is_new").groupBy(*self._KEYS).agg(*sum_exprs), "added"
            )
            previous_counts = self._counts.read(
                before=batch_id, like=batch_counts.select(self._KEYS)
            )
            self._counts.upsert(
                previous_counts.unionByName(batch_counts)
                .groupBy(*self._KEYS)
                .agg(*sum_exprs),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._counts.read()
