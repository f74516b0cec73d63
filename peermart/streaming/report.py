"""Incrementally update the peer report from a stream of facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.model import PEERS, REPORT_METRIC, StarSchema
from peermart.operators import trends
from peermart.scratch import discarding_intermediates, materialize
from peermart.session import run_concurrently
from peermart.sources.keyed_table import LARGE_BUCKET_COUNT, KeyedTable
from peermart.streaming.base import StreamJob


class LivePeerReport(StreamJob):
    """Maintains exact monthly totals per group, and the sum and count of changes per month.

    A late fact affects both its own month and the group's next month. Each micro-batch therefore
    computes the previous and updated series of the affected groups and applies the delta to the
    monthly aggregates. Other groups and old facts are never re-read, and the query is stateless.
    """

    _SERIES_KEYS = ["group_name", "period"]
    _SERIES_SCHEMA = "period date, group_name string, facts bigint, total decimal(38,4)"
    # Each month has one row per peer, indexed from 1, plus index 0 for all other groups. Changes
    # are summed as decimals so they can be retracted without floating-point error.
    _MARKET_KEYS = ["period", "peer"]
    _MARKET_SCHEMA = "period date, peer bigint, changes bigint, total decimal(38,12)"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: StarSchema,
        metric: str = REPORT_METRIC,
        peers: Sequence[str] = PEERS,
    ):
        super().__init__(spark, folder)
        self._dimensions = dimensions
        self._metric = metric
        self._peers = list(peers)
        self._series = KeyedTable(
            spark,
            f"{folder}/series",
            self._SERIES_SCHEMA,
            self._SERIES_KEYS,
            buckets=LARGE_BUCKET_COUNT,
        )
        self._market = KeyedTable(
            spark, f"{folder}/market", self._MARKET_SCHEMA, self._MARKET_KEYS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(self.spark):
            batch_totals = trends.group_totals(
                self._dimensions._replace(facts=batch_df), self._metric
            )
            batch_totals = materialize(batch_totals, "added")
            old_series = self._series.read(
                before=batch_id, like=batch_totals.select("group_name")
            )
            new_series = materialize(
                _sum_by_keys(old_series.unionByName(batch_totals), self._SERIES_KEYS),
                "series",
            )
            market = self._market.read(before=batch_id)
            market = market.unionByName(self._shares(old_series, -1)).unionByName(
                self._shares(new_series, 1)
            )
            updated_rows = new_series.join(batch_totals, self._SERIES_KEYS, "left_semi")
            run_concurrently(
                self.spark,
                lambda: self._series.upsert(updated_rows, batch_id),
                lambda: self._market.upsert(
                    _sum_by_keys(market, self._MARKET_KEYS), batch_id
                ),
            )

    def read(self) -> DataFrame:
        total = F.col("total")
        mean_change = F.try_divide(F.sum(total).cast("double"), F.sum("changes"))
        peer_differences = [
            (
                mean_change
                - F.sum(F.when(F.expr(f"peer = {peer_index} AND changes > 0"), total))
            )
            .cast("double")
            .alias(peer.lower())
            for peer_index, peer in enumerate(self._peers, start=1)
        ]
        by_period = self._market.read().groupBy("period")
        return by_period.agg(
            mean_change.alias("mean_change"), *peer_differences
        ).orderBy("period")

    def _shares(self, totals: DataFrame, sign: int) -> DataFrame:
        """Return complete series' contributions to the market aggregates; sign -1 retracts them."""
        peers = F.lit(self._peers).cast("array<string>")
        return trends.with_changes(trends.with_mean(totals)).select(
            "period",
            F.array_position(peers, F.col("group_name")).alias("peer"),
            F.expr(f"if(change_pct IS NULL, 0, {sign}) AS changes"),
            F.expr(f"cast({sign} * change_pct AS decimal(38,12)) AS total"),
        )


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )
