"""Deduplicate, rank and number rows without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peermart.functions.text import sql_name
from peermart.operators.joins import lookup_join
from peermart.scratch import materialize
from peermart.session import shuffle_partitions

# Groups up to this size can be sorted in one task, however small the rest of the input is.
SMALL_GROUP_ROWS = 100_000

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, "max_by")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, "min_by")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    values_sql = ", ".join(
        sql_name(column) for column in rows.columns if column not in keys
    )
    order_sql = ", ".join(map(sql_name, order))
    selected_row = F.expr(
        f"{agg_function}(struct({values_sql}), struct({order_sql})) AS _picked"
    )
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def top_rows_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their rank in ``output_column``.

    Spark also applies the rank filter before the shuffle, so a task sends ``limit`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_column, rank).filter(F.col(output_column) <= limit)


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based row number by ``order``, which must not have ties.

    Each task numbers one range partition, offset by the sizes of the preceding ones. The partitions
    are materialized first because Spark would choose different bounds on every evaluation.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumn("_slot", F.monotonically_increasing_id()), "ordered"
    )
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    local_index = F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return indexed.withColumn(output_column, partition_offset + local_index).drop(
        "_slot"
    )


@dataclass(frozen=True)
class GroupOrder:
    """Row ordering within groups of unbounded size.

    Uses window functions when every group fits in one task. Otherwise, rows are numbered globally
    and neighbours are found with a self-join on the row number. Keys must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split_groups: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> GroupOrder:
        """Choose the strategy based on the size of the largest group in ``rows``."""
        group_sizes = rows.groupBy(F.xxhash64(*keys)).count()
        max_group_size, total = group_sizes.agg(F.max("count"), F.sum("count")).first()
        avg_partition_size = (total or 0) / shuffle_partitions(rows.sparkSession)
        return cls(
            keys,
            order,
            (max_group_size or 0) > max(SMALL_GROUP_ROWS, 2 * avg_partition_size),
        )

    def with_neighbour(
        self, rows: DataFrame, column: str, offset: int, output_column: str
    ) -> DataFrame:
        """Add the lead of ``column`` at ``offset`` (-1 is the previous row) as ``output_column``."""
        if not self.split_groups:
            return rows.withColumn(
                output_column, F.lead(column, offset).over(self._window())
            )
        numbered = with_global_row_number(rows, [*self.keys, *self.order], "_number")
        neighbours = numbered.select(
            *self.keys,
            (F.col("_number") - offset).alias("_number"),
            F.col(column).alias(output_column),
        )
        return numbered.join(neighbours, [*self.keys, "_number"], "left").drop(
            "_number"
        )

    def with_position(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the 1-based row number within each group as ``output_column``."""
        if not self.split_groups:
            return rows.withColumn(output_column, F.row_number().over(self._window()))
        numbered = with_global_row_number(rows, [*self.keys, *self.order], "_number")
        group_starts = numbered.groupBy(*self.keys).agg(
            F.min("_number").alias("_first")
        )
        position = (F.col("_number") - F.col("_first") + 1).cast("int")
        joined = lookup_join(numbered, group_starts, self.keys)
        return joined.withColumn(output_column, position).drop("_number", "_first")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)
