"""Skew-tolerant window calculations over series of any length.

``Window.partitionBy("region")`` sorts a whole region in one task. :class:`Series` does that only for series
whose row count is known to be small. A long series is numbered using range partitioning, which stays balanced even
with duplicate timestamps, and split into equal-sized blocks. Each block overlaps the previous one by ``margin``
rows, so that lags and rolling frames are correct within it. Calculations with a longer lookback (fills,
running sums, totals) propagate state between blocks through summary tables with one row per block. These are
materialised eagerly, so the rows themselves are read and shuffled into blocks once, however many steps follow.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from wattloom.functions.numeric import integer_divide
from wattloom.operators.joins import broadcast_if_small, join_lookup
from wattloom.operators.keyed import KeyedRows, Transform
from wattloom.settings import MAX_SERIES_ROWS
from wattloom.workspace import stage

# Sentinel block number for a series that is short enough not to be split.
UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class Series:
    """Rows partitioned for window functions, with a 1-based ``position`` and the series length in ``series_rows``."""

    rows: KeyedRows
    keys: tuple[str, ...]
    order: tuple[str, ...]
    margin: int
    block_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame | KeyedRows,
        order_by: Sequence[str],
        keys: Sequence[str] = ("region",),
        margin: int = 0,
    ) -> "Series":
        """Partition ``rows`` for windows that look back at most ``margin`` rows. Size is measured by the first key."""
        keyed_rows = (
            rows if isinstance(rows, KeyedRows) else KeyedRows.of(rows, keys[0])
        )
        block_rows = max(
            MAX_SERIES_ROWS.of(keyed_rows.short.sparkSession) // 4, margin, 1
        )
        series = cls(keyed_rows, tuple(keys), tuple(order_by), margin, block_rows)
        return series.map_rows(series._whole, series._cut)

    @property
    def is_cut(self) -> bool:
        return self.rows.long is not None

    @property
    def columns(self) -> list[str]:
        return self.rows.short.columns

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window spec for a block. Frames may look back up to ``margin`` rows."""
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order, "_tie")

    def map_rows(
        self, transform: Transform, split_transform: Transform | None = None
    ) -> "Series":
        """Apply a transform, such as a lookup join. It may drop entire series, but not individual rows."""
        return replace(self, rows=self.rows.map(transform, split_transform))

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        return self.map_rows(lambda df: df.withColumns(dict(columns)))

    def without(self, *columns: str) -> "Series":
        return self.map_rows(lambda df: df.drop(*columns))

    def keep_series(self, condition: Column) -> "Series":
        """Filter entire series by ``condition``, which must be constant within each series."""
        return self.map_rows(lambda df: df.where(condition))

    def with_totals(self, aggregates: Mapping[str, Column]) -> "Series":
        """Add new columns from plain aggregate expressions, each evaluated over the row's entire series."""

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: agg.over(self._entire_block) for name, agg in aggregates.items()}
            )

        def aggregate_with_join(df: DataFrame) -> DataFrame:
            agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
            return join_lookup(
                df, df.where("_own").groupBy(*self.keys).agg(*agg_exprs), self.keys
            )

        return self.map_rows(aggregate_with_window, aggregate_with_join)

    def with_running_sum(self, name: str, value: Column) -> "Series":
        """Add the cumulative sum of ``value`` per series. Later windows must not look back at the new column."""

        def sum_preceding_blocks(owned_df: DataFrame) -> DataFrame:
            block_sums = owned_df.groupBy(*self.keys, "_block").agg(
                F.sum(value).alias("_carry")
            )
            preceding = (
                Window.partitionBy(*self.keys)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return block_sums.withColumn("_carry", F.sum("_carry").over(preceding))

        local_sum = F.sum(when(col("_own"), value)).over(self._block_so_far)
        return self._with_carry(
            name,
            local_sum,
            sum_preceding_blocks,
            local_sum + coalesce("_carry", lit(0)),
        )

    def with_last_known(self, name: str, value: Column) -> "Series":
        """Forward fill: add the nearest non-null ``value`` at or before each row, with no distance limit."""
        local_value = last(value, ignorenulls=True).over(self._block_so_far)
        first_block_past_overlap = (
            integer_divide(col("position") - 1 + self.margin, self.block_rows) + 1
        )
        last_non_null = max_by(value, when(value.isNotNull(), col("position")))
        return self._with_nearest(
            name, local_value, first_block_past_overlap, last_non_null, asc("_block")
        )

    def with_next_known(self, name: str, value: Column) -> "Series":
        """Backward fill: add the nearest non-null ``value`` at or after each row, with no distance limit."""
        reverse_window = self.window.orderBy(desc("position")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        local_value = last(value, ignorenulls=True).over(reverse_window)
        first_non_null = min_by(value, when(value.isNotNull(), col("position")))
        return self._with_nearest(
            name, local_value, col("_block") - 1, first_non_null, desc("_block")
        )

    def done(self) -> DataFrame:
        """Return each input row exactly once, with the added columns."""
        return self.by_key().union()

    def by_key(self) -> KeyedRows:
        """Like :meth:`done`, but keep each short series co-located so later steps can reuse the partitioning."""
        return self.rows.map(lambda df: df.where("_own").drop("_block", "_tie", "_own"))

    def blocks(self, overlap_rows: int) -> DataFrame:
        """Return the rows with their ``block`` number. Each block overlaps the previous one by ``overlap_rows``."""
        trimmed_df = self.rows.union().where(
            col("position") > col("_block") * self.block_rows - overlap_rows
        )
        return trimmed_df.withColumnRenamed("_block", "block").drop("_tie", "_own")

    @cached_property
    def _block_so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def _entire_block(self) -> WindowSpec:
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _with_nearest(
        self,
        name: str,
        local_value: Column,
        target_block: Column,
        agg: Column,
        block_order: Column,
    ) -> "Series":
        """Aggregate one fill value per ``target_block`` and propagate the last non-null one in ``block_order``."""

        def propagate_fill_values(owned_df: DataFrame) -> DataFrame:
            fill_df = (
                owned_df.withColumn("_block", target_block)
                .groupBy(*self.keys, "_block")
                .agg(agg.alias("_carry"))
            )
            block_window = Window.partitionBy(*self.keys).orderBy(block_order)
            return fill_df.withColumn(
                "_carry", last("_carry", ignorenulls=True).over(block_window)
            )

        return self._with_carry(
            name, local_value, propagate_fill_values, coalesce(local_value, "_carry")
        )

    def _with_carry(
        self,
        name: str,
        local_value: Column,
        compute_carry: Callable[[DataFrame], DataFrame],
        combined_value: Column,
    ) -> "Series":
        def join_carry(df: DataFrame) -> DataFrame:
            carry_df = broadcast_if_small(stage(compute_carry(df.where("_own"))))
            joined_df = df.join(carry_df, [*self.keys, "_block"], "left")
            return joined_df.withColumn(name, combined_value).drop("_carry")

        return self.map_rows(lambda df: df.withColumn(name, local_value), join_carry)

    def _whole(self, df: DataFrame) -> DataFrame:
        block_df = df.withColumns(
            {
                "_block": lit(UNSPLIT_BLOCK).cast("bigint"),
                "_tie": lit(0),
                "_own": lit(True),
            }
        )
        position = row_number().over(self.window)
        row_count = count("*").over(self._entire_block)
        return block_df.withColumns(
            {"position": position.cast("bigint"), "series_rows": row_count}
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        position = col("position")
        owner_block = integer_divide(position - 1, self.block_rows)
        last_overlap_block = integer_divide(
            least(position + self.margin, col("series_rows")) - 1, self.block_rows
        )
        numbered_df = _with_row_numbers(
            df.drop("position", "series_rows"), self.keys, self.order
        )
        replicated_df = numbered_df.withColumn(
            "_block", explode(sequence(owner_block, last_overlap_block))
        )
        return replicated_df.withColumns(
            {"_tie": position, "_own": col("_block") == owner_block}
        )


def _with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``series_rows`` without shuffling a whole series into one partition.

    Range boundaries are sampled and differ between runs, so the sorted partitions are materialised before they are
    both counted and read again.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    staged_df = stage(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = staged_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    series_window = Window.partitionBy(*keys)
    offsets_df = partition_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(series_window.orderBy("_slice")) - col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(series_window).alias("series_rows"),
    )
    joined_df = join_lookup(staged_df, offsets_df, [*keys, "_slice"], "inner")
    return joined_df.withColumn("position", col("_serial") + col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )
