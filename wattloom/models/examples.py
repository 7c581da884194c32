"""Training examples, stored as the source rows of their sliding windows.

Flattening windows duplicates every row a dozen times or more. Spark therefore stores and shuffles the narrow rows
in blocks of bounded size, and each task builds its block's windows as a strided view of those rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wattloom.operators.joins import salted_join
from wattloom.operators.series import UNSPLIT_BLOCK, Series
from wattloom.operators.tasks import (
    repartition_for_compute,
    get_first_row_values,
    to_matrix,
    to_records,
    build_result_schemas,
)
from wattloom.operators.windows import (
    get_window_feature_names,
    floor_fraction,
    split_label,
)
from wattloom.settings import MAX_TASK_WINDOWS
from wattloom.workspace import stage

# Task count multiplier for training. Regions are slow to train, so two should rarely hash to the same partition.
TRAINING_EFFORT = 16


@dataclass(frozen=True)
class WindowShape:
    """A window of ``features`` over ``length`` rows, whose target is ``horizon`` rows after its last row."""

    features: Sequence[str]
    length: int = 1
    horizon: int = 1

    @property
    def reach(self) -> int:
        return self.length + self.horizon - 1

    @property
    def predictors(self) -> list[str]:
        return get_window_feature_names(self.features, self.length)

    def newest(self, feature: str) -> int:
        """Return the index of a feature's latest value in a flattened window."""
        return (self.length - 1) * len(self.features) + self.features.index(feature)

    def cut(self, rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Return the complete flattened windows in the given rows of one region, in order, and their target rows."""
        row_numbers, indices = np.unique(np.asarray(rows["number"]), return_index=True)
        sorted_rows = rows.take(indices)
        values = to_matrix(sorted_rows, self.features)
        count = max(len(row_numbers) - self.reach, 0)
        flat, width = values.ravel(), values.shape[1]
        inputs = as_strided(
            flat,
            (count, self.length * width),
            (width * flat.itemsize, flat.itemsize),
            writeable=False,
        )
        is_contiguous = row_numbers[self.reach :] - row_numbers[:count] == self.reach
        targets = sorted_rows.take(np.flatnonzero(is_contiguous) + self.reach)
        return inputs if is_contiguous.all() else inputs[is_contiguous], targets


@dataclass(frozen=True)
class Examples:
    """Rows keyed by ``region`` and ``block``. Each holds the ``target`` of window ``number``, from 1 to ``windows``.

    Rows numbered below 1 only provide history for the first windows. ``labels`` are the columns that identify a target.
    """

    rows: DataFrame
    shape: WindowShape
    labels: Sequence[str]
    is_cut: bool
    tasks: int

    @classmethod
    def of(
        cls,
        series: Series,
        shape: WindowShape,
        target_col: str = "load_mw",
        labels: Sequence[str] = ("row_id", "ts"),
    ) -> "Examples":
        """Build and stage the examples of every series. The series' overlap margin must cover ``shape.reach``."""
        rows = series.blocks(shape.reach).select(
            "region",
            "block",
            (col("position") - shape.reach).alias("number"),
            (col("series_rows") - shape.reach).alias("windows"),
            col(target_col).alias("target"),
            *labels,
            *shape.features,
        )
        return cls(
            stage(rows.where(col("windows") > 0)),
            shape,
            labels,
            series.is_cut,
            series.rows.tasks,
        )

    @property
    def fills_cluster(self) -> bool:
        """Whether one pass over whole regions has enough tasks to keep all cores busy."""
        return self.tasks >= 2 * self.rows.sparkSession.sparkContext.defaultParallelism

    def where(self, condition: Column) -> "Examples":
        """Filter the examples to the regions or blocks that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def map_rows(self, transform: Callable[[DataFrame], DataFrame]) -> "Examples":
        """Apply a transformation that treats all rows of a block alike, such as a lookup by region."""
        return replace(self, rows=transform(self.rows))

    def by_size(self) -> tuple["Examples", "Examples | None"]:
        """Return the regions to train in one task (by default, single-block regions) and the larger ones, if any."""
        is_small = (col("block") == UNSPLIT_BLOCK) | (
            col("windows") <= MAX_TASK_WINDOWS.of(self.rows.sparkSession)
        )
        large = self.where(~is_small)
        return self.where(is_small), (
            large if self.is_cut and not large.rows.isEmpty() else None
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """The distinct ``region`` and ``block`` keys of the regions that are split into blocks."""
        return stage(
            self.rows.where(col("block") != UNSPLIT_BLOCK)
            .select("region", "block")
            .distinct(),
            scoped=False,
        )

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Cache the repartitioned blocks, so that repeated :meth:`per_block_with` calls shuffle only the side input.

        Blocks that are lost with an executor are recomputed from the staged rows.
        """
        cached_df = self._by_block(self.rows).cache()
        try:
            yield
        finally:
            cached_df.unpersist()

    def split(self, fractions: dict[str, Fraction]) -> list["Examples"]:
        """Split each region's windows in order into ``fractions`` and a remainder, renumbering each split from 1."""
        count = col("windows")
        start = lit(0)
        splits = []
        is_needed = (count > 0) & col("number").between(1 - self.shape.reach, count)
        for fraction in [*fractions.values(), None]:
            size = (
                count - start if fraction is None else floor_fraction(count, fraction)
            )
            split_df = self.rows.withColumns(
                {"number": col("number") - start, "windows": size}
            )
            splits.append(replace(self, rows=split_df.where(is_needed)))
            start = start + size
        return splits

    def leading(self, fractions: dict[str, Fraction]) -> "Examples":
        """Return the named splits of :meth:`split` as one set, with their names in a ``split`` column."""
        label = split_label(col("number"), col("windows"), fractions)
        return replace(
            self,
            rows=self.rows.withColumn("split", label).where(
                col("split").isin(*fractions)
            ),
        )

    def sizes(self, output_col: str = "windows") -> DataFrame:
        """Return one row per region with its window count."""
        return (
            self.rows.where(col("number") == 1)
            .select("region", col("windows").alias(output_col))
            .distinct()
        )

    def per_task(
        self,
        func: Callable[[np.ndarray, pa.Table], list[dict]],
        output_schema: str,
        by: Sequence[str] = ("block",),
        task_multiplier: int = 1,
    ) -> DataFrame:
        """Run ``func(inputs, target rows)`` on the windows grouped by region and ``by``, which must bound group size.

        Use ``task_multiplier`` to scale up the number of Spark tasks when the work per window is expensive.
        """
        keys, shape = ["region", *by], self.shape
        spark_schema, arrow_schema = build_result_schemas(
            self.rows, keys, output_schema
        )

        def process_group(rows: pa.Table) -> pa.Table:
            inputs, targets = shape.cut(rows)
            key = get_first_row_values(rows, keys)
            records = func(inputs, targets) if len(inputs) else []
            return pa.Table.from_pylist(
                [record | key for record in records], arrow_schema
            )

        partitioned_df = repartition_for_compute(
            self.rows.drop(*self.labels), *keys, tasks=self.tasks * task_multiplier
        )
        return partitioned_df.groupBy(*keys).applyInArrow(process_group, spark_schema)

    def per_block_with(
        self,
        side_df: DataFrame,
        func: Callable[[np.ndarray, pa.Table, list[dict]], Iterable[dict]],
        output_schema: str,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Run ``func(inputs, target rows, the region's side input)`` on every block of the regions in ``side_df``.

        ``func`` returns tables as dictionaries of columns: the rows' ``passthrough_cols`` plus ``output_schema``.
        """
        keys, shape = ["region", "block"], self.shape
        spark_schema, arrow_schema = build_result_schemas(
            self.rows, passthrough_cols, output_schema
        )

        def process_block(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            if rows.num_rows <= shape.reach or not side_rows.num_rows:
                return arrow_schema.empty_table()
            tables = (
                pa.table(result, arrow_schema)
                for result in func(*shape.cut(rows), to_records(side_rows))
            )
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        replicated_df = side_df.withColumn("block", lit(UNSPLIT_BLOCK).cast("bigint"))
        if self.is_cut:
            replicated_df = replicated_df.unionByName(
                salted_join(self.blocks, side_df, ["region"])
            )
        left, right = (
            self._by_block(df).groupBy(*keys) for df in (self.rows, replicated_df)
        )
        return left.cogroup(right).applyInArrow(process_block, spark_schema)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return repartition_for_compute(
            df, "region", "block", tasks=self.tasks
        ).sortWithinPartitions("region", "block")
