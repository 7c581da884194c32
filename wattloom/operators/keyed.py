"""Split rows by key size, so that regular keys use a cheap plan and only hot keys need a skew-safe one."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count

from wattloom.operators.tasks import repartition_for_compute
from wattloom.settings import MAX_SERIES_ROWS

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of hot keys in an IN filter. Above this, all keys use the skew-safe plan, with the same result.
_MAX_FILTER_KEYS = 1000


@dataclass(frozen=True)
class KeyedRows:
    """Rows split into regular keys (``short``) and hot keys (``long``, None if there are none).

    The ``short`` rows are repartitioned by key once. Spark then needs no further shuffle for deduplication,
    aggregation or window functions, as long as the key is among the grouping columns.
    """

    short: DataFrame
    long: DataFrame | None
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "region",
        sizing_df: DataFrame | None = None,
        added_rows: int = 0,
    ) -> "KeyedRows":
        """Count the rows per key and split them into regular and hot keys.

        ``sizing_df`` is an optional table that is cheaper to count, such as the raw feed. No key in ``df`` may exceed
        its row count in that table by more than ``added_rows``.
        """
        max_rows = MAX_SERIES_ROWS.of(df.sparkSession)
        total_rows, is_hot = _detect_skewed_keys(
            df if sizing_df is None else sizing_df, key, max_rows, added_rows
        )
        num_tasks = 3 * total_rows // max_rows + 1
        if is_hot is None:
            return cls(
                repartition_for_compute(df, key, tasks=num_tasks), None, num_tasks
            )
        return cls(
            repartition_for_compute(df.where(~is_hot), key, tasks=num_tasks),
            df.where(is_hot),
            num_tasks,
        )

    def map(
        self, transform: Transform, hot_key_transform: Transform | None = None
    ) -> "KeyedRows":
        """Apply a transform that processes each key independently. Hot keys use ``hot_key_transform`` if given."""
        return replace(
            self,
            short=transform(self.short),
            long=(
                None
                if self.long is None
                else (hot_key_transform or transform)(self.long)
            ),
        )

    def union(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)


def _detect_skewed_keys(
    df: DataFrame, key: str, max_rows: int, added_rows: int
) -> tuple[int, Column | None]:
    """Return the total row count and a predicate matching at least the keys over ``max_rows`` (None if no key is)."""
    has_key = col(key).isNotNull()
    row_count = col("_rows")
    key_counts = (
        df.where(has_key).groupBy(key).agg((count("*") + added_rows).alias("_rows"))
    )
    with_total = (
        key_counts.rollup(key)
        .agg(F.sum(row_count).alias("_rows"))
        .where(~has_key | (row_count > max_rows))
    )
    (_, total_rows), *hot_keys = with_total.orderBy(asc_nulls_first(key)).take(
        _MAX_FILTER_KEYS + 2
    ) or [(None, 0)]
    if not hot_keys:
        return total_rows, None
    return total_rows, (
        has_key
        if len(hot_keys) > _MAX_FILTER_KEYS
        else has_key & col(key).isin([row[key] for row in hot_keys])
    )
