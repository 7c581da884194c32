"""Lag features and rolling statistics over row-based or time-based windows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from wattloom.functions.clock import (
    SECONDS_PER_DAY,
    to_hour_index,
    offset_within_hour,
    to_second_index,
)
from wattloom.functions.numeric import integer_divide
from wattloom.operators.joins import salt_skewed_groups
from wattloom.operators.keyed import KeyedRows
from wattloom.operators.series import Series
from wattloom.workspace import stage

# The offset of each lag feature and the window size of the rolling mean, in steps.
LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_7d": 168}
ROLLING_STEPS = 24

LAG_FEATURES = (*LAGS, "rolling_mean_24h")
MAX_LAG = max(LAGS.values())

_BLOCK_HOURS = 8192


def with_row_lags(series: Series, value_col: str = "load_mw") -> Series:
    """Add row-based lags and the rolling mean of the preceding rows. Requires a margin of at least ``MAX_LAG``."""
    if series.margin < MAX_LAG:
        raise ValueError(
            f"Lags look {MAX_LAG} rows back, but the series has a margin of {series.margin}"
        )
    lags = {
        name: lag(value_col, offset).over(series.window)
        for name, offset in LAGS.items()
    }
    return series.with_columns(
        {
            **lags,
            "rolling_mean_24h": rolling(series, avg(value_col), -ROLLING_STEPS, -1),
        }
    )


def rolling(series: Series, aggregate: Column, start: int, end: int) -> Column:
    """Aggregate over the row frame from ``start`` to ``end``, where 0 is the current row and -1 the previous row."""
    if not -series.margin <= start <= end <= 0:
        raise ValueError(
            f"Rows {start} to {end} lie outside the series' margin of {series.margin}"
        )
    return aggregate.over(series.window.rowsBetween(start, end))


def assign_time_blocks(
    df: DataFrame, time_index: Column, block_size: int, lookback: int
) -> DataFrame:
    """Assign each row to a time ``_block`` and replicate it to the later blocks within ``lookback`` of it.

    ``_own`` is true for the original row and false for its replicas.
    """
    primary_block = integer_divide(time_index, block_size)
    replicated_df = df.withColumn(
        "_block",
        explode(
            sequence(primary_block, integer_divide(time_index + lookback, block_size))
        ),
    )
    return replicated_df.withColumn("_own", col("_block") == primary_block)


def with_hourly_window_columns(
    df: DataFrame,
    lookback_hours: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns whose range frames are measured in whole hours, at most ``lookback_hours`` back.

    ``df`` must have one row per region and ``ts``. Only timestamps a whole number of hours apart share a window
    partition, so the partition size is bounded regardless of the data.
    """
    indexed_df = df.withColumns(
        {"_hour": to_hour_index(col("ts")), "_phase": offset_within_hour(col("ts"))}
    )
    window = Window.partitionBy("region", "_phase", "_block").orderBy("_hour")
    windowed_df = assign_time_blocks(
        indexed_df, col("_hour"), _BLOCK_HOURS, lookback_hours
    ).withColumns(dict(build_columns(window)))
    return windowed_df.where("_own").drop("_hour", "_phase", "_block", "_own")


def lag_by_hours(window: WindowSpec, hours: int, value_col: str = "load_mw") -> Column:
    """Return the value exactly ``hours`` hours earlier, using a window from :func:`with_hourly_window_columns`."""
    return F.max(value_col).over(window.rangeBetween(-hours, -hours))


def clock_lags(window: WindowSpec) -> dict[str, Column]:
    lags = {name: lag_by_hours(window, hours) for name, hours in LAGS.items()}
    return {
        **lags,
        "rolling_mean_24h": avg("load_mw").over(
            window.rangeBetween(-ROLLING_STEPS, -1)
        ),
    }


def with_clock_lags(df: DataFrame) -> DataFrame:
    """Add time-based lags and the mean of the preceding hours. A missing hour gives a null lag, not a shifted one."""
    return with_hourly_window_columns(df, MAX_LAG, clock_lags)


def with_trailing_day_mean(readings: KeyedRows, output_col: str) -> KeyedRows:
    """Add the mean of the region's readings from 24 hours before ``ts`` up to but excluding ``ts``.

    Hot regions are pre-aggregated to one row per second, which bounds the rows per day however dense the readings are.
    """

    def compute_direct(df: DataFrame) -> DataFrame:
        return _compute_trailing_day_mean(df, output_col, col("load_mw"), lit(1))

    def compute_pre_aggregated(df: DataFrame) -> DataFrame:
        keys = ["region", "_day", "ts"]
        with_day = stage(df).withColumn("_day", col("ts").cast("date"))
        per_second_df = with_day.groupBy(*keys).agg(
            F.sum("load_mw").alias("total"), F.count("*").alias("count")
        )
        means = _compute_trailing_day_mean(
            per_second_df, output_col, col("total"), col("count")
        )
        salted_df, salted_means = salt_skewed_groups(
            with_day, means.select(*keys, output_col), ["region", "_day"]
        )
        return salted_df.join(salted_means, [*keys, "_salt"]).select(
            *df.columns, output_col
        )

    return readings.map(compute_direct, compute_pre_aggregated)


def _compute_trailing_day_mean(
    df: DataFrame, output_col: str, total: Column, count: Column
) -> DataFrame:
    """Compute the trailing 24-hour mean from two running sums.

    A sliding range frame would recompute the sum for every row, which is quadratic for dense telemetry. Instead, the
    window is split into the current day before this time of day and the previous day from this time onward. This also
    avoids subtracting cumulative sums, which loses precision after a spike.
    """
    second = col("_second")
    blocked_df = assign_time_blocks(
        df.withColumn("_second", to_second_index(col("ts"))),
        second,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY,
    )
    day_window = Window.partitionBy("region", "_block")
    windows = {
        True: day_window.orderBy("_clock").rangeBetween(Window.unboundedPreceding, -1),
        False: day_window.orderBy(desc("_clock")).rangeBetween(
            Window.unboundedPreceding, 0
        ),
    }

    def trailing_sum(value: Column) -> Column:
        partial_sums = (
            F.sum(when(col("_own") == is_current_day, value)).over(window)
            for is_current_day, window in windows.items()
        )
        return sum(coalesce(partial_sum, lit(0)) for partial_sum in partial_sums)

    with_time_of_day = blocked_df.withColumn("_clock", second % SECONDS_PER_DAY)
    means = with_time_of_day.withColumn(
        output_col, try_divide(trailing_sum(total), trailing_sum(count))
    )
    return means.where("_own").select(*df.columns, output_col)
