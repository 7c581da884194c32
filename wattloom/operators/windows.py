"""Sliding windows and chronological splits for building supervised examples from a series."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from wattloom.functions.clock import hour_interval
from wattloom.functions.numeric import integer_divide
from wattloom.operators.lags import with_hourly_window_columns
from wattloom.operators.series import Series

# Chronological split fractions, in order. The remainder is the test set.
TRAIN_TEST_SPLIT = {"train": Fraction(4, 5)}
TRAIN_VALIDATION_TEST_SPLIT = {"train": Fraction(7, 10), "validation": Fraction(3, 20)}

# Rows per window for the classical regressors and for the sequence models.
REGRESSION_WINDOW_LENGTH = 12
SEQUENCE_WINDOW_LENGTH = 24

DAY_AHEAD_STEPS = 24


def floor_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded down using integer arithmetic."""
    return integer_divide(count * fraction.numerator, fraction.denominator)


def split_label(
    position: Column, count: Column, split_fractions: dict[str, Fraction]
) -> Column:
    """Return the chronological split label for the example at 1-based ``position`` out of ``count``."""
    cases, split_end = [], lit(0)
    for label, fraction in split_fractions.items():
        split_end = split_end + floor_fraction(count, fraction)
        cases.append(when(position <= split_end, label))
    return coalesce(*cases, lit("test"))


def window_number(length: int, horizon: int = 1) -> Column:
    """Return the 1-based index of the window whose target is this row, or a value <= 0 if there is none."""
    return col("position") - (length + horizon - 1)


def window_count(length: int, horizon: int = 1) -> Column:
    return greatest(col("series_rows") - (length + horizon - 1), lit(0))


def window_split(
    length: int, split_fractions: dict[str, Fraction], horizon: int = 1
) -> Column:
    return split_label(
        window_number(length, horizon), window_count(length, horizon), split_fractions
    )


def get_window_feature_names(features: Sequence[str], length: int) -> list[str]:
    """Return the feature names of a flattened window, oldest row first."""
    return [
        f"{feature}_t{position}" for position in range(length) for feature in features
    ]


def build_sliding_windows(
    series: Series,
    features: Sequence[Column | str],
    length: int,
    horizon: int = 1,
    flat: bool = False,
) -> DataFrame:
    """Return the target rows with ``inputs``: the features of the ``length`` rows ending ``horizon`` rows earlier.

    ``inputs`` is an array of rows, oldest first, flattened if ``flat`` is set. Windows are assembled after the
    shuffle, so each row is shuffled once rather than ``length`` times. A single sliding frame collects them,
    because one lag per window row would read the series ``length`` times.
    """
    lookback = length + horizon - 1
    if lookback > series.margin:
        raise ValueError(
            f"Windows look {lookback} rows back, but the series has a margin of {series.margin}"
        )
    window_rows = collect_list("_features").over(
        series.window.rowsBetween(-lookback, -horizon)
    )
    with_features = series.with_columns(
        {"_features": array(*features).cast("array<double>")}
    )
    windows = with_features.with_columns(
        {"inputs": flatten(window_rows) if flat else window_rows}
    )
    return windows.done().where(window_number(length, horizon) > 0).drop("_features")


def build_latest_windows(
    series: Series, features: Sequence[str], length: int
) -> DataFrame:
    """Return the last ``ts`` and the latest window's flattened ``inputs`` per series with at least ``length`` rows."""
    tail_df = series.done().where(
        (col("series_rows") >= length) & (col("position") > col("series_rows") - length)
    )
    row_struct = struct(
        "position", array(*features).cast("array<double>").alias("values")
    )
    inputs = flatten(sort_array(collect_list(row_struct))["values"])
    return tail_df.groupBy(*series.keys).agg(
        F.max("ts").alias("ts"), inputs.alias("inputs")
    )


def build_contiguous_windows(
    hourly_df: DataFrame, length: int, horizon: int
) -> DataFrame:
    """Build windows of ``length`` consecutive hourly loads with a target exactly ``horizon`` hours after the last."""
    lookback = length + horizon - 1
    windows_df = with_hourly_window_columns(
        hourly_df,
        lookback,
        lambda window: {
            "loads": collect_list("load_mw").over(
                window.rangeBetween(-lookback, -horizon)
            )
        },
    )
    return windows_df.where(size("loads") == length).select(
        "region",
        (col("ts") - hour_interval(horizon)).alias("origin_ts"),
        "loads",
        col("ts").alias("target_ts"),
        col("load_mw").alias("target_mw"),
    )
