"""Feature frames for the regression and sequence models: archive rows with the target and numeric features imputed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.calendar import CYCLIC_COLUMNS, calendar_columns
from wattloom.operators.columns import (
    cast_to_finite_doubles,
    coerce_numeric,
    get_numeric_features,
)
from wattloom.operators.enrich import with_holiday_flag
from wattloom.operators.fill import (
    fill_forward_backward,
    fill_with_constant,
    fill_with_means,
)
from wattloom.operators.lags import LAG_FEATURES, MAX_LAG, with_row_lags
from wattloom.operators.series import Series
from wattloom.sources.archive import with_measures
from wattloom.sources.tables import WEATHER

_CALENDAR_FEATURES = (
    "is_weekend",
    "year",
    "month",
    "hour",
    "dayofweek",
    *CYCLIC_COLUMNS,
)

# Input features of the classical regressors, in order.
REGRESSION_FEATURES = (
    "load_mw",
    *LAG_FEATURES,
    *WEATHER,
    "is_holiday",
    *_CALENDAR_FEATURES,
)

# Input features of the sequence models, in order.
SEQUENCE_FEATURES = (
    "hour",
    "dow",
    *LAG_FEATURES,
    *WEATHER,
    "is_holiday",
    "is_weekend",
    "temp_x_weekend",
    "temp_x_holiday",
)


def build_archive_series(archive: DataFrame, margin: int = 0) -> Series:
    """Order each region's rows by timestamp, breaking ties by delivery order (``row_id``)."""
    return Series.of(archive, ["ts", "row_id"], margin=margin)


def build_lagged_loads(
    archive: DataFrame, context: int = 0, if_empty: str = "zero"
) -> Series:
    """Fill missing loads and add lag features, which are also valid on the ``context`` rows before each block."""
    return with_row_lags(
        fill_forward_backward(
            build_archive_series(archive, MAX_LAG + context), if_empty=if_empty
        )
    )


def build_regression_frame(
    archive: DataFrame, holidays: DataFrame | None, context: int = 0
) -> tuple[Series, list[str]]:
    """Return the feature frame for the classical regressors, with remaining nulls set to 0, and its feature names.

    Features with no source data are omitted, and any extra numeric columns in the archive come last.
    If ``holidays`` is None, the archive's own ``is_holiday`` column is used when present.
    """
    id_cols = ("row_id", "region", "ts")
    typed_df = coerce_numeric(
        archive.drop(*LAG_FEATURES, *_CALENDAR_FEATURES), keep=id_cols
    )
    numeric_cols = get_numeric_features(typed_df, *id_cols, "load_mw")
    series = build_lagged_loads(
        cast_to_finite_doubles(typed_df, numeric_cols).select(
            *id_cols, "load_mw", *numeric_cols
        ),
        context,
    )
    calendar_features = calendar_columns(col("ts"), *_CALENDAR_FEATURES)
    filled = fill_with_constant(series, [*LAG_FEATURES, *numeric_cols]).with_columns(
        calendar_features
    )
    frame = _with_holidays(filled, holidays)
    standard_features = [name for name in REGRESSION_FEATURES if name in frame.columns]
    return frame, [
        *standard_features,
        *(name for name in numeric_cols if name not in standard_features),
    ]


def build_sequence_frame(
    archive: DataFrame, holidays: DataFrame | None, context: int = 0
) -> Series:
    """Return the feature frame for the sequence models, with null features imputed by their regional mean.

    Regions with no load values are dropped.
    """
    measure_cols = [*WEATHER, *(["is_holiday"] if holidays is None else [])]
    typed_df = with_measures(archive, measure_cols).select(
        "row_id", "region", "ts", "load_mw", *measure_cols
    )
    series = build_lagged_loads(typed_df, context, if_empty="drop")
    with_calendar = _with_holidays(series, holidays).with_columns(
        calendar_columns(col("ts"), "hour", "dow", "is_weekend")
    )
    interactions = {
        "temp_x_weekend": col("temperature") * col("is_weekend"),
        "temp_x_holiday": col("temperature") * col("is_holiday"),
    }
    return fill_with_means(
        with_calendar.with_columns(interactions),
        [*LAG_FEATURES, *measure_cols, *interactions],
    )


def _with_holidays(series: Series, holidays: DataFrame | None) -> Series:
    return (
        series
        if holidays is None
        else series.map_rows(lambda df: with_holiday_flag(df, holidays))
    )
