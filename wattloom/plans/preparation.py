"""Queries that impute, enrich and encode series for modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, stddev_samp

from wattloom.functions.calendar import CYCLIC_COLUMNS, calendar_columns, season
from wattloom.operators.encoding import (
    get_category_sizes,
    fit_category_indexes,
    one_hot,
    with_category_indexes,
)
from wattloom.operators.enrich import (
    with_holiday_flag,
    with_asof_weather,
    with_region_attributes,
)
from wattloom.operators.fill import fill_forward_backward, fill_with_means
from wattloom.operators.frames import (
    SEQUENCE_FEATURES,
    build_archive_series,
    build_regression_frame,
    build_sequence_frame,
)
from wattloom.operators.grid import interpolate_hours
from wattloom.operators.lags import ROLLING_STEPS, rolling, with_trailing_day_mean
from wattloom.operators.profile import get_latest_rows
from wattloom.operators.series import Series
from wattloom.operators.windows import TRAIN_VALIDATION_TEST_SPLIT, floor_fraction
from wattloom.sources.archive import read_holidays_if_needed, read_archive
from wattloom.sources.feeds import (
    READING_ORDER,
    read_feed_by_region,
    read_feed,
    read_holidays,
    read_weather,
    timed_readings,
    valid_readings,
    get_valid_observations,
)
from wattloom.sources.sinks import publish
from wattloom.sources.tables import WEATHER, read_table
from wattloom.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

RECENT_READINGS = 100_000


def load_fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing loads in timestamped readings by forward fill, then backward fill, then 0."""
    filled_series = fill_forward_backward(
        Series.of(
            read_feed_by_region(spark, data_dir).map(timed_readings), READING_ORDER
        )
    )
    return filled_series.done().select(
        "reading_id", "region", "ts", "load_mw", "filled_by"
    )


def load_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each region's load history to an hourly grid, filling gaps by time-based interpolation."""
    return interpolate_hours(read_feed_by_region(spark, data_dir).map(valid_readings))


def weather_mean_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing weather with regional means from the training period only, to avoid data leakage."""
    is_train = col("position") <= floor_fraction(
        col("series_rows"), TRAIN_VALIDATION_TEST_SPLIT["train"]
    )
    null_count = sum(col(measure).isNull().cast("int") for measure in WEATHER)
    series = build_archive_series(read_archive(spark, data_dir)).with_columns(
        {"is_train": is_train, "imputed_values": null_count}
    )
    imputed_df = fill_with_means(series, WEATHER, fit_on=col("is_train")).done()
    means_df = imputed_df.where(col("position") == 1).select(
        "region", *(f"{measure}_mean" for measure in WEATHER)
    )
    publish(
        means_df,
        f"{resolve_output_folder(spark, output, 'weather_mean_imputation')}/means",
    )
    return imputed_df.select(
        "row_id", "region", "ts", "is_train", *WEATHER, "imputed_values"
    )


def weather_asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each timestamped reading to its station's latest weather, with a three-hour tolerance."""
    return with_asof_weather(
        stage(timed_readings(read_feed(spark, data_dir))),
        get_valid_observations(read_weather(spark, data_dir)),
        read_table(spark, data_dir, "grid_regions"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date parts, season, holiday flag and cyclic encodings for each timestamped reading."""
    readings_df = timed_readings(read_feed(spark, data_dir))
    calendar_df = with_holiday_flag(
        readings_df, read_holidays(spark, data_dir)
    ).withColumns(calendar_columns(col("ts")))
    feature_columns = (
        "day",
        "hour",
        "dow",
        "dayofweek",
        "week",
        "month",
        "year",
        "season",
        "is_weekend",
        "is_holiday",
    )
    return calendar_df.select("reading_id", "ts", *feature_columns, *CYCLIC_COLUMNS)


def rolling_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's 24-row rolling mean, preceding 24-row standard deviation and trailing 24-hour mean."""
    readings = with_trailing_day_mean(
        read_feed_by_region(spark, data_dir).map(valid_readings), "clock_mean_24h"
    )
    series = Series.of(readings, READING_ORDER, margin=ROLLING_STEPS)
    rolling_columns = {
        "rolling_24": rolling(series, avg("load_mw"), 1 - ROLLING_STEPS, 0),
        "rolling_std_24": rolling(series, stddev_samp("load_mw"), -ROLLING_STEPS, -1),
    }
    stats_df = series.with_columns(rolling_columns).done()
    return stats_df.select(
        "reading_id", "region", "ts", "load_mw", *rolling_columns, "clock_mean_24h"
    )


def category_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index each archive row's region, market and season, one-hot encode the last two, and save the mappings."""
    category_columns = ("region", "market", "season")
    enriched_df = with_region_attributes(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "grid_regions"),
        "market",
    )
    df = enriched_df.withColumn("season", season(col("ts")))
    output_dir = resolve_output_folder(spark, output, "category_encoding")
    mappings_df = publish(
        fit_category_indexes(df, category_columns), f"{output_dir}/mappings"
    )
    category_sizes = get_category_sizes(mappings_df, category_columns)
    return with_category_indexes(
        df.select("row_id", *category_columns), mappings_df, category_sizes
    ).select(
        "row_id",
        *(f"{name}_index" for name in category_columns),
        *(
            one_hot(col(f"{name}_index"), category_sizes[name]).alias(f"{name}_onehot")
            for name in ("market", "season")
        ),
    )


def model_frame_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classical regressors' features: imputed target, lags, weather and calendar, with nulls set to 0."""
    archive_df = read_archive(spark, data_dir)
    series, features = build_regression_frame(
        archive_df, read_holidays_if_needed(archive_df, data_dir)
    )
    log.info("Numeric features: %s", ", ".join(features))
    return series.done().select("row_id", "region", "ts", *features)


def model_frame_mean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 sequence model features, imputing missing values with regional means."""
    archive_df = read_archive(spark, data_dir)
    series = build_sequence_frame(
        archive_df, read_holidays_if_needed(archive_df, data_dir)
    )
    return series.done().select("row_id", "region", "ts", "load_mw", *SEQUENCE_FEATURES)


def recent_readings_per_region(
    spark: SparkSession, data_dir: str, *, recent_rows: int = RECENT_READINGS
) -> DataFrame:
    """Return each region's latest ``recent_rows`` readings (100,000 by default) for use as training data."""
    return get_latest_rows(
        Series.of(
            read_feed_by_region(spark, data_dir).map(timed_readings), READING_ORDER
        ),
        recent_rows,
    )
