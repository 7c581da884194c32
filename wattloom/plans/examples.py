"""Queries that build supervised examples from series, split them chronologically and audit them before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from wattloom.operators.fill import fill_forward_backward
from wattloom.operators.frames import (
    SEQUENCE_FEATURES,
    build_archive_series,
    build_lagged_loads,
    build_regression_frame,
    build_sequence_frame,
)
from wattloom.operators.lags import LAG_FEATURES
from wattloom.operators.metrics import evaluate_forecasts
from wattloom.operators.scaling import apply_scaler, fit_scaler
from wattloom.operators.series import Series
from wattloom.operators.windows import (
    DAY_AHEAD_STEPS,
    REGRESSION_WINDOW_LENGTH,
    SEQUENCE_WINDOW_LENGTH,
    TRAIN_VALIDATION_TEST_SPLIT,
    TRAIN_TEST_SPLIT,
    get_window_feature_names,
    build_sliding_windows,
    split_label,
    build_contiguous_windows,
    window_number,
    window_split,
)
from wattloom.sources.archive import read_holidays_if_needed, latest_loads, read_archive
from wattloom.sources.feeds import READING_ORDER, read_feed_by_region, valid_readings
from wattloom.sources.sinks import publish, write_single_csv
from wattloom.workspace import resolve_output_folder


def flat_windows_12(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build flattened 12-row windows targeting the next row's load, split 80/20, and write the predictor names."""
    archive_df = read_archive(spark, data_dir)
    series, features = build_regression_frame(
        archive_df,
        read_holidays_if_needed(archive_df, data_dir),
        context=REGRESSION_WINDOW_LENGTH,
    )
    predictor_names = posexplode(
        lit(get_window_feature_names(features, REGRESSION_WINDOW_LENGTH))
    ).alias("index", "predictor")
    output_dir = resolve_output_folder(spark, output, "flat_windows_12")
    write_single_csv(
        spark.range(0, 1, 1, 1).select(predictor_names),
        f"{output_dir}/predictors",
        "index",
    )
    return build_sliding_windows(
        series, features, REGRESSION_WINDOW_LENGTH, flat=True
    ).select(
        "row_id",
        "region",
        "ts",
        window_split(REGRESSION_WINDOW_LENGTH, TRAIN_TEST_SPLIT).alias("split"),
        col("inputs").alias("predictors"),
        col("load_mw").alias("target_mw"),
    )


def window_scaler_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save standard scaler parameters per region: position 0 for the target, 1 to 13 for the features."""
    scaler = fit_scaler(
        _read_sequence_frame(spark, data_dir),
        SEQUENCE_FEATURES,
        SEQUENCE_WINDOW_LENGTH,
        TRAIN_VALIDATION_TEST_SPLIT["train"],
    )
    return publish(
        scaler,
        f"{resolve_output_folder(spark, output, 'window_scaler_parameters')}/scaler",
    ).drop("name")


def scaled_windows_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised 24-row sequences and targets for the sequence models, split 70/15/15 chronologically."""
    series = _read_sequence_frame(spark, data_dir)
    scaler = fit_scaler(
        series,
        SEQUENCE_FEATURES,
        SEQUENCE_WINDOW_LENGTH,
        TRAIN_VALIDATION_TEST_SPLIT["train"],
    )
    windows_df = build_sliding_windows(
        apply_scaler(series, scaler, SEQUENCE_FEATURES),
        SEQUENCE_FEATURES,
        SEQUENCE_WINDOW_LENGTH,
    )
    split = window_split(SEQUENCE_WINDOW_LENGTH, TRAIN_VALIDATION_TEST_SPLIT)
    return windows_df.select(
        "row_id", split.alias("split"), "inputs", col("target").alias("target_scaled")
    )


def day_ahead_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window of 24 consecutive hourly loads that has a known target 24 hours after its last hour."""
    return build_contiguous_windows(
        latest_loads(read_archive(spark, data_dir)),
        SEQUENCE_WINDOW_LENGTH,
        DAY_AHEAD_STEPS,
    )


def reading_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's position within its region and its labels in the exact 80/20 and 70/15/15 splits."""
    numbered_df = Series.of(
        read_feed_by_region(spark, data_dir).map(valid_readings), READING_ORDER
    ).done()
    position = col("position")
    row_count = col("series_rows")
    return numbered_df.select(
        "reading_id",
        "region",
        "ts",
        position,
        split_label(position, row_count, TRAIN_TEST_SPLIT).alias("two_way"),
        split_label(position, row_count, TRAIN_VALIDATION_TEST_SPLIT).alias(
            "three_way"
        ),
    )


def train_test_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise training and test targets per region to detect drifted, imputed or constant test periods."""
    load = col("load_mw")
    split = when(
        window_number(REGRESSION_WINDOW_LENGTH) > 0,
        window_split(REGRESSION_WINDOW_LENGTH, TRAIN_TEST_SPLIT),
    )
    series = fill_forward_backward(
        build_archive_series(_read_loads(spark, data_dir))
    ).with_columns({"split": split})
    train_load = when(col("split") == "train", load)
    with_bounds_df = series.with_totals(
        {"lowest": F.min(train_load), "highest": F.max(train_load)}
    ).done()
    return (
        with_bounds_df.where(col("split").isNotNull())
        .groupBy("region", "split")
        .agg(
            count("*").alias("num_windows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg(load).alias("mean_mw"),
            stddev_pop(load).alias("std_mw"),
            (F.min(load) == F.max(load)).alias("is_constant"),
            count_if(col("filled_by") != "none").alias("filled_targets"),
            F.sum((~load.between(col("lowest"), col("highest"))).cast("int")).alias(
                "outside_training"
            ),
        )
    )


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set metrics for the naive baseline forecasts: lagged loads and the rolling mean."""
    is_test = (window_number(REGRESSION_WINDOW_LENGTH) > 0) & (
        window_split(REGRESSION_WINDOW_LENGTH, TRAIN_TEST_SPLIT) == "test"
    )
    targets_df = (
        build_lagged_loads(_read_loads(spark, data_dir))
        .done()
        .where(is_test)
        .withColumnRenamed("load_mw", "actual_mw")
    )
    forecasts_df = targets_df.unpivot(
        ["region", "actual_mw"], list(LAG_FEATURES), "model_name", "predicted_mw"
    )
    return evaluate_forecasts(forecasts_df.where(col("predicted_mw").isNotNull()))


def _read_sequence_frame(spark: SparkSession, data_dir: str) -> Series:
    archive_df = read_archive(spark, data_dir)
    return build_sequence_frame(
        archive_df,
        read_holidays_if_needed(archive_df, data_dir),
        context=SEQUENCE_WINDOW_LENGTH,
    )


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir).select("row_id", "region", "ts", "load_mw")
