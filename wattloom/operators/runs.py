"""Gaps-and-islands detection in a series: outages and runs of a repeated value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, min_by

from wattloom.functions.clock import hour_interval, interval_to_hours
from wattloom.operators.keyed import KeyedRows
from wattloom.operators.series import Series


def find_gap_runs(hourly: KeyedRows) -> DataFrame:
    """Return one row per run of missing hours within a region, with the loads before and after the gap."""
    series = Series.of(hourly, ["ts"], margin=1)
    lag_cols = {
        "ts_before": lag("ts").over(series.window),
        "load_before_mw": lag("load_mw").over(series.window),
    }
    lagged_df = series.with_columns(lag_cols).done()
    gaps = lagged_df.select(
        "region",
        (col("ts_before") + hour_interval(1)).alias("gap_start"),
        (col("ts") - hour_interval(1)).alias("gap_end"),
        (interval_to_hours(col("ts") - col("ts_before")) - 1).alias("missing_hours"),
        "load_before_mw",
        col("load_mw").alias("load_after_mw"),
    )
    return gaps.where(col("missing_hours") > 0)


def find_flat_runs(readings: KeyedRows, min_length: int) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive readings with the same load."""
    series = Series.of(readings, ["ts", "reading_id"], margin=1)
    load = col("load_mw")
    # ``lead`` is null on the last row of a block, so that row is never flagged as the end of a run.
    boundary_flags = {
        "starts": ~load.eqNullSafe(lag(load).over(series.window)),
        "ends": coalesce(load != lead(load).over(series.window), lit(False)),
    }
    with_run_id = (
        series.with_columns(boundary_flags)
        .with_running_sum("run", col("starts").cast("bigint"))
        .done()
    )
    if min_length > 1:
        with_run_id = with_run_id.where(~(col("starts") & col("ends")))
    runs = with_run_id.groupBy("region", "run").agg(
        min_by("reading_id", "position").alias("first_reading_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("num_readings"),
        (F.min(load) + 0.0).alias("load_mw"),
    )
    long_runs = runs.where(col("num_readings") >= min_length)
    return long_runs.select(
        "first_reading_id", "region", "start_ts", "end_ts", "num_readings", "load_mw"
    )
