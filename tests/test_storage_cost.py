"""Tests for shuffles, recomputation and partition pruning when reading and writing stored tables."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.tables import timestamp_at, write_tables
from wattloom.cli import discover_jobs
from wattloom.sources import partitioned


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written():
    """Capture the physical plan of the latest Parquet write to each directory, keyed by directory name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path.rpartition("/")[2]] = get_executed_plan(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@pytest.fixture(scope="module")
def fortnight(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("fortnight"),
        load_readings=[
            (hour, "A", timestamp_at(hour), str(timestamp_at(hour)), str(hour % 17))
            for hour in range(336)
        ],
        load_history=[
            (hour, "A", timestamp_at(hour), float(hour % 17)) for hour in range(336)
        ],
        load_corrections=[(1, "A", timestamp_at(5), timestamp_at(900), "set", 9.0)],
        forecast_log=[
            (hour, "A", "model", timestamp_at(hour), timestamp_at(hour - 1), 8.0)
            for hour in range(336)
        ],
    )


def test_latest_reading_handles_ties_and_null_region(spark, tmp_path):
    readings = [
        (timestamp_at(5), timestamp_at(3), "1"),
        (timestamp_at(6), timestamp_at(3), "2"),
        (timestamp_at(6), timestamp_at(3), "3"),
        (timestamp_at(4), timestamp_at(3), "4"),
        (timestamp_at(9), timestamp_at(2), "5"),
    ]
    input_rows = [
        (reading_id, region, arrival_ts, str(ts), load)
        for region in ("A", None)
        for reading_id, (arrival_ts, ts, load) in enumerate(readings)
    ]
    status_df = discover_jobs()["stream_region_status"](
        spark, write_tables(tmp_path, load_readings=input_rows)
    )
    rows = (
        status_df.orderBy("region")
        .select("region", "num_readings", "avg_load", "last_ts", "last_load_mw")
        .collect()
    )
    assert rows == [(region, 5, 3.0, timestamp_at(3), 3.0) for region in (None, "A")]


@pytest.mark.parametrize(
    "columns",
    [
        partitioned.MONTH_PARTITION_COLUMNS,
        ["region"],
    ],
    ids="/".join,
)
def test_partition_pruning_applies_with_many_requested_partitions(
    spark, tmp_path, columns
):
    rows = [(region, timestamp_at(0)) for region in ("0", "it's/\xc9", "BROKEN")]
    df = partitioned.with_year_month(
        spark.createDataFrame(rows, "region string, ts timestamp_ntz"), "ts"
    )
    partitioned.write_by_month(df, str(tmp_path), ["ts"])
    # Deliberately corrupt this file so that the read fails unless its partition is pruned.
    next(tmp_path.glob("region=BROKEN/*/*/*.parquet")).write_text("not Parquet")
    missing_partitions = spark.range(1, 12_000).selectExpr(
        "string(id)", "int(2000 + id % 30)", "2"
    )
    requested_partitions = (
        df.where("region != 'BROKEN'")
        .drop("ts")
        .union(missing_partitions)
        .select(*columns)
    )
    loaded_df = partitioned.read_partitioned(
        spark, str(tmp_path), df.schema, only=requested_partitions
    )
    assert sorted(loaded_df.select("region", "ts").collect()) == rows[:2]


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("stream_forecast_monitor", "daily_metrics", 14),
        ("stream_lag_features", "features", 336),
        ("stream_hourly_load", "hourly", 336),
        ("stream_next_hour_forecast", "forecasts", 169),
    ],
)
def test_stream_write_avoids_recomputation_from_range_partitioning(
    spark, fortnight, written, stream, table, rows
):
    assert discover_jobs()[stream](spark, fortnight).count() == rows
    assert "rangepartitioning" not in written[table]
