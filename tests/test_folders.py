"""Test the storage footprint of output tables: partition directories, file counts and data copies."""

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.outputs import list_data_files
from tests.tables import timestamp_at, write_tables
from wattloom.cli import discover_jobs
from wattloom.functions.clock import hour_interval
from wattloom.settings import get_shuffle_partitions
from wattloom.sources.partitioned import (
    read_partitioned,
    with_year_month,
    write_by_month,
)
from wattloom.sources.sinks import create_region_writer


@pytest.fixture(scope="module")
def scattered(spark):
    """Return shuffled rows for 20 regions plus a skewed one, in a session where AQE sees every partition as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    region_col = when(col("id") % 40 < 20, (col("id") % 40).cast("string")).otherwise(
        "HOT"
    )
    ts_col = lit("2024-01-01").cast("timestamp_ntz") + hour_interval(expr("id div 40"))
    return (
        session.range(0, 20_000, 1, 8)
        .select(region_col.alias("region"), ts_col.alias("ts"), "id")
        .repartition(8, "id")
    )


def write_two_year_dataset(base_dir):
    readings = [
        (day, "A", timestamp_at(24 * day), str(timestamp_at(24 * day)), "10")
        for day in range(730)
    ]
    history = [(day, "A", timestamp_at(24 * day), 10.0) for day in range(730)]
    return write_tables(base_dir / "data", load_readings=readings, load_history=history)


def test_large_shuffle_partitions_do_not_inflate_file_count(scattered, tmp_path):
    spark = scattered.sparkSession
    write_by_month(with_year_month(scattered, "ts"), str(tmp_path), ["ts"])
    assert len(list_data_files(tmp_path)) < 21 + get_shuffle_partitions(spark)
    assert len(list_data_files(tmp_path / "region=HOT")) > 2
    assert sorted(
        row.id for row in read_partitioned(spark, str(tmp_path)).collect()
    ) == list(range(20_000))


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("stream_weather_join", "joined", 730),
        ("stream_region_status", "readings", 1),
        ("stream_forecast_monitor", "actuals", 0),
        ("stream_lag_features", "features", 730),
        ("stream_hourly_load", "hourly", 730),
        ("stream_next_hour_forecast", "readings", 0),
    ],
)
def test_stream_writes_long_backlog_to_few_files(spark, tmp_path, stream, table, rows):
    assert (
        discover_jobs()[stream](
            spark, write_two_year_dataset(tmp_path), f"{tmp_path}/out"
        ).count()
        == rows
    )
    assert 8 <= len(list_data_files(tmp_path / "out" / table)) <= 10


@pytest.fixture(scope="module")
def scattered_tables(scattered, tmp_path_factory):
    rows = scattered.collect()
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        load_readings=[
            (row_id, region, ts, str(ts), "10") for region, ts, row_id in rows
        ],
        load_history=[(row_id, region, ts, 10.0) for region, ts, row_id in rows],
    )


@pytest.mark.parametrize("mode", ["replace", "replace_folders", "append"])
def test_month_partition_contains_only_data_files(spark, tmp_path, mode):
    df = spark.createDataFrame(
        [("A", timestamp_at(0))], "region string, ts timestamp_ntz"
    )
    write_by_month(with_year_month(df, "ts"), str(tmp_path), ["ts"], mode)
    assert [
        file.suffix for file in (tmp_path / "region=A/year=2024/month=2").iterdir()
    ] == [".parquet"]


def test_region_partition_contains_only_data_files(spark, tmp_path):
    create_region_writer(
        spark.createDataFrame([("A", 1)], "region string, bin int"), "bin"
    ).parquet(str(tmp_path))
    assert [file.suffix for file in (tmp_path / "region=A").iterdir()] == [".parquet"]
