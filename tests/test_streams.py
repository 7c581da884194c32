"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and batch replay."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import HOUR, LAG_HOURS, fit_lag_models, query_loads_by_region
from tests.comparison import assert_same_rows
from tests.outputs import list_data_files, get_parent_dirs
from tests.tables import to_arrow_table, timestamp_at, make_edge_case_tables
from wattloom import workspace
from wattloom.cli import discover_jobs
from wattloom.settings import CELL_BUCKETS, CELL_DAYS, STREAM_MAX_FILES
from wattloom.sources.tables import table_path
from wattloom.streaming.loads import (
    read_status,
    stream_hourly_load,
    stream_lag_features,
    stream_region_status,
)

STREAMING_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]
STATIC_TABLES = ("grid_regions", "load_history")


def append_input_file(data_dir: Path, table: str, rows: list) -> None:
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table_dir / ".incomplete")
    (table_dir / ".incomplete").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def delete_last_commit(output: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Yield futures of each stream's final table and output path, with edge-case data sent in three random batches."""
    session = spark.newSession()
    session.conf.set(STREAM_MAX_FILES.key, "1")
    tables = {
        name: Random(5).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }

    def run_with_restart(name, base_dir):
        data_dir = base_dir / "data"
        output = base_dir / "out"
        for batch_index in range(3):
            for table, rows in tables.items():
                if batch_index == 0 or table not in STATIC_TABLES:
                    append_input_file(
                        data_dir,
                        table,
                        rows if table in STATIC_TABLES else rows[batch_index::3],
                    )
            if batch_index == 0:
                discover_jobs()[name](session, str(data_dir), str(output))
                delete_last_commit(output)
        return (
            discover_jobs()[name](session, str(data_dir), str(output)).toArrow(),
            output,
        )

    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


def test_streaming_forecasts_match_brute_force(interrupted, awkward):
    expected = {}
    loads_by_region = query_loads_by_region("settled_loads", awkward)
    for region, model in fit_lag_models(awkward).items():
        for ts in loads_by_region[region]:
            inputs = [
                loads_by_region[region].get(ts + HOUR - lag * HOUR) for lag in LAG_HOURS
            ]
            if None not in inputs:
                (expected[region, ts + HOUR],) = model([inputs])
    rows = interrupted["stream_next_hour_forecast"].result()[0].to_pylist()
    assert len(rows) == len(expected) > 100
    actual = {(row["region"], row["forecast_ts"]): row["predicted_mw"] for row in rows}
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("stream", "table", "days", "cells"),
    [
        (stream_hourly_load, "hourly", 1, 1),
        (stream_lag_features, "features", 1, 3),
        (stream_lag_features, "features", 7, 2),
    ],
)
def test_late_reading_rewrites_only_affected_partitions(
    spark, tmp_path, stream, table, days, cells
):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    output = tmp_path / "out"
    session.conf.set(CELL_DAYS.key, days)
    session.conf.set(CELL_BUCKETS.key, 64)
    indexed_keys = enumerate(
        (region, timestamp_at(hour)) for region in "ABC" for hour in range(0, 480, 12)
    )
    append_input_file(
        data_dir,
        "load_readings",
        [
            (reading_id, region, ts, str(ts), "10")
            for reading_id, (region, ts) in indexed_keys
        ],
    )
    stream(session, str(data_dir), str(output))
    table_files = list_data_files(output / table)
    journal_files = list_data_files(output / "readings")

    append_input_file(
        data_dir,
        "load_readings",
        [(5000, "A", timestamp_at(241), str(timestamp_at(240)), "99")],
    )
    updated_df = stream(spark, str(data_dir), str(output))
    rewritten_partitions = get_parent_dirs(
        list_data_files(output / table) ^ table_files
    )
    assert len(get_parent_dirs(table_files)) == 3 * {1: 20, 7: 4}[days]
    assert (
        len(rewritten_partitions) == cells
        and len({Path(partition_dir).name for partition_dir in rewritten_partitions})
        == 1
    )
    assert (
        len(list_data_files(output / "readings") - journal_files)
        == len(journal_files - list_data_files(output / "readings"))
        == 1
    )
    assert_same_rows(updated_df, stream(spark, str(data_dir)))


def test_failed_publish_preserves_previous_status(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "out")
    append_input_file(
        data_dir,
        "load_readings",
        [(1, "A", timestamp_at(0), str(timestamp_at(0)), "10")],
    )
    initial_status = stream_region_status(spark, str(data_dir), output).collect()
    append_input_file(
        data_dir,
        "load_readings",
        [
            (1, "A", timestamp_at(0), str(timestamp_at(0)), "10"),
            (2, "A", timestamp_at(1), str(timestamp_at(1)), "30"),
        ],
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(workspace, "touch", lambda *_: 1 / 0)
        stream_region_status(spark, str(data_dir), output)
    assert read_status(spark, output).collect() == initial_status
    resumed_df = stream_region_status(spark, str(data_dir), output)
    assert resumed_df.select("num_readings", "avg_load").collect() == [(2, 20.0)]
