"""Test the batch jobs' external inputs, published outputs and behaviour on rerun."""

import html
import json
import re
from pathlib import Path

import pytest
from tests.outputs import read_csv_folder
from tests.tables import to_spark_df, timestamp_at
from wattloom.cli import build_parser, discover_jobs
from wattloom.plans import examples, exploration
from wattloom.sources.archive import read_archive
from wattloom.sources.feeds import valid_readings
from wattloom.sources.partitioned import read_partitioned


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def make_valid_readings(spark, *rows: tuple):
    raw_readings = [
        (reading_id, region, timestamp_at(hour), str(timestamp_at(hour)), str(load))
        for reading_id, region, hour, load in rows
    ]
    return valid_readings(to_spark_df(spark, "load_readings", raw_readings))


def test_cli_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in discover_jobs())


def test_every_chart_is_written_per_region(spark, steady, tmp_path):
    exploration.region_eda_job(spark, steady, str(tmp_path), regions=["MID", "FLAT"])
    chart_dfs = {
        chart_dir.name: read_partitioned(spark, str(chart_dir)).where("region = 'MID'")
        for chart_dir in tmp_path.iterdir()
    }
    row_counts = {name: df.count() for name, df in chart_dfs.items()}
    expected_scatter_counts = {
        f"scatter_{measure}": 390
        for measure in ("temperature", "humidity", "wind_speed")
    }
    expected_table_counts = {
        "series": 390,
        "patterns": 24 + 7 + 2,
        "histogram": 50,
        "box_statistics": 3,
    }
    assert row_counts == {
        **expected_scatter_counts,
        **expected_table_counts,
        "correlation_matrix": 324,
        "top_correlations": 10,
    }
    series_pdf = chart_dfs["series"].orderBy("position").toPandas()
    assert list(series_pdf.rolling_24) == pytest.approx(
        list(series_pdf.load_mw.rolling(24, min_periods=1).mean())
    )


def test_external_archive_logs_invalid_timestamps_and_breaks_ties_by_value(
    spark, tmp_path, caplog
):
    rows = [("A", str(timestamp_at(0)), float(load)) for load in range(9)] + [
        ("A", "noon", 20.0)
    ]
    orderings = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        spark.createDataFrame(
            input_rows, ["region", "timestamp", "load_mw"]
        ).write.parquet(f"{tmp_path}/{name}")
        orderings.append(
            read_archive(spark, "", f"{tmp_path}/{name}")
            .orderBy("ts", "row_id")
            .select("load_mw")
            .collect()
        )
    assert (
        orderings[0] == orderings[1]
        and len(orderings[0]) == 9
        and "Left out 1 rows" in caplog.text
    )
    exploration.eda_tables_job(spark, "", str(tmp_path), archive=f"{tmp_path}/forward")
    assert read_csv_folder(tmp_path / "eda_histogram")["count"].sum() == 10


def test_predictor_names_are_published_in_window_order(spark, steady, tmp_path):
    examples.flat_windows_12(spark, steady, str(tmp_path))
    names = list(read_csv_folder(tmp_path / "predictors").predictor)
    assert (len(names), names[0], names[19], names[-1]) == (
        216,
        "load_mw_t0",
        "lag_1h_t1",
        "dayofweek_cos_t11",
    )
