"""Test operators and options not covered by job result tests, and query plan properties needed for scalability."""

import math
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, last, lit, row_number

from tests.comparison import assert_same_rows
from tests.tables import EDGE_CASE_CODES, timestamp_at
from wattloom.functions.numeric import finite_or_default, safe_round
from wattloom.operators.columns import (
    coerce_numeric,
    get_numeric_features,
    find_target_column,
)
from wattloom.operators.fill import fill_backward, fill_forward
from wattloom.operators.frames import build_sequence_frame
from wattloom.operators.grid import align_to_hourly_grid
from wattloom.operators.joins import join_lookup, salt_skewed_groups, salted_join
from wattloom.operators.lags import with_row_lags
from wattloom.operators.series import Series
from wattloom.operators.windows import build_sliding_windows
from wattloom.plans.preparation import load_fill_forward_backward
from wattloom.plans.quality import load_gap_runs, load_outlier_readings
from wattloom.sources.archive import read_archive, create_regions_df, standardise_schema
from wattloom.sources.partitioned import (
    read_partitioned,
    with_year_month,
    write_by_month,
)
from wattloom.workspace import get_shared_folder, stage


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sparse(cramped):
    """Return a long, mostly null series in which half the rows share one time value, plus a short series."""
    rows = [
        ("HOT", min(n, 1500), n, float(n) if n in (700, 701, 2100) else None)
        for n in range(3000)
    ]
    rows += [("SHORT", 0, 0, None), ("SHORT", 1, 1, 5.0), ("SHORT", 2, 2, None)]
    return stage(
        cramped.createDataFrame(rows, "region string, time int, id int, value double")
    )


def test_series_split_into_blocks_matches_single_window(sparse):
    fill_columns = {"forward": col("value"), "backward": col("value")}
    series = Series.of(sparse, ["time", "id"], margin=3).with_columns(fill_columns)
    result = fill_backward(
        fill_forward(series, "forward"), "backward"
    ).with_running_sum("sum", col("id"))
    result = result.with_totals({"most": F.max("value")})
    result = result.with_columns({"earlier": lag("forward", 3).over(series.window)})

    region_window = Window.partitionBy("region")
    expected_df = sparse.withColumns(
        {
            "position": row_number().over(region_window.orderBy("id")).cast("bigint"),
            "series_rows": count("*").over(region_window),
            "forward": last("value", True).over(region_window.orderBy("id")),
            "backward": last("value", True).over(region_window.orderBy(desc("id"))),
            "sum": F.sum("id").over(region_window.orderBy("id")),
            "most": F.max("value").over(region_window),
        }
    )
    assert_same_rows(
        result.done(),
        expected_df.withColumn(
            "earlier", lag("forward", 3).over(region_window.orderBy("id"))
        ),
    )


def test_block_size_is_bounded_with_tied_timestamps(sparse):
    series = Series.of(sparse, ["time", "id"], margin=3)
    block_sizes = series.blocks(3).groupBy("region", "block").count().toPandas()
    assert (
        len(block_sizes) == 31
        and block_sizes["count"].max() == series.block_rows + 3 == 103
    )


def test_frame_split_into_blocks_is_scanned_and_shuffled_once(small_tasks, steady):
    plan = get_executed_plan(
        build_sequence_frame(read_archive(small_tasks, steady), None).rows.long
    )
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert (
        sum("FileScan" in line and "row_id" in line for line in plan.splitlines()) == 1
    )


def test_filtered_series_can_be_renumbered(sparse):
    non_null = (
        Series.of(sparse, ["id"]).by_key().map(lambda df: df.dropna(subset="value"))
    )
    renumbered_df = (
        Series.of(non_null, ["id"]).done().select("id", "position", "series_rows")
    )
    assert sorted(renumbered_df.collect()) == [
        (1, 1, 1),
        (700, 1, 3),
        (701, 2, 3),
        (2100, 3, 3),
    ]


def test_lag_beyond_margin_raises(sparse):
    with pytest.raises(ValueError, match="margin"):
        with_row_lags(Series.of(sparse, ["id"], margin=3), "value")


@pytest.mark.parametrize(
    ("rows", "windows"), [(3, []), (4, []), (6, [([0, 1, 2], 4), ([1, 2, 3], 5)])]
)
def test_sliding_windows_end_one_horizon_before_target(spark, rows, windows):
    series = Series.of(
        spark.range(rows).withColumn("region", lit("A")), ["id"], margin=4
    )
    assert (
        sorted(
            build_sliding_windows(series, ["id"], 3, horizon=2, flat=True)
            .select("inputs", "id")
            .collect()
        )
        == windows
    )


@pytest.mark.parametrize(
    ("fill", "on_repeat", "loads"),
    [
        (0.0, "keep", [1.0, 3.0, 0.0, 5.0]),
        (None, "mean", [2.0, None, 5.0]),
        (-1.0, "first", [1.0, -1.0, 5.0]),
    ],
)
def test_hourly_grid_options_for_gaps_and_duplicates(spark, fill, on_repeat, loads):
    rows = [
        ("A", timestamp_at(0.25), 3.0),
        ("A", timestamp_at(0.25), 1.0),
        ("A", timestamp_at(1), 99.0),
        ("A", timestamp_at(2.25), 5.0),
    ]
    readings_df = spark.createDataFrame(
        rows, "region string, ts timestamp_ntz, load_mw double"
    )
    grid_df, num_steps = align_to_hourly_grid(readings_df, fill, on_repeat)
    assert (
        num_steps == 3
        and [row.load_mw for row in grid_df.orderBy("ts", "load_mw").collect()] == loads
    )


def test_string_columns_are_coerced_only_if_they_contain_numbers(spark):
    df = spark.createDataFrame(
        [("7", "9.5", "a", 1), ("8", "x", "b", 2)], ["region", "value", "note", "n"]
    )
    coerced_df = coerce_numeric(df, keep=["region"])
    assert coerced_df.orderBy("n").collect() == [
        ("7", 9.5, "a", 1),
        ("8", None, "b", 2),
    ]
    assert get_numeric_features(coerced_df, find_target_column(coerced_df)) == ["n"]


def test_target_column_is_first_matching_candidate(spark):
    rows = [("A", str(timestamp_at(0)), "1", "2"), ("A", "noon", "3", "4")]
    df = spark.createDataFrame(rows, ["region", "timestamp", "value", "load_scaled"])
    assert standardise_schema(df).select("ts", "load_mw").collect() == [
        (timestamp_at(0), 2.0),
        (None, 4.0),
    ]
    with pytest.raises(ValueError, match="no target column"):
        standardise_schema(df.drop("value", "load_scaled"))


def test_non_finite_values_and_unparseable_strings_do_not_raise(spark):
    finite_cols = [
        finite_or_default(lit(value), 0.0)
        for value in (math.nan, math.inf, -math.inf, -2.5)
    ]
    rounded_cols = [safe_round(lit(text)) for text in ("3.14159", "n/a")]
    assert spark.range(1).select(*finite_cols, *rounded_cols).first() == (
        0.0,
        0.0,
        0.0,
        -2.5,
        "3.14",
        "n/a",
    )


def test_lookup_is_broadcast_only_below_threshold(cramped):
    df = cramped.range(100).select("id", (col("id") % 5).alias("region"))
    for lookup_size, is_broadcast in ((2, True), (3, False)):
        joined_df = join_lookup(
            df,
            cramped.range(lookup_size).select(
                col("id").alias("region"), lit(1).alias("fact")
            ),
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.agg(count("*"), count("fact")).first() == (
            100,
            20 * lookup_size,
        )


@pytest.mark.parametrize(
    ("key", "is_salted"),
    [("id % 300", False), ("if(id < 1000, 0, nullif(id % 300, 1))", True)],
)
def test_join_is_salted_only_if_key_is_skewed(cramped, key, is_salted):
    left_df = cramped.range(3000).selectExpr(f"{key} AS region", "id")
    right_df = cramped.range(200).selectExpr("id AS region", "-id AS fact")
    joined_df = salted_join(left_df, right_df, ["region"], "left")
    assert ("_salt" in get_executed_plan(joined_df)) == is_salted
    assert_same_rows(joined_df, left_df.join(right_df, "region", "left"))


def test_only_skewed_groups_are_salted(cramped):
    df = cramped.range(3000).selectExpr(
        "id", "CASE WHEN id < 10 THEN 'calm' WHEN id < 2010 THEN 'hot' END AS region"
    )
    salted_df, replicated_df = salt_skewed_groups(
        df, create_regions_df(cramped, ["calm", "hot", "idle"]), ["region"]
    )
    assert dict(replicated_df.groupBy("region").count().collect()) == {
        "calm": 1,
        "hot": 5,
        "idle": 1,
    }
    assert (
        salted_df.groupBy("region", "_salt").count().agg(F.max("count")).first()[0]
        < 500
    )
    assert salted_df.join(replicated_df, ["region", "_salt"]).count() == 2010


def test_only_requested_partitions_are_read(spark, tmp_path):
    codes = (*EDGE_CASE_CODES, "*", "{a,b}", "[x]\\", "^:#")
    df = spark.createDataFrame(
        [(code, timestamp_at(0)) for code in (*codes, "BROKEN")],
        "region string, ts timestamp_ntz",
    )
    write_by_month(with_year_month(df, "ts"), str(tmp_path), ["ts"])
    # Deliberately corrupt this file so that the read fails unless its partition is pruned.
    next(tmp_path.glob("region=BROKEN/*/*/*.parquet")).write_text("not Parquet")
    loaded_df = read_partitioned(
        spark, str(tmp_path), only=create_regions_df(spark, [*codes, "ABSENT"])
    )
    assert sorted(loaded_df.select("region", "ts").collect()) == sorted(
        (code, timestamp_at(0)) for code in codes
    )
    assert len(loaded_df.inputFiles()) == len(codes)
    assert not read_partitioned(
        spark, str(tmp_path), loaded_df.schema, create_regions_df(spark, ["ABSENT"])
    ).inputFiles()


def test_prunes_by_month_when_too_many_partitions_to_list(spark, tmp_path):
    rows = [
        ("0", timestamp_at(0)),
        ("other", timestamp_at(0)),
        ("0", timestamp_at(500)),
    ]
    df = with_year_month(
        spark.createDataFrame(rows, "region string, ts timestamp_ntz"), "ts"
    )
    write_by_month(df, str(tmp_path), ["ts"])
    # Deliberately corrupt this file so that the read fails unless its partition is pruned.
    next(tmp_path.glob("region=0/*/month=3/*.parquet")).write_text("not Parquet")
    partitions_df = spark.range(20_000).selectExpr(
        "string(id) AS region", "2024 AS year", "2 AS month"
    )
    loaded_df = read_partitioned(spark, str(tmp_path), df.schema, only=partitions_df)
    assert loaded_df.collect() == [("0", timestamp_at(0), 2024, 2)] and all(
        "month=2" in file for file in loaded_df.inputFiles()
    )


@pytest.mark.parametrize(
    "job", [load_gap_runs, load_fill_forward_backward, load_outlier_readings]
)
def test_short_series_are_shuffled_and_sorted_once(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    """Use a stub session to simulate running on a cluster."""
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
