"""Data quality queries for the load feed: duplicates, coverage, outages, stuck meters and outliers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.clock import (
    from_hour_index,
    to_hour_index,
    truncate_to_hour,
    month_start,
)
from wattloom.operators.columns import profile_string_columns
from wattloom.operators.distribution import outliers
from wattloom.operators.grid import (
    get_min_max,
    build_common_spans,
    add_missing_hours,
    hourly_loads,
    get_region_spans,
)
from wattloom.operators.runs import find_flat_runs, find_gap_runs
from wattloom.sources.feeds import (
    read_feed_by_region,
    is_late,
    read_feed,
    parse_readings,
    valid_readings,
)
from wattloom.sources.tables import WEATHER_TABLES, read_table, table_path
from wattloom.workspace import stage

MIN_FLAT_RUN_LENGTH = 6

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def duplicate_readings_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by region and timestamp, returning the first, last and mean load in arrival order."""
    readings = valid_readings(read_feed(spark, data_dir), "received_at")
    version = struct("received_at", "reading_id", "load_mw")
    return readings.groupBy("region", "ts").agg(
        F.min(version)["load_mw"].alias("first_load_mw"),
        F.max(version)["load_mw"].alias("last_load_mw"),
        avg("load_mw").alias("mean_load_mw"),
        count("*").alias("versions"),
        (F.min("load_mw") != F.max("load_mw")).alias("conflicting"),
    )


def hourly_grid_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all regions to one hourly grid, labelling each hour 'observed', 'gap' or 'outside' the region's history."""
    hourly = stage(hourly_loads(valid_readings(read_feed(spark, data_dir))))
    hour_index = to_hour_index(col("ts"))
    region_spans = get_region_spans(hourly).toDF("region", "first_hour", "last_hour")
    regions = read_table(spark, data_dir, "load_readings").select("region")
    spans = build_common_spans(regions, *get_min_max(hourly, hour_index)).join(
        region_spans, "region", "left"
    )
    status = (
        when(col("num_readings").isNotNull(), "observed")
        .when(hour_index.between(col("first_hour"), col("last_hour")), "gap")
        .otherwise("outside")
    )
    return add_missing_hours(hourly, spans).select(
        "region",
        "ts",
        "load_mw",
        coalesce("num_readings", lit(0)).alias("num_readings"),
        status.alias("status"),
    )


def hourly_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected and covered hours, duplicate timestamps, and off-hour and late readings per region and month."""
    observed = stage(
        read_feed_by_region(spark, data_dir).map(_aggregate_monthly_counts).union()
    )
    hour_range = observed.agg(
        to_hour_index(F.min("first")), to_hour_index(F.max("last"))
    ).first()
    first_hour, last_hour = (lit(hour).cast("bigint") for hour in hour_range)
    months = sequence(
        month_start(from_hour_index(first_hour)),
        month_start(from_hour_index(last_hour)),
        expr("INTERVAL 1 MONTH"),
    )
    expected = (
        observed.select("region").distinct().withColumn("month_start", explode(months))
    )

    start_hour, end_hour = (
        to_hour_index(add_months("month_start", offset).cast("timestamp_ntz"))
        for offset in (0, 1)
    )
    expected_hours = least(end_hour, last_hour + 1) - greatest(start_hour, first_hour)
    return (
        expected.join(observed, ["region", "month_start"], "left")
        .fillna(0)
        .select(
            "region",
            "month_start",
            expected_hours.alias("expected_hours"),
            "covered_hours",
            (col("covered_hours") / expected_hours).alias("coverage"),
            "repeated_times",
            "off_hour_readings",
            "late_readings",
        )
    )


def load_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each region's feed: runs of missing hours that gap filling would have to impute."""
    return find_gap_runs(
        read_feed_by_region(spark, data_dir).map(valid_readings).map(hourly_loads)
    )


def flat_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more equal readings (stuck meters or zeros), which inflate measured forecast accuracy."""
    return find_flat_runs(
        read_feed_by_region(spark, data_dir).map(valid_readings), MIN_FLAT_RUN_LENGTH
    )


def load_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside their region's IQR fences, with their z-scores."""
    return outliers(read_feed_by_region(spark, data_dir).map(valid_readings))


def numeric_column_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feeds' string columns to report which hold numeric values and over what range."""
    profiles = (
        profile_string_columns(spark.read.parquet(table_path(data_dir, name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("load_readings", *WEATHER_TABLES.values())
    )
    return reduce(DataFrame.unionByName, profiles)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings, timestamps and loads per region and month to detect duplicates and stuck feeds."""
    readings = parse_readings(read_feed(spark, data_dir)).where(col("ts").isNotNull())
    load = col("load_mw")
    sketch_inputs = {
        "distinct_readings": col("reading_id"),
        "distinct_times": xxhash64("ts"),
        "distinct_loads": when(load.isNotNull(), xxhash64(load + 0.0)),
    }
    return readings.groupBy("region", month_start(col("ts")).alias("month_start")).agg(
        count("*").alias("num_rows"),
        *(
            hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS)).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )


def _aggregate_monthly_counts(raw: DataFrame) -> DataFrame:
    readings = valid_readings(raw, "received_at")
    counts_by_ts = readings.groupBy("region", "ts").agg(
        count("*").alias("readings"), count_if(is_late()).alias("late")
    )
    ts, num_readings = col("ts"), col("readings")
    return counts_by_ts.groupBy("region", month_start(ts).alias("month_start")).agg(
        count_distinct(truncate_to_hour(ts)).alias("covered_hours"),
        count_if(num_readings > 1).alias("repeated_times"),
        F.sum(when(ts != truncate_to_hour(ts), num_readings)).alias(
            "off_hour_readings"
        ),
        F.sum("late").alias("late_readings"),
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
    )
