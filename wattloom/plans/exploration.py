"""Jobs that write the source tables for the exploratory data analysis (EDA) charts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from wattloom.functions.calendar import calendar_columns
from wattloom.functions.clock import truncate_to_hour
from wattloom.operators.columns import cast_to_finite_doubles
from wattloom.operators.correlation import correlation_matrix, strongest
from wattloom.operators.distribution import (
    bin_index,
    day_type_box_statistics,
    histogram,
)
from wattloom.operators.frames import build_regression_frame
from wattloom.operators.keyed import KeyedRows
from wattloom.operators.lags import ROLLING_STEPS, rolling
from wattloom.operators.profile import (
    aggregate_load_patterns,
    load_summary_aggregates,
    log_overview,
    count_nulls,
)
from wattloom.sources.archive import (
    read_holidays_if_needed,
    read_raw_archive,
    read_archive,
    standardise_schema,
)
from wattloom.sources.sinks import create_region_writer, write_single_csv
from wattloom.sources.tables import WEATHER
from wattloom.workspace import resolve_output_folder, stage, run_concurrently

# Maps each pooled pattern table to the calendar column it groups by.
POOLED_PATTERNS = {
    "hourly_pattern": "hour",
    "daily_pattern": "day",
    "weekly_pattern": "week",
    "dow_pattern": "dow",
}
POOLED_BINS = 20
REGIONAL_BINS = 50
TOP_CORRELATIONS = 10


def eda_tables_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    archive: str | None = None,
) -> DataFrame:
    """Profile the whole archive and write seven CSV tables: summary, four patterns, histogram and missing values.

    ``archive`` names a partitioned table to profile instead of ``load_history``. Returns all seven tables in long
    format: ``report, item, measure, value``.
    """
    raw_df = read_raw_archive(spark, data_dir, archive)
    _, reports = run_concurrently(
        spark, lambda: log_overview(raw_df), lambda: build_pooled_profile(raw_df)
    )
    output_dir = resolve_output_folder(spark, output, "eda_tables_job")

    def write_report(name: str) -> None:
        write_single_csv(
            reports[name], f"{output_dir}/eda_{name}", reports[name][0].asc_nulls_last()
        )

    run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return reduce(
        DataFrame.unionByName,
        (_unpivot_report(name, report_df) for name, report_df in reports.items()),
    )


def build_pooled_profile(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return the seven profile tables by name, each keyed by its first column. The pattern tables share one scan.

    Rows with unparseable timestamps are still included, and form the null group of each pattern.
    """
    df = standardise_schema(raw_df)
    by_hour = df.groupBy(truncate_to_hour(col("ts")).alias("ts"))
    hourly_sums = by_hour.agg(
        F.sum("load_mw").alias("total"), count("load_mw").alias("n")
    )
    float_columns = [
        name for name, dtype in raw_df.dtypes if dtype in ("float", "double")
    ]
    queries = (
        df.groupBy("region").agg(*load_summary_aggregates()),
        hourly_sums,
        count_nulls(cast_to_finite_doubles(raw_df, float_columns)),
    )
    summary_df, hourly_df, null_counts = run_concurrently(
        raw_df.sparkSession, *(partial(stage, query) for query in queries)
    )

    min_load, max_load = (
        lit(bound).cast("double")
        for bound in summary_df.agg(F.min("min_load"), F.max("max_load")).first()
    )
    bin_counts = df.groupBy(
        bin_index(col("load_mw"), min_load, max_load, POOLED_BINS).alias("bin_index")
    ).count()
    calendar_df = hourly_df.withColumns(
        calendar_columns(col("ts"), *POOLED_PATTERNS.values())
    )
    avg_load = try_divide(F.sum("total"), F.sum("n")).alias("avg_load")
    patterns = {
        name: calendar_df.groupBy(column).agg(avg_load)
        for name, column in POOLED_PATTERNS.items()
    }
    return {
        "summary_per_region": summary_df,
        **patterns,
        "histogram": stage(bin_counts),
        "missing_values": null_counts,
    }


def region_eda_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    archive: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Write the EDA chart data for each region and return the hourly, weekday and monthly load patterns.

    Each chart is a Parquet table partitioned by region. Weather columns missing from the archive are skipped.
    """
    archive_df = read_archive(spark, data_dir, archive, regions)
    series, features = build_regression_frame(
        archive_df, read_holidays_if_needed(archive_df, data_dir)
    )
    smoothed_series = series.with_columns(
        {"rolling_24": rolling(series, avg("load_mw"), 1 - ROLLING_STEPS, 0)}
    )
    features_df = stage(
        smoothed_series.done().select(
            "region", "position", "ts", "rolling_24", *features
        )
    )
    output_dir = resolve_output_folder(spark, output, "region_eda_job")

    def write_chart(name: str, chart_df: DataFrame, *order_by: str) -> DataFrame:
        create_region_writer(chart_df, *order_by).parquet(f"{output_dir}/{name}")
        return chart_df

    def write_patterns() -> DataFrame:
        buckets = calendar_columns(col("ts"), "hour", "dayofweek", "month")
        return write_chart(
            "patterns",
            stage(aggregate_load_patterns(features_df, buckets, ["region"])),
            "pattern",
            "bucket",
        )

    def write_correlations() -> None:
        correlations_df = stage(correlation_matrix(features_df, features, ["region"]))
        write_chart("correlation_matrix", correlations_df, "column_a", "column_b")
        write_chart(
            "top_correlations",
            strongest(correlations_df, "load_mw", TOP_CORRELATIONS),
            "corr_rank",
        )

    def write_points(name: str, *columns: str) -> None:
        create_region_writer(
            features_df.select("region", *columns), columns[0], is_gathered=True
        ).parquet(f"{output_dir}/{name}")

    patterns_df, *_ = run_concurrently(
        spark,
        write_patterns,
        write_correlations,
        lambda: write_chart(
            "histogram",
            histogram(features_df, "load_mw", REGIONAL_BINS, ["region"]),
            "bin",
        ),
        lambda: write_chart(
            "box_statistics",
            day_type_box_statistics(KeyedRows.of(features_df), "load_mw"),
            "day_type",
        ),
        lambda: write_points("series", "position", "ts", "load_mw", "rolling_24"),
        *(
            partial(write_points, f"scatter_{name}", name, "load_mw")
            for name in WEATHER
            if name in features
        ),
    )
    return patterns_df


def _unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
    item_column, *measures = report_df.columns
    measure_structs = (
        struct(lit(m).alias("measure"), col(m).cast("double").alias("value"))
        for m in measures
    )
    label = coalesce(col(item_column).cast("string"), lit("null"))
    return report_df.select(
        lit(name).alias("report"), label.alias("item"), inline(array(*measure_structs))
    )
