"""Data profiling: row counts, null counts, periodic patterns, samples and chart series."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    row_number,
    stddev_samp,
    struct,
    to_json,
    xxhash64,
)

from wattloom.functions.clock import to_second_index
from wattloom.functions.numeric import integer_divide
from wattloom.operators.columns import quoted
from wattloom.operators.joins import join_lookup
from wattloom.operators.series import Series

log = logging.getLogger(__name__)

_MAX_LOGGED_REGIONS = 20


def log_overview(df: DataFrame, num_rows: int = 5) -> None:
    """Log a DataFrame's schema, row count and a few sample rows."""
    log.info("Schema:\n%s", df.schema.treeString())
    log.info("Rows: %d", df.count())
    for row in df.limit(num_rows).select(to_json(struct("*"))).collect():
        log.info("Row: %s", row[0])


def warn_about_regions(regions: DataFrame, message: str) -> None:
    """Log ``message`` as a warning with the first few region names, unless ``regions`` is empty."""
    names = [
        row.region
        for row in regions.select("region")
        .distinct()
        .orderBy("region")
        .take(_MAX_LOGGED_REGIONS + 1)
    ]
    if names:
        suffix = " and more" if len(names) > _MAX_LOGGED_REGIONS else ""
        log.warning("%s: %s%s", message, ", ".join(names[:_MAX_LOGGED_REGIONS]), suffix)


def load_summary_aggregates(value_col: str = "load_mw") -> list[Column]:
    """Return aggregates for the mean, min, max and sample stddev of non-null loads, and the total row count."""
    return [
        avg(value_col).alias("avg_load"),
        F.min(value_col).alias("min_load"),
        F.max(value_col).alias("max_load"),
        stddev_samp(value_col).alias("std_load"),
        count("*").alias("num_rows"),
    ]


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in every column in a single scan, returning ``column, missing_count`` rows."""
    counts = (
        struct(
            lit(name).alias("column"),
            count_if(quoted(name).isNull()).alias("missing_count"),
        )
        for name in df.columns
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def explode_buckets(buckets: Mapping[str, Column], label_col: str) -> Column:
    """Return a generator expression that emits one ``<label_col>, bucket`` row per named bucket expression."""
    return inline(
        array(
            *(
                struct(lit(name).alias(label_col), bucket.alias("bucket"))
                for name, bucket in buckets.items()
            )
        )
    )


def aggregate_load_patterns(
    df: DataFrame, buckets: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean load and row count per ``pattern`` and ``bucket``, for all patterns in one aggregation."""
    exploded_df = df.select(*group_by, "load_mw", explode_buckets(buckets, "pattern"))
    return exploded_df.groupBy(*group_by, "pattern", "bucket").agg(
        avg("load_mw").alias("avg_load"), count("*").alias("num_rows")
    )


def aggregate_with_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per region (``scope`` 'region') and over all rows (``scope`` 'all', with an empty region)."""
    regional_df = (
        df.groupBy("region").agg(*aggregates).select(lit("region").alias("scope"), "*")
    )
    overall_df = df.agg(*aggregates).select(
        lit("all").alias("scope"), lit("").alias("region"), "*"
    )
    return regional_df.unionByName(overall_df)


def sample_by_id(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Sample rows with probability ``fraction`` by ID hash. Unlike ``sample``, this is independent of partitioning."""
    num_buckets = 2**40
    return df.where(
        pmod(xxhash64(lit(seed), id_col), lit(num_buckets)) < fraction * num_buckets
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def get_latest_rows(series: Series, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series, with ``recency_rank`` 1 for the latest."""
    rank = col("series_rows") - col("position") + 1
    latest_df = (
        series.done().where(rank <= n).withColumn("recency_rank", rank.cast("int"))
    )
    return latest_df.drop("position", "series_rows")


def downsample(readings: DataFrame, num_buckets: int) -> DataFrame:
    """Split each region's time range into equal-width buckets and summarize the non-empty ones, with min and max."""
    second = to_second_index(col("ts"))
    spans = readings.groupBy("region").agg(
        F.min(second).alias("first"), F.max(second).alias("last")
    )
    bucket = integer_divide(
        num_buckets * (second - col("first")), col("last") - col("first") + 1
    ).cast("int")
    return (
        join_lookup(readings, spans, how="inner")
        .groupBy("region", bucket.alias("bucket"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("load_mw").alias("min_load"),
            avg("load_mw").alias("avg_load"),
            F.max("load_mw").alias("max_load"),
            count("*").alias("num_rows"),
        )
    )
