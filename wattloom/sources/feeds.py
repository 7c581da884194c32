"""Readers and parsers for the raw text feeds: load readings, weather observations and the holiday calendar."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from wattloom.functions.clock import hour_interval
from wattloom.functions.text import is_blank, parse_date, parse_number, parse_timestamp
from wattloom.operators.keyed import KeyedRows
from wattloom.sources.tables import WEATHER_TABLES, read_table, repartition_small_scan

READING_ORDER = ("ts", "reading_id")
LATE_AFTER_HOURS = 24


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw load feed with enough partitions to parse it on all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "load_readings"), "reading_id"
    )


def read_feed_by_region(spark: SparkSession, data_dir: str) -> KeyedRows:
    """Read the raw load feed keyed by region, for jobs that group or sort by region several times."""
    return KeyedRows.of(read_table(spark, data_dir, "load_readings"))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't re-evaluate them.

    Predicate pushdown inlines a projected expression into each filter above it, which would parse every string twice.
    A generator's output is computed only once.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add parsed ``ts`` and ``load_mw`` columns to the load feed. Unparseable values become null."""
    return with_pushdown_barrier(
        raw,
        ts=parse_timestamp(col("time_text")),
        load_mw=parse_number(col("load_text")),
    )


def validate_readings(raw: DataFrame) -> DataFrame:
    """Parse the feed and add a ``verdict`` column with each row's first validation error, or ``ok``."""
    verdict = (
        when(is_blank(col("time_text")), "missing_time")
        .when(col("ts").isNull(), "bad_time")
        .when(is_blank(col("load_text")), "missing_load")
        .when(col("load_mw").isNull(), "bad_load")
        .otherwise("ok")
    )
    return parse_readings(raw).withColumn("verdict", verdict)


def timed_readings(raw: DataFrame, *extra: str) -> DataFrame:
    """Return deduplicated readings with a valid timestamp, as ``reading_id, region, ts, load_mw`` plus ``extra``.

    Redelivered rows are exact duplicates, so ``distinct`` removes them, map-side where possible.
    """
    parsed = parse_readings(raw).where(col("ts").isNotNull())
    return parsed.select("reading_id", "region", "ts", "load_mw", *extra).distinct()


def valid_readings(raw: DataFrame, *extra: str) -> DataFrame:
    """Like :func:`timed_readings`, but also require a valid load."""
    return timed_readings(raw, *extra).where(col("load_mw").isNotNull())


def filter_parseable_readings(raw: DataFrame, *extra: str) -> DataFrame:
    """Like :func:`valid_readings`, but leave deduplication to the downstream journal, which avoids a shuffle."""
    return (
        parse_readings(raw)
        .dropna(subset=["ts", "load_mw"])
        .select("reading_id", "region", "ts", "load_mw", *extra)
    )


def is_late(after_hours: int = LATE_AFTER_HOURS) -> Column:
    return col("received_at") - col("ts") > hour_interval(after_hours)


def union_weather_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union raw weather feeds, keyed by measure, into one table of ``measure, station_id, time_text, value_text``."""
    normalised_feeds = (
        feed.select(
            lit(measure).alias("measure"),
            "station_id",
            "time_text",
            col(f"{measure}_text").alias("value_text"),
        )
        for measure, feed in feeds.items()
    )
    return reduce(DataFrame.unionByName, normalised_feeds)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the three raw weather tables."""
    return union_weather_feeds(
        {
            measure: read_table(spark, data_dir, name)
            for measure, name in WEATHER_TABLES.items()
        }
    )


def parse_weather(raw_weather: DataFrame) -> DataFrame:
    """Add parsed ``ts`` and ``value`` columns to the unioned weather feeds. Unparseable values become null."""
    return with_pushdown_barrier(
        raw_weather,
        ts=parse_timestamp(col("time_text")),
        value=parse_number(col("value_text")),
    )


def get_valid_observations(raw_weather: DataFrame) -> DataFrame:
    """Return the weather rows that have a station, a timestamp and a value. Duplicates are not removed."""
    return (
        parse_weather(raw_weather)
        .select("measure", "station_id", "ts", "value")
        .dropna()
    )


def parse_holiday_dates(calendar: DataFrame) -> DataFrame:
    """Return the distinct valid dates of a raw calendar in a ``holiday`` column.

    Four-digit years allow fewer than four million dates, so the result is always safe to broadcast.
    """
    return (
        calendar.select(parse_date(col("date_text")).alias("holiday"))
        .dropna()
        .distinct()
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_holiday_dates(read_table(spark, data_dir, "holidays"))
