"""Enrich load rows with holiday, station, market and weather data. Enrichment never adds or removes rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    broadcast,
    col,
    count,
    last,
    lit,
    when,
)

from wattloom.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_to_hour,
    to_second_index,
)
from wattloom.functions.numeric import integer_divide
from wattloom.operators.joins import join_lookup, salt_skewed_groups
from wattloom.operators.lags import assign_time_blocks
from wattloom.sources.tables import WEATHER


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Add ``is_holiday`` as 0 or 1. ``holidays`` holds distinct dates, so it is small enough to broadcast."""
    joined_df = df.join(
        broadcast(holidays), col(time_col).cast("date") == col("holiday"), "left"
    )
    return joined_df.withColumn(
        "is_holiday", col("holiday").isNotNull().cast("int")
    ).drop("holiday")


def with_region_attributes(
    df: DataFrame, regions: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given columns from the region lookup table. Unmatched regions get nulls."""
    return join_lookup(df, regions.select("region", *attributes))


def aggregate_hourly_weather(observations: DataFrame) -> DataFrame:
    """Return each measure's mean and the ``observations`` count per station and hour (``ts``)."""
    by_hour = observations.groupBy(
        "station_id", truncate_to_hour(col("ts")).alias("ts")
    )
    return by_hour.agg(*_measure_means(), count("*").alias("observations"))


def with_hourly_weather(
    hourly_df: DataFrame, observations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add the mean weather at the region's station for the hour ``ts``."""
    weather = aggregate_hourly_weather(observations).drop("observations")
    with_station = with_region_attributes(hourly_df, regions, "station_id")
    return with_station.join(weather, ["station_id", "ts"], "left").drop("station_id")


def with_asof_weather(
    df: DataFrame, observations: DataFrame, regions: DataFrame, max_hours: int = 3
) -> DataFrame:
    """As-of join each measure's latest value at the region's station, at most ``max_hours`` old at ``ts``.

    The rows are unioned with their station's observations, and values are forward-filled within one-day blocks.
    The cost is linear in both inputs, whereas a range join would scale with their product.
    """
    second = col("_second")
    max_age = max_hours * SECONDS_PER_HOUR
    with_station = with_region_attributes(df, regions, "station_id")
    weather = observations.groupBy("station_id", "ts").agg(*_measure_means())
    with_station, weather = (
        table.withColumn("_second", to_second_index(col("ts")))
        for table in (with_station, weather)
    )
    salted_df, salted_weather = salt_skewed_groups(
        with_station.withColumns(
            {"_block": integer_divide(second, SECONDS_PER_DAY), "_is_asked": lit(True)}
        ),
        assign_time_blocks(weather, second, SECONDS_PER_DAY, max_age),
        ["station_id", "_block"],
    )
    block_window = Window.partitionBy("station_id", "_block", "_salt")
    running_window = block_window.orderBy(
        second, asc_nulls_first("_is_asked")
    ).rowsBetween(Window.unboundedPreceding, 0)

    def asof_value(measure: str) -> Column:
        observed_at = F.max(when(col(measure).isNotNull(), second)).over(running_window)
        return when(
            second - observed_at <= max_age,
            last(measure, ignorenulls=True).over(running_window),
        )

    filled_df = salted_df.unionByName(
        salted_weather, allowMissingColumns=True
    ).withColumns({m: asof_value(m) for m in WEATHER})
    return filled_df.where("_is_asked").select(*df.columns, *WEATHER)


def _measure_means() -> list[Column]:
    return [
        avg(when(col("measure") == measure, col("value"))).alias(measure)
        for measure in WEATHER
    ]
