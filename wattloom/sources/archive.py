"""Readers for the hourly archive used by profiles and models: ``load_history`` or any partitioned feature table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, xxhash64

from wattloom.functions.numeric import is_finite
from wattloom.operators.columns import (
    cast_to_finite_doubles,
    find_first_column,
    find_target_column,
    quoted,
)
from wattloom.sources.feeds import read_holidays
from wattloom.sources.partitioned import read_partitioned
from wattloom.sources.tables import WEATHER, table_path

log = logging.getLogger(__name__)

TIME_COLUMNS = ("ts", "timestamp")


def read_raw_archive(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the archive as stored: the partitioned table in ``folder`` if given, otherwise ``load_history``."""
    if folder is not None:
        return read_partitioned(
            spark, folder, only=create_regions_df(spark, regions) if regions else None
        )
    history = spark.read.parquet(table_path(data_dir, "load_history"))
    return history.where(col("region").isin(list(regions))) if regions else history


def read_archive(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the archive with :func:`read_raw_archive` and standardise its schema.

    Rows without a valid timestamp are dropped. When reading from ``folder``, their count is logged.
    """
    df = standardise_schema(read_raw_archive(spark, data_dir, folder, regions))
    has_timestamp = col("ts").isNotNull()
    if folder is not None and (num_dropped := df.where(~has_timestamp).count()):
        log.warning(
            "Left out %d rows of %s whose time can't be read", num_dropped, folder
        )
    return df.where(has_timestamp)


def read_holidays_if_needed(archive: DataFrame, data_dir: str) -> DataFrame | None:
    """Read the holiday dates, or return None if the archive already has an ``is_holiday`` column."""
    return (
        None
        if "is_holiday" in archive.columns
        else read_holidays(archive.sparkSession, data_dir)
    )


def create_regions_df(spark: SparkSession, regions: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        explode(lit(sorted(set(regions))).cast("array<string>")).alias("region")
    )


def standardise_schema(df: DataFrame) -> DataFrame:
    """Conform a table to the archive schema ``row_id, region, ts, load_mw``, preserving its other columns.

    The target is the first known target column present. The target and weather columns are cast to finite doubles or
    null, even when stored as strings, and unparseable timestamps become null. A missing ``row_id`` is derived from a
    hash of the row's values, so that the order of rows with equal timestamps doesn't depend on the file layout.
    """
    time_col = find_first_column(df.columns, TIME_COLUMNS, "time column")
    if "row_id" not in df.columns:
        hashable_cols = [
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        df = df.withColumn("row_id", xxhash64(*hashable_cols))
    renamed = df.withColumnsRenamed({time_col: "ts", find_target_column(df): "load_mw"})
    typed = cast_to_finite_doubles(
        renamed, [name for name in ("load_mw", *WEATHER) if name in renamed.columns]
    )
    return typed.withColumn("ts", col("ts").try_cast("timestamp_ntz"))


def with_measures(archive: DataFrame, columns: Sequence[str] = WEATHER) -> DataFrame:
    """Cast the given columns to finite doubles, adding any missing ones as null."""
    return cast_to_finite_doubles(
        archive.withColumns(
            {name: lit(None) for name in columns if name not in archive.columns}
        ),
        columns,
    )


def latest_loads(archive: DataFrame) -> DataFrame:
    """Return the most recently delivered finite load for each region and timestamp."""
    finite_loads = archive.where(is_finite(col("load_mw")))
    return finite_loads.groupBy("region", "ts").agg(
        max_by("load_mw", "row_id").alias("load_mw")
    )
