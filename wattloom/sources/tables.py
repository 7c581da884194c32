"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or folder in a common data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

SCHEMAS = {
    "grid_regions": "region string, region_name string, market string, station_id bigint",
    "load_readings": (
        "reading_id bigint, region string, received_at timestamp_ntz, time_text string, load_text string, remark string"
    ),
    "load_files": "file_id bigint, region string, file_name string, received_at timestamp_ntz, csv_text string",
    "weather_temperature": "station_id bigint, time_text string, temperature_text string",
    "weather_humidity": "station_id bigint, time_text string, humidity_text string",
    "weather_wind": "station_id bigint, time_text string, wind_speed_text string",
    "holidays": "date_text string, holiday_name string, holiday_type string",
    "load_history": (
        "row_id bigint, region string, ts timestamp_ntz, "
        "load_mw double, temperature double, humidity double, wind_speed double"
    ),
    "load_corrections": (
        "correction_id bigint, region string, ts timestamp_ntz, issued_at timestamp_ntz, "
        "change_kind string, load_mw double, reason string"
    ),
    "forecast_log": (
        "forecast_id bigint, region string, model_name string, "
        "target_ts timestamp_ntz, issued_at timestamp_ntz, predicted_mw double"
    ),
}

WEATHER_TABLES = {
    "temperature": "weather_temperature",
    "humidity": "weather_humidity",
    "wind_speed": "weather_wind",
}
WEATHER = tuple(WEATHER_TABLES)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_input_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> int:
    """Return a hash of the tables' file metadata that changes whenever a file is added, removed or rewritten."""
    paths = [table_path(data_dir, name) for name in table_names]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimiser recognises as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan across all cores if it has at most half as many splits. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
