"""Readers and writers for Parquet tables partitioned as ``region=/year=/month=``."""

import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    month,
    substr,
    unhex,
    when,
    year,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from wattloom.operators.tasks import key_groups
from wattloom.settings import MAX_BROADCAST_ROWS
from wattloom.sources.tables import empty_table
from wattloom.workspace import find_existing_paths, mounted_path, touch

MONTH_PARTITION_COLUMNS = ("region", "year", "month")

# Options for writes that produce many files. On a local disk Hadoop writes a checksum file for each, which costs about
# as much as the file itself. Parquet pages carry their own checksums, and other file systems are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Monthly files are small, so vectored I/O costs more in threads and channels than it saves.
_SMALL_FILE_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}

# Column types and codecs that Arrow writes to Parquet the same way Spark does.
_ARROW_WRITABLE_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp_ntz",
}
_ARROW_CODECS = {"snappy", "gzip", "zstd"}

# Maximum number of Arrow batches per row group, which bounds memory use for large partitions.
_ROW_GROUP_BATCHES = 50

# Maximum number of partitions to list by explicit path. Above this, a wildcard listing is filtered instead.
_MAX_EXPLICIT_PARTITIONS = 10_000

# Spark lists each path in a separate task, so above this many months it is faster to list whole regions.
_MAX_EXPLICIT_MONTHS = 12

# Region codes that are safe as directory names everywhere: printable ASCII, non-empty and not Spark's null partition.
_SAFE_REGION_PATTERN = r"\A(?!~|__HIVE_DEFAULT_PARTITION__\z)[ -~]+\z"
_ENCODED_REGION_PATTERN = r"\A~(?:[0-9A-F]{2})*+\z"

# Characters that Spark escapes as %XX in partition directory names.
_SPARK_ESCAPED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def encode_region(region: Column) -> Column:
    """Encode a region as a partition value: ``~`` plus hex if a file system or Spark would alter it, else unchanged."""
    return when(region.rlike(_SAFE_REGION_PATTERN), region).otherwise(
        concat(lit("~"), F.hex(region))
    )


def decode_region(partition_value: Column) -> Column:
    """Decode a partition value produced by :func:`encode_region`."""
    is_encoded = partition_value.startswith("~") & partition_value.rlike(
        _ENCODED_REGION_PATTERN
    )
    return when(
        is_encoded, unhex(substr(partition_value, lit(2))).cast("string")
    ).otherwise(partition_value)


def with_year_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumns({"year": year(time), "month": month(time)})


def write_by_month(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    mode: str = "replace",
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write rows partitioned by ``region``, ``year`` and ``month``, sorted by ``order`` within each file.

    ``mode`` is ``replace`` to overwrite the whole table, ``replace_folders`` for a dynamic partition overwrite, or
    ``append``. Rows are range-partitioned evenly across tasks. A large table partition is therefore split over several
    tasks, but the file count is at most one per table partition plus one per task, regardless of the input layout.

    ``combine`` is applied after range partitioning. It adds no shuffle if it groups by the partition columns and
    ``order``.
    """
    save_mode, overwrite_mode = {
        "replace": ("overwrite", "static"),
        "replace_folders": ("overwrite", "dynamic"),
        "append": ("append", "static"),
    }[mode]
    sorted_df = (
        combine(rows.repartitionByRange(*MONTH_PARTITION_COLUMNS, *order))
        .withColumn("region", encode_region(col("region")))
        .sortWithinPartitions(*MONTH_PARTITION_COLUMNS, *order)
    )
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()
    is_arrow_compatible = codec in _ARROW_CODECS and all(
        dtype in _ARROW_WRITABLE_TYPES for _, dtype in sorted_df.dtypes
    )
    if (
        mode == "replace"
        and is_arrow_compatible
        and (local_path := mounted_path(rows.sparkSession, path))
    ):
        _overwrite_with_arrow(sorted_df, path, Path(local_path), codec)
        return
    (
        sorted_df.write.mode(save_mode)
        .options(partitionOverwriteMode=overwrite_mode, **NO_CHECKSUM_OPTIONS)
        # With a shared attempt ID, an append would also commit files left behind by an interrupted write.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        .partitionBy(*MONTH_PARTITION_COLUMNS)
        .parquet(path)
    )


def publish_by_month(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_by_month(rows, path, order)
    return read_partitioned(rows.sparkSession, path, rows.schema)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read a partitioned table, pruned to the values of the leading partition columns in ``only`` if given."""
    partition_paths, is_exact = (
        ([], True) if only is None else _resolve_partition_paths(spark, path, only)
    )
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if only is not None and not partition_paths and schema:
        return empty_table(spark, schema.toDDL())
    reader = spark.read.option("parquet.page.verify-checksum.enabled", "true").options(
        **_SMALL_FILE_READ_OPTIONS
    )
    if partition_paths:
        reader = reader.option("basePath", path)
    if schema is None:
        inferred_schema = reader.parquet(*partition_paths or [path]).schema
        schema = StructType(
            [
                StructField("region", StringType()) if f.name == "region" else f
                for f in inferred_schema
            ]
        )
    df = (
        reader.schema(schema)
        .parquet(*partition_paths or [path])
        .withColumn("region", decode_region(col("region")))
    )
    if only is not None and not (partition_paths and is_exact):
        df = _filter_partitions(df, only)
    return df.select(*(f"`{name}`" for name in schema.names))


def _overwrite_with_arrow(
    sorted_df: DataFrame, path: str, local_path: Path, codec: str
) -> None:
    """Overwrite a table on a mounted disk, with each task writing its sorted partitions through Arrow.

    Without its native library, Hadoop spawns a ``chmod`` process for every local directory and file, which takes several
    times as long as writing a partition. Files stay in a hidden staging directory until all tasks have succeeded.
    """
    run_id = secrets.token_hex(8)
    data_schema = sorted_df.drop(*MONTH_PARTITION_COLUMNS).schema.toNullable()
    staging_dir = local_path / f"_pending-{run_id}"
    schema = to_arrow_schema(data_schema)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for partition_key, slices in groupby(
            key_groups(batches, MONTH_PARTITION_COLUMNS), itemgetter(0)
        ):
            partition_dir = staging_dir.joinpath(
                *(
                    f"{name}={_escape_partition_value(value)}"
                    for name, value in partition_key.items()
                )
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".attempt-{task_context.taskAttemptId()}"
            with pq.ParquetWriter(
                temp_path, schema, compression=codec, write_page_checksum=True
            ) as parquet_writer:
                while row_group := [
                    batch.select(schema.names)
                    for _, batch in islice(slices, _ROW_GROUP_BATCHES)
                ]:
                    table = pa.Table.from_batches(row_group)
                    parquet_writer.write_table(
                        table if table.schema == schema else table.cast(schema)
                    )
            # Every attempt of a task uses the same final file name, so retries can't duplicate rows.
            temp_path.replace(
                partition_dir
                / f"part-{task_context.partitionId():05d}-{run_id}.{codec}.parquet"
            )
        yield from ()

    # mapInArrow returns no rows. The Spark write only clears the existing table and triggers the tasks.
    writer = (
        sorted_df.mapInArrow(write_batches, sorted_df.schema)
        .write.mode("overwrite")
        .partitionBy(*MONTH_PARTITION_COLUMNS)
    )
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    writer.options(partitionOverwriteMode="static", **no_marker_options).parquet(path)
    if staging_dir.exists():
        for region_dir in list(staging_dir.iterdir()):
            region_dir.rename(local_path / region_dir.name)
        staging_dir.rmdir()
    touch(sorted_df.sparkSession, f"{path}/_SUCCESS")
    sorted_df.sparkSession.catalog.refreshByPath(path)


def _escape_partition_value(value: str | int | None) -> str:
    """Escape a value the way Spark does in partition directory names."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return _SPARK_ESCAPED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _filter_partitions(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the rows of the ``wanted`` partitions. Prefer a filter, which allows partition pruning, over a join."""
    key_expr = f"concat_ws('/', {', '.join(['hex(region)', *wanted.columns[1:]])})"
    limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    keys = wanted.dropna().distinct().selectExpr(key_expr).take(limit + 1)
    if len(keys) > limit:
        return df.join(wanted.distinct(), wanted.columns, "left_semi")
    return df.where(
        f"{key_expr} IN ({', '.join(repr(key) for (key,) in keys) or 'NULL'})"
    )


def _resolve_partition_paths(
    spark: SparkSession, path: str, wanted: DataFrame
) -> tuple[list[str], bool]:
    """Return the existing paths that cover the ``wanted`` partitions, and whether the match is exact.

    When there are too many regions to list explicitly, they may still share only a few months. Globbing those months
    avoids listing the rest of the history.
    """
    subpath = concat(
        lit(""), *(format_string(f"/{name}=%d", name) for name in wanted.columns[1:])
    )
    partitions = (
        wanted.dropna()
        .distinct()
        .select("region", encode_region(col("region")), subpath.alias("below"))
    )
    if (
        len(partition_rows := partitions.take(_MAX_EXPLICIT_PARTITIONS + 1))
        > _MAX_EXPLICIT_PARTITIONS
    ):
        month_globs = [
            f"region=*{suffix}"
            for (suffix,) in partitions.select("below").distinct().collect()
        ]
        return (
            find_existing_paths(
                spark,
                path,
                (
                    month_globs
                    if len(month_globs) <= _MAX_EXPLICIT_MONTHS
                    else ["region=*"]
                ),
            ),
            False,
        )
    patterns = {
        f"region={name}{suffix}"
        for code, encoded_code, suffix in partition_rows
        for name in _get_region_globs(code, encoded_code)
    }
    return find_existing_paths(spark, path, sorted(patterns)), True


def _get_region_globs(code: str, encoded_code: str) -> set[str]:
    """Return glob patterns for a region's partition directory as written by this library, plain Spark or Arrow."""
    names = (
        {encoded_code, code}
        if code and not code.startswith(("~", "__"))
        else {encoded_code}
    )
    return {_escape_partition_value(name).replace("}", r"\}") for name in names} | {
        quote(name, safe="") for name in names
    }
