"""Readers for the CSV exports regions send to backfill gaps, parsed by column position from a table or a folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    posexplode,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from wattloom.functions.text import (
    extract_csv_field,
    split_csv_lines,
    has_csv_field,
    parse_number,
    parse_timestamp,
)
from wattloom.operators.joins import join_lookup
from wattloom.sources.feeds import with_pushdown_barrier
from wattloom.sources.lines import file_path, numbered_lines
from wattloom.sources.tables import repartition_small_scan

_FILE_COLUMNS = ("file_id", "region", "file_name", "received_at")

# Export file names follow the pattern <region>[_<date>][_hourly].csv.
_REGION_IN_FILE_NAME = (
    r"(?s)\A(.*?)(?:_[0-9]{4}-[0-9]{2}-[0-9]{2})?(?:_hourly)?(?:\.(?i:csv))?\z"
)


@dataclass(frozen=True)
class ParsedExports:
    """The result of parsing a set of exports. Both DataFrames start with the file's ID, region, name and arrival time.

    ``rows`` has ``line_no``, ``ts`` and ``load_mw`` for each line after the header. ``rejected`` has the ``reason`` for
    each file that was skipped because it lacks a header with at least two columns.
    """

    rows: DataFrame
    rejected: DataFrame


def parse_exports_table(files: DataFrame) -> ParsedExports:
    """Parse the exports in a table like ``load_files``, which stores each file's contents in ``csv_text``."""
    lines = col("lines")
    reason = when(lines.isNull(), "no_content").otherwise(_header_error(get(lines, 0)))

    def with_lines(df: DataFrame) -> DataFrame:
        return with_pushdown_barrier(df, lines=split_csv_lines(col("csv_text")))

    valid_files = with_lines(repartition_small_scan(files, "file_id")).where(
        reason.isNull()
    )
    valid_lines = valid_files.select(
        *_FILE_COLUMNS, posexplode(lines).alias("line_no", "line")
    )
    return ParsedExports(
        _parse_lines(valid_lines),
        with_lines(files)
        .select(*_FILE_COLUMNS, reason.alias("reason"))
        .dropna(subset="reason"),
    )


def read_exports_folder(spark: SparkSession, folder: str) -> ParsedExports:
    """Read the exports under a folder, taking the region from each file name. Large files are split across tasks."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
    lines = numbered_lines(spark.read.text(folder, lineSep="\n", **options))
    file_name = substring_index("path", "/", -1)
    files = spark.read.load(folder, "binaryFile", **options).select(
        file_path(),
        xxhash64("path").alias("file_id"),
        regexp_extract(file_name, _REGION_IN_FILE_NAME, 1).alias("region"),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )
    with_header = files.join(lines.where(col("line_no") == 0), "path", "left")
    validated_files = with_header.select(
        *files.columns, _header_error(col("line")).alias("reason")
    )
    valid_lines = join_lookup(
        lines, validated_files.where(col("reason").isNull()), ["path"], "inner"
    )
    return ParsedExports(
        _parse_lines(valid_lines), validated_files.drop("path").dropna(subset="reason")
    )


def _header_error(header: Column) -> Column:
    return when(header.isNull(), "no_lines").when(
        ~has_csv_field(header, 1), "fewer_than_two_columns"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.where(col("line_no") > 0)
    fields = with_pushdown_barrier(
        data_lines,
        time_text=extract_csv_field(col("line"), 0),
        load_text=extract_csv_field(col("line"), 1),
    )
    parsed = with_pushdown_barrier(
        fields,
        ts=parse_timestamp(col("time_text")),
        load_mw=parse_number(col("load_text")),
    )
    return parsed.select(*_FILE_COLUMNS, col("line_no").cast("int"), "ts", "load_mw")
