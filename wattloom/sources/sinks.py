"""Writers for result tables. Each overwrites any existing output at its path."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from wattloom.operators.tasks import repartition_for_compute
from wattloom.sources.partitioned import NO_CHECKSUM_OPTIONS, encode_region
from wattloom.workspace import is_nonempty_file, touch


@dataclass(frozen=True)
class StagedOverwrite:
    """A crash-safe overwrite of table partitions with rows computed from those same partitions.

    The rows are fully staged at ``pending`` before ``write`` copies them to the table. A marker is set during that
    write, so the next run can recover from the staged copy.
    """

    spark: SparkSession
    pending: str
    schema: str
    write: Callable[[DataFrame], None]

    def apply(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.pending)
        touch(self.spark, self._marker, b"waiting")
        self.finish()

    def finish(self) -> None:
        """Complete any pending overwrite. Call this before reading the table to compute the next one."""
        if is_nonempty_file(self.spark, self._marker):
            self.write(self.spark.read.schema(self.schema).parquet(self.pending))
            touch(self.spark, self._marker)

    @property
    def _marker(self) -> str:
        return f"{self.pending}/_STATE"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV table with a header in each of its files."""
    save_as_csv(df.write.mode("overwrite"), path)


def write_single_csv(summary: DataFrame, path: str, *sort_cols: Column | str) -> None:
    """Write an aggregated table as a single sorted CSV file with a header, for manual review or spreadsheets."""
    write_csv(summary.repartition(1).sortWithinPartitions(*sort_cols), path)


def create_region_writer(
    df: DataFrame, *sort_cols: Column | str, is_gathered: bool = False
) -> DataFrameWriter:
    """Create a writer that partitions output as ``region=<code>`` and sorts each file by ``sort_cols``.

    A summary has a bounded number of rows per region and its write cost depends on the file count, so regions are
    distributed evenly across tasks. Set ``is_gathered`` to skip that shuffle when the data is already partitioned by
    region or by block, as a series is.
    """
    partitioned_df = df if is_gathered else repartition_for_compute(df, "region")
    encoded_df = partitioned_df.withColumn("region", encode_region(col("region")))
    writer = encoded_df.sortWithinPartitions("region", *sort_cols).write.partitionBy(
        "region"
    )
    return writer.mode("overwrite").options(
        partitionOverwriteMode="static", **NO_CHECKSUM_OPTIONS
    )


def save_as_csv(writer: DataFrameWriter, path: str) -> None:
    """Save as standard CSV, with a header, quotes escaped by doubling, and whitespace preserved."""
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
