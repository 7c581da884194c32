"""Size thresholds that select between execution strategies, read from the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A series above this row count is split into blocks of a quarter of this size, processed in separate tasks.
MAX_SERIES_ROWS = IntSetting("spark.wattloom.series.maxRows", 100_000)

# A lookup table above this row count uses a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = IntSetting("spark.wattloom.broadcast.maxRows", 200_000)

# A split series is trained from per-block aggregates. If set, one with up to this many windows trains in a single task.
MAX_TASK_WINDOWS = IntSetting("spark.wattloom.training.maxTaskWindows", 0)

# Days per partition and number of region buckets for incremental tables. If 0, the first run picks the value.
CELL_DAYS = IntSetting("spark.wattloom.cells.days", 0)
CELL_BUCKETS = IntSetting("spark.wattloom.cells.buckets", 0)

# Maximum number of new files per table in one streaming micro-batch.
STREAM_MAX_FILES = IntSetting("spark.wattloom.stream.maxFiles", 1000)

# Trigger interval for a stream that runs until stopped. If 0, the stream ends once all available files are processed.
STREAM_TRIGGER_SECONDS = IntSetting("spark.wattloom.stream.triggerSeconds", 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
