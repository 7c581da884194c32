"""Readers for the corpus tables, and the holdout split that excludes a quarter of the documents from all training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wattloom.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, which must not be trained on: ``item_id``, ``text`` and an optional ``answer``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) for the labelled documents outside the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
