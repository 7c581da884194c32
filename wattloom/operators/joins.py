"""Skew-aware joins, for data where a single join key may hold a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattloom.operators.columns import quoted
from wattloom.settings import (
    MAX_BROADCAST_ROWS,
    MAX_SERIES_ROWS,
    get_shuffle_partitions,
)
from wattloom.workspace import stage

# Keys with at most this many rows are never worth salting.
_MIN_SALT_ROWS = 100


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("region",),
    how: str = "left",
) -> DataFrame:
    """Inner or left join to a narrow lookup table with one row per key.

    The lookup table is materialized once and counted. A small table is broadcast; a large one uses a salted join.
    """
    lookup_df = stage(lookup_df)
    return _broadcast_or_salted_join(df, lookup_df, lookup_df.count(), keys, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return (
        broadcast(df)
        if df.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession)
        else df.hint("merge")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Inner or left join that salts hot keys across tasks and replicates ``right`` for those keys only.

    A key is hot if it holds more than one shuffle partition's share of the rows. There are therefore fewer hot keys
    than partitions, so they are safe to broadcast. The rows of ``left`` are counted per key first, unless
    ``counted_in`` names a column of ``right`` that already holds those counts.
    """
    key_hash = xxhash64(*keys).alias("_key")
    key_counts = (
        right.select(key_hash, counted_in)
        if counted_in
        else left.groupBy(key_hash).count()
    ).toDF("_key", "_rows")
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    skew_threshold = max(
        (total_rows or 0) / get_shuffle_partitions(left.sparkSession), _MIN_SALT_ROWS
    )
    if not total_rows or max_key_rows <= skew_threshold:
        return left.join(right, list(keys), how)
    hot_keys = key_counts.where(col("_rows") > skew_threshold).select(
        "_key", ceil(col("_rows") / skew_threshold).alias("_salts")
    )
    salted_left, salted_right = (
        df.select("*", key_hash).join(broadcast(hot_keys), "_key", "left")
        for df in (left, right)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_left = salted_left.withColumn(
        "_salt", pmod(_row_hash(left), num_salts)
    ).drop("_key", "_salts")
    salted_right = salted_right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_key", "_salts")
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def salt_skewed_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to two large tables to bound the number of ``left`` rows per key and salt.

    Each group's row count determines its number of salts, so ``right`` is replicated only for hot groups. Rows of
    ``left`` with a null key match nothing and are spread out by their row hash.
    """
    required_salts = ceil(count("*") / MAX_SERIES_ROWS.of(left.sparkSession))
    hot_keys = stage(
        left.groupBy(*keys).agg(required_salts.alias("_salts")).where(col("_salts") > 1)
    )
    num_hot_keys = hot_keys.count()
    num_salts = coalesce("_salts", lit(1))
    left_with_salts, right_with_salts = (
        _broadcast_or_salted_join(df, hot_keys, num_hot_keys, keys, "left")
        for df in (left, right)
    )
    has_key = reduce(and_, (col(key).isNotNull() for key in keys))
    salt = when(has_key, pmod(_row_hash(left), num_salts)).otherwise(_row_hash(left))
    return (
        left_with_salts.withColumn("_salt", salt).drop("_salts"),
        right_with_salts.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("_salts"),
    )


def _broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    if lookup_count <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns for a deterministic salt, so a retried task sends each row to the same partition."""
    return F.hash(*map(quoted, df.columns))
