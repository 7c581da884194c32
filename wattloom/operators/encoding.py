"""Categorical feature encoding.

MLlib's ``StringIndexer`` keeps all labels in one process. Here the mapping is a DataFrame, so it scales to
any number of regions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    least,
    lit,
)

from wattloom.operators.joins import join_lookup
from wattloom.operators.series import Series
from wattloom.workspace import stage


def fit_category_indexes(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return a ``category, value, index`` mapping of each column's non-null values.

    Indexes start at 0 and follow descending frequency, with ties broken by byte order.
    """
    values = (
        df.select(*categorical_cols)
        .unpivot([], list(categorical_cols), "category", "value")
        .dropna()
    )
    counts = stage(
        values.groupBy("category", "value").agg((-count("*")).alias("rarity"))
    )
    ranked = Series.of(counts, ["rarity", "value"], keys=["category"]).done()
    return ranked.select(
        "category", "value", (col("position") - 1).cast("int").alias("index")
    )


def get_category_sizes(
    mappings: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, int]:
    counts = dict(mappings.groupBy("category").count().collect())
    return {name: counts.get(name, 0) for name in categorical_cols}


def with_category_indexes(
    df: DataFrame, mappings: DataFrame, sizes: dict[str, int]
) -> DataFrame:
    """Add ``<category>_index`` for each category in ``sizes``. Null and unseen values get the next unused index."""
    for name, size in sizes.items():
        index_col = f"{name}_index"
        mapping = (
            mappings.where(col("category") == name)
            .select("value", "index")
            .toDF(name, index_col)
        )
        df = join_lookup(df, mapping, [name]).withColumn(
            index_col, coalesce(index_col, lit(size))
        )
    return df


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an array of length ``size``. An index past the end gives all zeros."""
    zero = lit(0)
    padded = concat(
        array_repeat(zero, least(index, lit(size))),
        array(lit(1)),
        array_repeat(zero, size),
    )
    return F.slice(padded, 1, size)
