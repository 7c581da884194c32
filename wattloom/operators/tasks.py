"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattloom
from wattloom.settings import get_shuffle_partitions

# Pickle task functions by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(wattloom)

_MAX_TASKS_PER_CORE = 12

# Number of buckets per key in the first stage of the block merge.
_MERGE_GROUPS = 1024


def repartition_for_compute(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions ahead of compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would coalesce such work onto a few cores. ``tasks`` is
    the desired parallelism, if known; the shuffle partition setting and the cluster's cores set the upper limit.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    target_partitions = max(shuffle_partitions, num_cores) if tasks is None else tasks
    return df.repartition(
        min(
            target_partitions, max(shuffle_partitions, _MAX_TASKS_PER_CORE * num_cores)
        ),
        *keys
    )


def build_result_schemas(
    df: DataFrame, keys: Sequence[str], columns_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Return Spark and Arrow schemas with the ``keys`` fields of ``df`` followed by those in ``columns_ddl``."""
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    ).toNullable()
    return schema, to_arrow_schema(schema)


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, with NaN for null. Equal-length arrays expand to several columns."""

    def to_2d_array(column) -> np.ndarray:
        flat_values = (
            pc.list_flatten(column) if pa.types.is_list(column.type) else column
        )
        return np.asarray(flat_values, dtype=np.float64).reshape(len(column), -1)

    return np.hstack([to_2d_array(table[name]) for name in columns])


def get_first_row_values(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> dict:
    return {name: table[name][0].as_py() for name in columns}


def key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield runs of consecutive rows with equal keys. Runs never span batches, and a key may appear repeatedly."""
    for batch in batches:
        run_ends = {batch.num_rows}.union(
            *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
        )
        for start, end in pairwise(sorted({0} | run_ends)):
            group = batch.slice(start, end - start)
            yield get_first_row_values(group, keys), group


def to_records(table: pa.Table | pa.RecordBatch) -> list[dict]:
    """Convert rows to dictionaries, using NumPy arrays for array columns."""

    def column_to_list(column) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        return [np.asarray(cell.values) if cell.is_valid else None for cell in column]

    return [
        dict(zip(table.column_names, row))
        for row in zip(*map(column_to_list, table.columns))
    ]


def map_records(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], columns_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over each record. The output has ``region`` followed by the fields in ``columns_ddl``."""
    schema, arrow_schema = build_result_schemas(df, ["region"], columns_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {"region": record["region"], **result}
                for record in to_records(batch)
                for result in func(record)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each group's records through ``func``. The first key must be the region.

    The output has ``region`` followed by the fields in ``columns_ddl``.
    """
    schema, arrow_schema = build_result_schemas(df, ["region"], columns_ddl)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in to_records(batch))
        yield pa.RecordBatch.from_pylist(
            [{"region": key[0].as_py(), **record} for record in results], arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def merge_blocks(
    partials_df: DataFrame,
    keys: Sequence[str],
    merge_func: Callable[[dict, dict], dict],
) -> DataFrame:
    """Reduce array-valued results per ``block`` to one record per key with an associative ``merge_func``.

    The reduction runs in two stages and streams its input, so no task reads all the blocks of a very long series.
    """
    schema = partials_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_record = reduce(
            merge_func, (record for batch in batches for record in to_records(batch))
        )
        yield pa.RecordBatch.from_pylist([merged_record], arrow_schema)

    bucketed_df = partials_df.withColumn("block", pmod("block", lit(_MERGE_GROUPS)))
    merged_df = bucketed_df.groupBy(*keys, "block").applyInArrow(reduce_group, schema)
    return merged_df.groupBy(*keys).applyInArrow(reduce_group, schema).drop("block")
