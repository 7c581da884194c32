"""Exact distinct counts of ids that are nearly all different."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    size,
    xxhash64,
)

from wattloom.operators.joins import join_lookup
from wattloom.operators.tasks import build_result_schemas
from wattloom.settings import MAX_SERIES_ROWS

# A task packs the ids of this many Arrow batches at a time.
_PACKED_BATCHES = 100


def count_distinct_ids(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per key, its ``num_rows`` and the ``num_ids`` different whole numbers that ``column`` holds.

    ``count_distinct`` would shuffle a row per id, and keep each in a hash table before and after. Here ids travel in
    arrays and are compared one key at a time. Those of a hot key are hashed into as many parts as keep each small.
    """
    needed = ceil(count("*") / MAX_SERIES_ROWS.of(rows.sparkSession))
    hot = rows.groupBy(*keys).agg(needed.alias("_parts")).where(col("_parts") > 1)
    part = pmod(xxhash64(column), coalesce("_parts", lit(1)))
    dealt = join_lookup(rows, hot, keys).select(
        *keys, part.alias("_part"), col(column).cast("bigint").alias("_id")
    )
    group = [*keys, "_part"]
    schema, arrow = build_result_schemas(
        dealt, group, "count_all bigint, _id_distinct array<bigint>"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(batches, _PACKED_BATCHES)):
            grouped = pa.Table.from_batches(some).group_by(group, use_threads=False)
            packs = grouped.aggregate([([], "count_all"), ("_id", "distinct")])
            yield from packs.select(arrow.names).cast(arrow).to_batches()

    different = size(array_distinct(flatten(collect_list("_id_distinct")))).alias(
        "_ids"
    )
    parts = (
        dealt.mapInArrow(pack, schema)
        .groupBy(*group)
        .agg(F.sum("count_all").alias("_rows"), different)
    )
    return parts.groupBy(*keys).agg(
        F.sum("_rows").alias("num_rows"), F.sum("_ids").alias("num_ids")
    )
