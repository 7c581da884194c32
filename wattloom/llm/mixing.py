"""Mix sources to target weights using balanced sampling.

A source sampled at a rate of 1.4 contributes every document once, plus a second copy with probability 0.4. The cube
method samples the extra copies so that the source's word and document counts both match their expected values. Its
flight phase runs in parallel on small blocks. Undecided units are regrouped into fewer blocks each round, until a
single block remains for the landing phase.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from wattloom.llm import cube
from wattloom.llm.columns import text_or_empty, row_struct
from wattloom.llm.texts import ensure_min_partitions
from wattloom.operators.joins import join_lookup
from wattloom.operators.tasks import repartition_for_compute
from wattloom.workspace import stage

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_NUMBER_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    budget: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts, split on ASCII whitespace; a null text has size 0. Sources are sorted by code point, nulls
    last, and assigned the positive ``weights`` round-robin. They share ``budget`` times the total word count. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed to the other sources by
    weight. A source with no words gets no copies. Duplicate rows are sampled individually. The sample depends only on
    the rows and the seed, not on partitioning or row order.
    """
    copies = col("copies")
    return _draw_balanced_sample(
        docs, weights, budget, max_repeats, block_size, seed
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies,
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    budget: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Replicate documents according to ``plan_mix``. Rows with the same ID, source and text use one representative."""
    join_keys = ["source_key", "unit", "content"]
    sampled = _draw_balanced_sample(
        docs, weights, budget, max_repeats, block_size, seed
    ).where(col("copies") > 0)
    copy_counts = sampled.groupBy(*join_keys).agg(F.sum("copies").alias("copies"))
    deduped = docs.select(*_sampling_keys(seed), row_struct(docs)).dropDuplicates(
        join_keys
    )
    replicated = deduped.join(copy_counts.hint("merge"), join_keys).select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return replicated.select("row.*")


def with_source_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: each target is the source's weight times a shared level, limited by the source's cap. The level
    is raised until no additional source hits its cap. The sources are never collected to the driver.
    """
    ranked = _with_source_rank(sources)
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    size = col("source_size")
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum(size) * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = ranked.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            return ranked.withColumn("target", least(weight * level, cap)).drop("rank")
        level = next_level


def _sampling_keys(seed: int) -> list[Column]:
    return [
        xxhash64("source").alias("source_key"),
        xxhash64(lit(seed), "doc_id").alias("unit"),
        xxhash64("text").alias("content"),
    ]


def _draw_balanced_sample(
    docs: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_repeats: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    if min(weights) <= 0 or block_size < 4 * cube.LANDING_UNITS:
        raise ValueError(
            f"Weights must be positive, and blocks must hold {4 * cube.LANDING_UNITS} documents."
        )
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    texts = ensure_min_partitions(docs.select("doc_id", "source", "text"))
    units = stage(
        texts.select(
            "doc_id", "source", *_sampling_keys(seed), word_count.alias("size")
        )
    )
    sources = units.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("open")
    )
    targets = with_source_targets(sources, weights, budget, max_repeats).drop("source")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    with_targets = join_lookup(units, targets, ["source_key"], "inner")
    pending = with_targets.withColumns(
        {"copies": floor(rate), "chance": rate - floor(rate)}
    )
    decided = []
    while not decided or not pending.isEmpty():
        round_result = stage(_run_block_flights(pending, block_size))
        is_decided = col("chance").isin(0.0, 1.0)
        decided.append(round_result.where(is_decided))
        pending = round_result.where(~is_decided)
    return reduce(DataFrame.union, decided).withColumn(
        "copies", col("copies") + col("chance").cast("long")
    )


def _run_block_flights(units: DataFrame, block_size: int) -> DataFrame:
    """Run the flight phase once per block, followed by the landing phase for sources with a single block.

    ``open`` is an upper bound on the number of undecided units in a source.
    """
    num_blocks = ceil(col("open") / block_size)
    block_id = pmod(xxhash64("unit", "content", "open"), num_blocks)
    with_blocks = units.withColumns(
        {"block": block_id, "open": num_blocks * cube.LANDING_UNITS}
    )

    def sample_block(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "descending") for name in ("size", "unit", "content", "chance")]
        )
        sizes = table["size"].to_numpy().astype(float)
        rng = np.random.default_rng(
            [table[name][0].as_py() % 2**64 for name in ("unit", "content", "open")]
        )
        probs = cube.run_flight_phase(table["chance"].to_numpy(), sizes, rng)
        if table["open"][0].as_py() == cube.LANDING_UNITS:
            probs = cube.run_landing_phase(probs, sizes)
        return table.set_column(
            table.column_names.index("chance"), "chance", pa.array(probs + 0.0)
        )

    grouped = repartition_for_compute(with_blocks, "source_key", "block").groupBy(
        "source_key", "block"
    )
    return grouped.applyInArrow(sample_block, with_blocks.schema.toNullable())


def _with_source_rank(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` in source order. Only per-partition counts go through the single-partition window."""
    ordered = stage(
        sources.orderBy(asc_nulls_last("source")).withColumn(
            "rank", monotonically_increasing_id()
        )
    )
    with_partition = ordered.withColumn("part", shiftright("rank", _ROW_NUMBER_BITS))
    partition_stats = with_partition.groupBy("part").agg(
        count("*").alias("count"), F.min("rank").alias("first")
    )
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = stage(
        partition_stats.select("part", (preceding_rows - col("first")).alias("shift"))
    )
    ranked = with_partition.join(broadcast(offsets), "part").withColumn(
        "rank", col("rank") + col("shift")
    )
    return ranked.drop("part", "shift")
