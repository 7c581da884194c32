"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries. Distinct chunks are shuffled once to check for digest collisions. After
that, each document is represented by its ``recipe``, the ordered list of its chunk digests, which is about 1% of its
size. Full texts are never shuffled or compared.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from wattloom.functions.hashing import GOLDEN_GAMMA
from wattloom.llm.texts import (
    pack_binary_cells,
    counts_to_offsets,
    ensure_min_partitions,
    make_text_udf,
)
from wattloom.operators.joins import salted_join
from wattloom.workspace import stage

_WINDOW_BYTES = 8


def content_defined_chunks(text: Column | str, mean_bytes: int = 1024) -> Column:
    """Split a text's UTF-8 bytes into an array of chunks. Null and empty texts produce no chunks.

    A chunk ends where the hash of an 8-byte sliding window falls below a threshold, so an edit only affects nearby
    chunks. Chunks are at most ``8 * mean_bytes`` long and, except for the last one, at least ``mean_bytes // 4``.
    """
    min_bytes = max(mean_bytes // 4, _WINDOW_BYTES)
    max_bytes = 8 * mean_bytes
    hash_threshold = np.uint64((2**64 - 1) // max(mean_bytes - min_bytes, 1))

    def chunk_batch(texts: list[bytes]) -> pa.Array:
        buffer = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        windows = np.ndarray(
            (max(len(buffer) - _WINDOW_BYTES + 1, 0),), "<u8", buffer, strides=(1,)
        )
        boundaries = (
            np.flatnonzero(windows * GOLDEN_GAMMA < hash_threshold) + _WINDOW_BYTES
        )
        chunk_offsets, list_offsets = [0], [0]
        for end, (low, high) in zip(
            text_offsets[1:].tolist(),
            pairwise(np.searchsorted(boundaries, text_offsets).tolist()),
        ):
            for boundary in (*boundaries[low:high].tolist(), end):
                chunk_offsets.extend(
                    range(chunk_offsets[-1] + max_bytes, boundary, max_bytes)
                )
                if boundary - chunk_offsets[-1] >= (
                    1 if boundary == end else min_bytes
                ):
                    chunk_offsets.append(boundary)
            list_offsets.append(len(chunk_offsets) - 1)
        return pa.ListArray.from_arrays(
            list_offsets,
            pack_binary_cells(np.frombuffer(buffer, np.uint8), chunk_offsets),
        )

    return make_text_udf(chunk_batch, "array<binary>")(text)


def find_copies(
    docs: DataFrame,
    carried: Sequence[Column] = (),
    mean_bytes: int = 1024,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``carried`` columns and ``recipe`` for each row.

    Texts are duplicates only if they are byte-identical, regardless of ``digest``; null is treated as empty. The row
    with the largest id in each duplicate group is kept. Null ids sort lowest, and exactly one row is kept on a tie.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    chunked = texts.select(
        "doc_id", *carried, content_defined_chunks("text", mean_bytes).alias("_chunks")
    )
    chunk_digests = transform("_chunks", lambda chunk: digest(chunk))
    staged = stage(
        chunked.withColumns(
            {"_row": monotonically_increasing_id(), "recipe": chunk_digests}
        )
    )
    fingerprints = _resolve_hash_collisions(staged)
    dedup_keys = ["recipe", "_disputed"]
    groups = fingerprints.groupBy(*dedup_keys).agg(
        F.max(struct("doc_id", "_row")).alias("_keeper"), count("*").alias("group_size")
    )
    return salted_join(
        fingerprints, groups.where(col("group_size") > 1), dedup_keys, "left"
    ).select(
        "doc_id",
        coalesce("_keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("_row") == col("_keeper._row"), lit(True)).alias("kept"),
        *chunked.columns[1:-1],
        "recipe",
    )


def _resolve_hash_collisions(chunked: DataFrame) -> DataFrame:
    """Replace ``_chunks`` with ``_disputed``, the chunks whose digests collide and must be compared by their bytes."""
    chunks = chunked.select(
        "_row", posexplode(arrays_zip("recipe", "_chunks")).alias("place", "use")
    )
    chunks = chunks.select(
        "_row",
        "place",
        col("use.recipe").alias("digest"),
        col("use._chunks").alias("chunk"),
    )
    chunks_per_digest = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    colliding_digests = stage(
        chunks_per_digest.where(col("count") > 1).select("digest")
    )
    fingerprints = chunked.drop("_chunks")
    empty_array = array().cast("array<struct<place: int, chunk: binary>>")
    if colliding_digests.isEmpty():
        return fingerprints.withColumn("_disputed", empty_array)
    sorted_chunks = array_sort(collect_list(struct("place", "chunk")))
    collisions = (
        salted_join(chunks, colliding_digests, ["digest"])
        .groupBy("_row")
        .agg(sorted_chunks.alias("_disputed"))
    )
    return stage(
        fingerprints.join(collisions, "_row", "left").withColumn(
            "_disputed", coalesce("_disputed", empty_array)
        )
    )
