"""Token-group matrix: an exact Jaccard similarity join that prunes by group before comparing individual sets.

Similar sets are partitioned into groups of bounded size. A group stores the union of its members' tokens and a bitmap
with one bit per (token, member). A set's overlap with that union is an upper bound on its overlap with any member, so
only groups whose bound meets the threshold are verified. The grouping affects performance, never which links are found.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wattloom.llm.components import local_connected_components
from wattloom.llm.shingles import build_shingle_sets
from wattloom.llm.texts import distinct
from wattloom.operators.joins import broadcast_if_small, salted_join
from wattloom.operators.tasks import (
    repartition_for_compute,
    to_records,
    build_result_schemas,
)
from wattloom.workspace import stage

# Approximate maximum number of tokens per group, summed over all members.
_GROUP_TOKENS = 1 << 17

# Number of common tokens processed per slice when comparing two groups.
_SLICE_TOKENS = 4096

_TOKEN_GROUP_SCHEMA = "nodes array<bigint>, copies array<bigint>, sizes array<bigint>, tokens array<bigint>, membership binary"


@dataclass(frozen=True)
class TokenGroup:
    """Member ``i`` is the set ``nodes[i]``, shared by ``copies[i]`` documents. ``tokens`` is the sorted union."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    membership: bytes

    @classmethod
    def of(
        cls, nodes: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> "TokenGroup":
        sizes = np.array([len(tokens) for tokens in sets])
        all_tokens = np.concatenate(sets).view(np.int64)
        union = distinct(all_tokens)
        bitmap = np.zeros((len(union), len(sets)), bool)
        bitmap[
            union.searchsorted(all_tokens), np.repeat(np.arange(len(sets)), sizes)
        ] = True
        return cls(nodes, copies, sizes, union, np.packbits(bitmap, axis=1).tobytes())

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Return the 0/1 token-by-member membership matrix for ``tokens``, which must all be in the union."""
        packed = np.frombuffer(self.membership, np.uint8).reshape(len(self.tokens), -1)
        return np.unpackbits(
            packed[self.tokens.searchsorted(tokens)], axis=1, count=len(self.nodes)
        )

    def probes(
        self, tokens_by_frequency: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Apply prefix filtering to the tokens shared with other groups (rarest first). Any match has a kept token."""
        membership = self.holders(tokens_by_frequency)
        suffix_counts = np.cumsum(membership[::-1], axis=0, dtype=np.int32)[::-1]
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        return tokens_by_frequency[
            (membership.view(bool) & (suffix_counts >= min_overlap)).any(axis=1)
        ]

    def links_to(
        self, other: "TokenGroup", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the member index pairs (this group, ``other``) whose Jaccard similarity meets the threshold."""

        def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sums - overlap) * threshold.numerator
            )

        common_tokens = np.intersect1d(self.tokens, other.tokens, assume_unique=True)
        membership = self.holders(common_tokens)
        max_overlap = membership.sum(axis=0, dtype=np.int64)
        candidates = np.flatnonzero(
            meets_threshold(
                max_overlap, self.sizes + np.maximum(max_overlap, other.sizes.min())
            )
        )
        if not len(candidates):
            return candidates, candidates
        overlap = np.zeros((len(candidates), len(other.nodes)), np.int64)
        for start in range(0, len(common_tokens), _SLICE_TOKENS):
            token_slice = slice(start, start + _SLICE_TOKENS)
            other_membership = other.holders(common_tokens[token_slice]).astype(
                np.float32
            )
            overlap += (
                membership[token_slice, candidates].astype(np.float32).T
                @ other_membership
            ).astype(np.int64)
        candidate_idx, other_idx = np.nonzero(
            meets_threshold(overlap, self.sizes[candidates, None] + other.sizes)
        )
        return candidates[candidate_idx], other_idx


def partition_into_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Assign each set to a ``group`` and drop its ``bands``.

    Each set goes to its most frequent MinHash band, which keeps a large near-duplicate cluster together even when
    edits change some bands. A band that exceeds the set or token limit of a group is hash-partitioned into several.
    """
    set_bands = sets.withColumn("band", explode("bands")).drop("bands")
    num_groups = ceil(greatest(count("*") / group_size, F.sum("size") / _GROUP_TOKENS))
    band_counts = stage(
        set_bands.groupBy("band").agg(
            count("*").alias("votes"), num_groups.alias("parts")
        )
    )
    group_id = xxhash64("band", pmod("fingerprint", "parts"))
    with_counts = salted_join(set_bands, band_counts, ["band"], counted_in="votes")
    return with_counts.groupBy(*sets.drop("bands").columns).agg(
        max_by(group_id, struct("votes", "band")).alias("group")
    )


def build_groups(members: DataFrame, shingle_size: int) -> DataFrame:
    """Build one row of ``TokenGroup`` fields per ``group`` from its members' ``node``, ``copies`` and ``text``."""
    schema, arrow_schema = build_result_schemas(members, ["group"], _TOKEN_GROUP_SCHEMA)

    def build_group(table: pa.Table) -> pa.Table:
        sets = build_shingle_sets(
            table["text"].cast(pa.binary()).to_pylist(), shingle_size
        )
        group = TokenGroup.of(
            table["node"].to_numpy(), table["copies"].to_numpy(), sets
        )
        return pa.Table.from_pylist(
            [{"group": table["group"][0].as_py(), **vars(group)}], arrow_schema
        )

    return (
        repartition_for_compute(members, "group")
        .groupBy("group")
        .applyInArrow(build_group, schema)
    )


def select_probe_tokens(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``group`` and probe ``token``. Any two linked groups share at least one probe token."""
    group_tokens = groups.select("group", explode("tokens").alias("token"))
    shared_tokens = stage(
        group_tokens.groupBy("token")
        .agg(count("*").alias("groups"))
        .where(col("groups") > 1)
    )
    tokens_by_frequency = sort_array(collect_list(struct("groups", "token")))[
        "token"
    ].alias("rarest_first")
    with_counts = salted_join(
        group_tokens, shared_tokens.hint("merge"), ["token"], counted_in="groups"
    )
    ranked_tokens = with_counts.groupBy("group").agg(tokens_by_frequency)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = to_records(batch.drop_columns(["group", "rarest_first"]))
            probes = [
                TokenGroup(**record).probes(np.asarray(tokens.values), threshold)
                for record, tokens in zip(records, batch["rarest_first"])
            ]
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "probes": pa.array(probes, pa.list_(pa.int64())),
                }
            )

    probes = groups.join(ranked_tokens, "group").mapInArrow(
        process_partition, "group bigint, probes array<bigint>"
    )
    return stage(probes.select("group", explode("probes").alias("token")))


def find_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Return the distinct (``group``, ``other``) pairs that share a probe token."""
    pairs = salted_join(probes, probes.toDF("other", "token"), ["token"])
    return pairs.where(col("group") < col("other")).select("group", "other").distinct()


def link_groups(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within each group and between the groups of each (``group``, ``other``) pair.

    Instead of an edge list, each comparison returns one row per linked ``node``: the ``root`` of its local connected
    component and its number of ``links`` to documents. This preserves both connectivity and link counts.
    """
    self_pairs = groups.where(size("nodes") > 1).select(
        _token_group_struct("ours"), _token_group_struct("theirs")
    )
    return _compare_group_pairs(self_pairs, threshold).union(
        link_across_groups(groups, groups, pairs, threshold)
    )


def link_across_groups(
    left: DataFrame, right: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Like ``link_groups``, but compare only ``pairs``, with ``group`` from ``left`` and ``other`` from ``right``."""
    pairs = stage(pairs)

    def prepare_side(groups: DataFrame, join_key: str, alias: str) -> DataFrame:
        keyed_groups = groups.select(
            col("group").alias(join_key), _token_group_struct(alias)
        )
        return keyed_groups.join(
            broadcast_if_small(pairs.select(join_key)), join_key, "semi"
        )

    group_pairs = salted_join(
        pairs, prepare_side(left, "group", "ours"), ["group"]
    ).join(prepare_side(right, "other", "theirs"), "other")
    return _compare_group_pairs(group_pairs.select("ours", "theirs"), threshold)


def _token_group_struct(alias: str) -> Column:
    return struct(*(field.name for field in fields(TokenGroup))).alias(alias)


def _compare_group_pairs(group_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                to_records(pa.RecordBatch.from_struct_array(side))
                for side in batch.columns
            )
            forests = [
                _build_spanning_forest(
                    TokenGroup(**left), TokenGroup(**right), threshold
                )
                for left, right in zip(*sides)
            ]
            yield pa.record_batch(list(np.hstack(forests)), ["node", "root", "links"])

    return group_pairs.mapInArrow(
        process_partition, "node bigint, root bigint, links bigint"
    )


def _build_spanning_forest(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return a three-row array: the linked nodes of both groups, their component roots and their link counts."""
    src, dst = left.links_to(right, threshold)
    nodes, copies = left.nodes, left.copies
    if np.array_equal(left.nodes, right.nodes):
        src, dst = src[src < dst], dst[src < dst]
    else:
        dst = dst + len(nodes)
        nodes = np.append(nodes, right.nodes)
        copies = np.append(copies, right.copies)
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    return np.stack(
        [
            nodes,
            nodes[local_connected_components(src, dst, len(nodes))],
            link_counts.astype(np.int64),
        ]
    )[:, link_counts > 0]
