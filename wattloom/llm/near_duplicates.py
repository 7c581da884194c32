"""Near-duplicate detection: an exact Jaccard self-join on word shingles, followed by connected components.

Documents with identical shingle sets collapse into a single node. Sets with too many private tokens to reach the
threshold are pruned. The rest are grouped into a token-group matrix, filtered by their overlap with each group's token
union, and linked. Shingles are compared by their 64-bit hashes, and whole sets by their size and the sum of those
hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wattloom.llm.columns import row_key, row_struct
from wattloom.llm.components import connected_components
from wattloom.llm.families import connect_groups
from wattloom.llm.private_tokens import count_private_tokens
from wattloom.llm.shingles import minhash_bands, build_shingle_sets
from wattloom.llm.texts import map_text_batches, ensure_min_partitions
from wattloom.llm.token_groups import (
    build_groups,
    link_groups,
    find_candidate_pairs,
    partition_into_groups,
    select_probe_tokens,
)
from wattloom.operators.joins import broadcast_if_small, salted_join
from wattloom.workspace import stage

_SET_KEYS = ["fingerprint", "size"]
_SIGNATURE_SCHEMA = "doc_id bigint, row_key bigint, fingerprint bigint, size bigint, bands array<bigint>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    A component's ID is its smallest non-null document ID. Duplicate rows are linked like any other exact copies. Texts
    that are null or have no words are never linked. ``group_size`` limits how many sets a task compares at once and
    does not affect the result.
    """
    corpus = _Corpus.of(docs, width, threshold, group_size)
    with _eager_shuffle_cleanup(docs.sparkSession):
        groups = corpus.groups_of(corpus.hopeful_nodes())
        links = stage(
            link_groups(
                groups,
                find_candidate_pairs(select_probe_tokens(groups, corpus.threshold)),
                corpus.threshold,
            )
        )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    rows = corpus.with_leaders(
        link_counts.join(connected_components(links.select("node", "root")), "node")
    )
    size = col("size")
    degree = coalesce("links", lit(0)) + col("copies") - 1
    return rows.select(
        "doc_id",
        size.alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        when(size > 0, degree).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 256
) -> DataFrame:
    """Keep the document with the smallest ID in each component. Rows with the same ID and text are deduplicated.

    The components match those of ``jaccard_components``. Since link counts are not needed, near duplicates that are
    already connected need not be compared, which makes large clusters much cheaper to process.
    """
    corpus = _Corpus.of(docs, width, threshold, group_size)
    with _eager_shuffle_cleanup(docs.sparkSession):
        labels = connect_groups(
            corpus.groups_of(corpus.hopeful_nodes()), corpus.threshold, corpus.groups_of
        )
    leaders = corpus.with_leaders(labels).where(col("leader") == col("address"))
    rows = docs.select(_sortable_row_id(row_key()), row_struct(docs))
    return (
        rows.dropDuplicates(["address"])
        .join(leaders.hint("merge"), "address", "semi")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Corpus:
    """The input ``texts``, their per-row signatures (``profiles``) and the distinct shingle ``sets`` by ``node`` ID."""

    texts: DataFrame
    profiles: DataFrame
    sets: DataFrame
    width: int
    threshold: Fraction
    group_size: int

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, threshold: float, group_size: int
    ) -> "_Corpus":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1.")
        texts = ensure_min_partitions(
            docs.select(col("doc_id").cast("long"), row_key(), "text")
        )
        signatures = stage(_compute_signatures(texts, width)).select(
            "*", _sortable_row_id(col("row_key"))
        )
        sets = signatures.groupBy(*_SET_KEYS, "bands").agg(
            count("*").alias("copies"), F.min("address").alias("address")
        )
        sets = stage(sets.withColumn("node", monotonically_increasing_id()))
        return cls(
            texts,
            signatures,
            sets,
            width,
            Fraction(threshold).limit_denominator(1_000_000),
            group_size,
        )

    def hopeful_nodes(self) -> DataFrame:
        """Return the ``node`` ID of each candidate set, i.e. one with enough shared tokens to reach the threshold."""
        size, threshold = col("size"), self.threshold
        total_tokens = self.sets.agg(F.sum(size * col("copies"))).first()[0] or 0
        private_counts = count_private_tokens(
            self.texts, self.width, threshold, total_tokens
        )
        max_overlap = size - coalesce("private", lit(0))
        is_candidate = (size > 0) & (
            max_overlap * threshold.denominator >= size * threshold.numerator
        )
        return (
            self.sets.join(private_counts, "fingerprint", "left")
            .where(is_candidate)
            .select("node")
        )

    def groups_of(self, nodes: DataFrame) -> DataFrame:
        """Build and materialise the token groups for ``nodes``, using the text of each set's first row."""
        assignments = partition_into_groups(
            stage(self.sets.join(nodes, "node", "semi")), self.group_size
        )
        assignments = broadcast_if_small(
            stage(assignments.select("address", "group", "node", "copies"))
        )
        members = (
            self.texts.select(_sortable_row_id(col("row_key")), "text")
            .join(assignments, "address")
            .drop("address")
        )
        return stage(build_groups(members.dropDuplicates(["node"]), self.width))

    def with_leaders(self, labels: DataFrame) -> DataFrame:
        """Return each row's signature with its ``address``, its component's ``leader`` and the columns of ``labels``.

        ``leader`` is the smallest address in the component. ``labels`` holds the ``node`` and component ``label`` of
        each set that is linked to another.
        """
        labels = stage(labels.join(self.sets.select("node", "address"), "node"))
        leaders = labels.groupBy("label").agg(F.min("address").alias("leader"))
        node_leaders = stage(salted_join(labels.drop("address"), leaders, ["label"]))
        enriched_sets = self.sets.join(node_leaders, "node", "left").withColumn(
            "leader", coalesce("leader", "address")
        )
        rows = salted_join(
            self.profiles,
            enriched_sets.drop("address", "bands"),
            _SET_KEYS,
            counted_in="copies",
        )
        return rows.withColumn(
            "leader", when(col("size") > 0, col("leader")).otherwise(col("address"))
        )


def _sortable_row_id(key: Column) -> Column:
    """Build the ``address`` struct, which identifies a row and sorts by ``doc_id`` with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), key).alias(
        "address"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files as soon as its result is materialised, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_signatures(texts: DataFrame, width: int) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"].to_pylist(), width)
            yield {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "fingerprint": np.array([tokens.sum() for tokens in shingle_sets]).view(
                    np.int64
                ),
                "size": [len(tokens) for tokens in shingle_sets],
                "bands": [minhash_bands(tokens) for tokens in shingle_sets],
            }

    return map_text_batches(texts, process_partition, _SIGNATURE_SCHEMA)
