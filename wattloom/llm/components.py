"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattloom.operators.joins import salted_join
from wattloom.workspace import stage


def connected_components(
    edges: DataFrame, task_edges: int = 500_000, seed: int = 0
) -> DataFrame:
    """Return ``node`` and ``label`` for every node connected to another. The label is a node id from its component.

    ``edges`` must have two bigint columns. Each round merges every node into its neighbour with the smallest hash,
    shrinking any graph by a constant factor. Once at most ``task_edges`` edges remain, a single task labels them.
    """
    pairs = edges.toDF("a", "b").where("a != b")
    edges = stage(
        pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    if edges.count() <= task_edges:
        return edges.coalesce(1).mapInArrow(
            _label_small_graph, "node bigint, label bigint"
        )
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))
            for name in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    leaders = stage(
        candidates.groupBy("node").agg(F.min("first")["id"].alias("leader"))
    )
    half_contracted = stage(
        salted_join(edges, leaders.toDF("a", "leader_a"), ["a"]).drop("a")
    )
    contracted = salted_join(
        half_contracted, leaders.toDF("b", "leader_b"), ["b"]
    ).drop("b")
    labels = connected_components(contracted, task_edges, seed + 1).toDF(
        "leader", "label"
    )
    labelled = salted_join(leaders, labels, ["leader"], "left")
    return stage(labelled.select("node", coalesce("label", "leader").alias("label")))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, given edges ``(src, dst)``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, indices = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[
                    local_connected_components(*indices.reshape(2, -1), len(nodes))
                ],
            }
        )
