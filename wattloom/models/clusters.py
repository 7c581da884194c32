"""K-means for low-dimensional vectors, initialised so that small groups of outliers get their own clusters.

Multiple restarts run on a bounded, weighted sample (a lightweight coreset) that oversamples outliers (Bachem, Lucic and
Krause, 2018). The best result is then refined with Lloyd iterations over all rows, each a single aggregation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    from_json,
    least,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wattloom.models.specs import SEED
from wattloom.operators.tasks import to_matrix

_SAMPLE_ROWS = 10_000
_NUM_RESTARTS = 20
_SEED_TRIALS = 6
_SAMPLE_STEPS = 25

# Stop iterating once at most this fraction of the rows is closer to another cluster's centroid than to its own.
_CONVERGENCE_FRACTION = 0.005

# Squared distances up to this value are treated as floating-point error.
_EPSILON = 1e-12


def with_clusters(
    df: DataFrame, vector_col: str, dim: int, keys: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add each row's ``cluster``, that cluster's centroid as ``centre``, and the squared ``distance`` to it.

    ``df`` should be materialised, as it is scanned several times. Sampling is deterministic, using a hash of ``keys``.
    """
    row_count = df.count()
    centroids = np.zeros((1, dim))
    if row_count:
        centroids = _init_centroids(
            *_weighted_sample(df, vector_col, dim, keys, row_count), num_clusters
        )
    while True:
        assigned = df.withColumn(
            "cluster", _nearest_centroid(vector_col, centroids)["cluster"]
        )
        centroids = centroids.copy()
        for cluster_id, mean in (
            assigned.groupBy("cluster").agg(_mean_vector(vector_col, dim)).collect()
        ):
            centroids[cluster_id] = mean
        centroid = _centroids_literal(centroids)[col("cluster")]
        result = assigned.withColumns(
            {
                "centre": centroid,
                "distance": _squared_distance(col(vector_col), centroid),
            }
        )
        misassigned = result.where(
            col("distance")
            > _nearest_centroid(vector_col, centroids)["distance"] + _EPSILON
        )
        if misassigned.count() <= _CONVERGENCE_FRACTION * row_count:
            return result


def _centroids_literal(centroids: np.ndarray) -> Column:
    """Build the centroids column from a single JSON literal, which avoids one JVM call per value."""
    return from_json(lit(str(centroids.tolist())), "array<array<double>>")


def _mean_vector(vector_col: str, dim: int) -> Column:
    """Return the element-wise mean, rounded so that it doesn't depend on Spark's summation order."""
    return array(*(F.round(avg(col(vector_col)[index]), 12) for index in range(dim)))


def _squared_distance(vector: Column, centroid: Column) -> Column:
    return aggregate(
        zip_with(vector, centroid, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def _nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        return struct(
            _squared_distance(col(vector_col), centroid).alias("distance"),
            cluster_id.alias("cluster"),
        )

    return array_min(transform(_centroids_literal(centroids), score_centroid))


def _weighted_sample(
    df: DataFrame, vector_col: str, dim: int, keys: Sequence[str], row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample points and weights. Probability is half uniform, half proportional to squared distance from the mean."""
    sq_distance = _squared_distance(
        col(vector_col),
        _centroids_literal(np.array(df.agg(_mean_vector(vector_col, dim)).first()))[0],
    )
    total_sq_distance = df.agg(F.sum(sq_distance)).first()[0] + _EPSILON
    probability = least(
        _SAMPLE_ROWS * (0.5 / row_count + 0.5 * sq_distance / total_sq_distance),
        lit(1.0),
    )
    candidates = df.select(
        vector_col,
        probability.alias("chance"),
        (xxhash64(*keys) / 2.0**64 + 0.5).alias("draw"),
    )
    sample = candidates.where("draw <= chance").toArrow().sort_by("draw")
    return to_matrix(sample, [vector_col]), 1 / np.asarray(sample["chance"])


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the best of several greedy k-means++ initialisations, each refined with Lloyd iterations on the sample."""
    rng = np.random.default_rng(SEED)
    sq_norms = (points**2).sum(axis=1)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms
            - 2 * centroids @ points.T
            + (centroids**2).sum(axis=1, keepdims=True),
            0,
        )

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centroids) < num_clusters
            and (min_sq_distances := sq_distances(centroids).min(axis=0)).max()
            > _EPSILON
        ):
            candidates = rng.choice(
                points,
                _SEED_TRIALS,
                p=weights * min_sq_distances / (weights @ min_sq_distances),
            )
            centroids = np.vstack(
                [
                    centroids,
                    candidates[
                        np.argmin(
                            np.minimum(sq_distances(candidates), min_sq_distances)
                            @ weights
                        )
                    ],
                ]
            )
        for _ in range(_SAMPLE_STEPS):
            member_weights = (
                sq_distances(centroids).argmin(axis=0)
                == np.arange(len(centroids))[:, None]
            ) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: np.float32(sq_distances(centroids).min(axis=0) @ weights),
    )
