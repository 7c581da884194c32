"""The count, means and centred cross products of inputs and target: all that a linear model needs of its data.

Moments of separate blocks merge exactly, so a region of any length is reduced in parallel, in a single pass.
The target comes last in ``mean``, and ``scatter`` is the matrix of cross products, row by row.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from wattloom.models.examples import Examples
from wattloom.operators.series import UNSPLIT_BLOCK
from wattloom.operators.tasks import (
    get_first_row_values,
    merge_blocks,
    to_records,
    build_result_schemas,
)

_MOMENTS_SCHEMA = (
    "split string, count bigint, mean array<double>, scatter array<double>"
)

# Windows are copied out of their view this many at a time.
_CHUNK_SIZE = 1024


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Aggregates: the moments of a few columns without nulls, the target last."""
    count = F.count("*")
    return [
        count.alias("count"),
        array(*map(avg, columns)).alias("mean"),
        array(
            *(covar_pop(*sorted([a, b])) * count for a in columns for b in columns)
        ).alias("scatter"),
    ]


def map_region_moments(
    examples: Examples,
    step: Callable[[dict[str, dict]], list[dict]],
    columns: str,
    shares: dict[str, Fraction],
) -> DataFrame:
    """Run ``step`` on each region's moments: those of the leading ``shares`` of its windows, by their names.

    A region in one block is reduced and solved in the same task, so its moments never leave it.
    """
    schema, arrow = build_result_schemas(examples.rows, ["region"], columns)

    def of_block(inputs: np.ndarray, targets: pa.Table) -> list[dict]:
        wanted = np.asarray(targets["target"])
        runs = pc.run_end_encode(targets["split"].combine_chunks())
        parts = zip(runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()]))
        return [
            {
                "split": name,
                **_compute_window_moments(inputs[start:end], wanted[start:end]),
            }
            for name, (start, end) in parts
        ]

    def finish(parts: list[dict]) -> list[dict]:
        return step({part["split"]: part for part in parts})

    def of_region(parts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                row | get_first_row_values(parts, ["region"])
                for row in finish(to_records(parts))
            ],
            arrow,
        )

    marked = examples.leading(shares)
    is_whole = col("block") == UNSPLIT_BLOCK
    solved = marked.where(is_whole).per_task(
        lambda *block: finish(of_block(*block)), columns, by=[]
    )
    if not examples.is_cut:
        return solved
    per_block = marked.where(~is_whole).per_task(of_block, _MOMENTS_SCHEMA)
    merged = merge_blocks(per_block, ["region", "split"], pooled)
    return solved.unionByName(merged.groupBy("region").applyInArrow(of_region, schema))


def pooled(a: dict, b: dict) -> dict:
    """The moments of two sets of examples together."""
    count = a["count"] + b["count"]
    gap = b["mean"] - a["mean"]
    share = b["count"] / count
    scatter = (
        a["scatter"] + b["scatter"] + np.outer(gap, gap).ravel() * (a["count"] * share)
    )
    return a | {"count": count, "mean": a["mean"] + gap * share, "scatter": scatter}


def select_moments(moments: dict, places: Sequence[int]) -> dict:
    """The moments of the values at some places only, the last of which becomes the target."""
    scatter = moments["scatter"].reshape(len(moments["mean"]), -1)[
        np.ix_(places, places)
    ]
    return moments | {"mean": moments["mean"][list(places)], "scatter": scatter.ravel()}


def covariance(moments: dict) -> np.ndarray:
    return (
        np.asarray_chkfinite(moments["scatter"]).reshape(len(moments["mean"]), -1)
        / moments["count"]
    )


def mean_squared_error(moments: dict, model: dict) -> float:
    """A linear model's error on the examples behind the moments."""
    residual = np.append(model["weights"], -1.0)
    bias = residual @ moments["mean"] + model["intercept"]
    return max(residual @ covariance(moments) @ residual, 0.0) + bias**2


def _compute_window_moments(inputs: np.ndarray, targets: np.ndarray) -> dict:
    mean = np.append(inputs.mean(axis=0), targets.mean())
    scatter = np.zeros((len(mean), len(mean)))
    for start in range(0, len(targets), _CHUNK_SIZE):
        centred = (
            np.column_stack(
                [
                    inputs[start : start + _CHUNK_SIZE],
                    targets[start : start + _CHUNK_SIZE],
                ]
            )
            - mean
        )
        scatter += centred.T @ centred
    return {"count": len(targets), "mean": mean, "scatter": scatter.ravel()}
