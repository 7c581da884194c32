"""Save, load and score fitted regressors, represented as a table.

A model is the sum of its terms, one per row: term 0 is linear in the window's values and every other term is a
tree. All regressor types are therefore stored as plain Parquet and scored the same way, however they were trained.
A failed fit is stored as one row with the error message in ``failure``.
"""

import logging
from collections.abc import Callable, Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from wattloom.models.examples import Examples
from wattloom.models.growing import predict_tree

log = logging.getLogger(__name__)

MODEL_TERMS_SCHEMA = (
    "model_name string, term int, train_windows bigint, intercept double, weights array<double>, input array<int>, "
    "threshold array<double>, left array<int>, right array<int>, value array<double>, failure string"
)

_MAX_LOGGED_FAILURES = 20


def try_fit(model_name: str, fit_fn: Callable[[], Iterable[dict]]) -> list[dict]:
    """Return the terms from ``fit_fn``, or a failure row, so that one failed model doesn't abort the others."""
    try:
        with np.errstate(over="raise", invalid="raise"):
            return [{"model_name": model_name, "term": 0, **term} for term in fit_fn()]
    except (ArithmeticError, MemoryError, ValueError) as error:
        return [
            {
                "model_name": model_name,
                "term": 0,
                "failure": f"{type(error).__name__}: {error}",
            }
        ]


def save_models(
    models_df: DataFrame, path: str, predictors: list[str] | Column
) -> DataFrame:
    """Overwrite the models at ``path``, log failed fits, and return the saved models.

    The output is partitioned by model name only. Partitioning by region would create tiny files that are slow to list.
    """
    output_df = models_df.withColumn(
        "predictors", when(col("term") == 0, lit(predictors))
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("model_name").parquet(path)
    saved_df = load_models(models_df.sparkSession, path)
    for failure in (
        saved_df.select("model_name", "region", "failure")
        .dropna()
        .take(_MAX_LOGGED_FAILURES)
    ):
        log.warning("Model %s of region %s failed: %s", *failure)
    return saved_df


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read saved models. Term 0 lists the ``predictors`` in the order that weights and trees index them."""
    return spark.read.schema(
        f"region string, {MODEL_TERMS_SCHEMA}, predictors array<string>"
    ).parquet(path)


def apply_models(
    examples: Examples,
    models_df: DataFrame,
    predict_fn: Callable[[list[dict], np.ndarray], np.ndarray],
) -> DataFrame:
    """Score every example with each model of its region, returning ``target`` and ``predicted``."""
    passthrough_cols = ["region", "number", "windows", *examples.labels, "target"]
    get_model_name = itemgetter("model_name")

    def score_block(
        inputs: np.ndarray, targets: pa.Table, model_rows: list[dict]
    ) -> list[dict]:
        passthrough = {name: targets[name] for name in passthrough_cols}
        return [
            {
                **passthrough,
                "model_name": pa.repeat(name, len(inputs)),
                "predicted": predict_fn(list(model), inputs),
            }
            for name, model in groupby(
                sorted(model_rows, key=get_model_name), get_model_name
            )
        ]

    return examples.per_block_with(
        models_df, score_block, "model_name string, predicted double", passthrough_cols
    )


def forecast(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Return ``actual_mw`` and ``predicted_mw`` per example and model. Failed models produce no rows."""
    scored_df = apply_models(
        examples, models_df.drop("predictors"), sum_of_terms
    ).where(~isnan("predicted"))
    return scored_df.withColumnsRenamed(
        {"target": "actual_mw", "predicted": "predicted_mw"}
    )


def sum_of_terms(terms: list[dict], inputs: np.ndarray) -> np.ndarray:
    """Return one model's prediction for each window, or NaN if its fit failed."""
    if any(term["failure"] for term in terms):
        return np.full(len(inputs), np.nan)
    linear, *trees = sorted(terms, key=itemgetter("term"))
    return sum(
        (predict_tree(tree, inputs) for tree in trees),
        inputs @ linear["weights"] + linear["intercept"],
    )
