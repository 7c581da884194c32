"""Forecasting experiments: feature group ablation, and direct versus recursive day-ahead forecasting."""

from collections.abc import Iterator
from dataclasses import replace
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sqrt, when

from wattloom.functions.clock import hour_interval
from wattloom.models.examples import Examples, WindowShape
from wattloom.models.fitted import (
    MODEL_TERMS_SCHEMA,
    forecast,
    save_models,
    sum_of_terms,
)
from wattloom.models.lag_model import MIN_EXAMPLES
from wattloom.models.linear import fit_linear, fit_linear_from_moments
from wattloom.models.moments import map_region_moments, select_moments
from wattloom.models.specs import REGRESSORS
from wattloom.operators.lags import LAG_FEATURES, with_hourly_window_columns
from wattloom.operators.metrics import evaluate_forecasts
from wattloom.operators.series import Series
from wattloom.operators.windows import (
    DAY_AHEAD_STEPS,
    TRAIN_TEST_SPLIT,
    get_window_feature_names,
    floor_fraction,
)
from wattloom.plans.regressors import regression_examples
from wattloom.sources.archive import latest_loads, read_archive
from wattloom.sources.sinks import write_csv
from wattloom.sources.tables import WEATHER
from wattloom.workspace import resolve_output_folder, stage

_STEPS_PER_DAY = DAY_AHEAD_STEPS
_ERROR_SUMS_SCHEMA = "strategy string, horizon_hours int, origins bigint, squared double, absolute double"


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each region's next-hour ridge regression error without the load, weather or calendar features.

    All four models are fitted in one pass over the training windows. The ``none`` row is the full-feature baseline.
    """
    train, test = regression_examples(read_archive(spark, data_dir), data_dir).split(
        TRAIN_TEST_SPLIT
    )
    group_by_feature = dict.fromkeys(
        ["load_mw", *LAG_FEATURES], "load"
    ) | dict.fromkeys(WEATHER, "weather")
    input_groups = [
        group_by_feature.get(feature, "calendar") for feature in train.shape.features
    ] * train.shape.length
    specs = {
        name: replace(
            REGRESSORS["ridge"],
            without=tuple(
                index for index, group in enumerate(input_groups) if group == name
            ),
        )
        for name in ("none", "load", "weather", "calendar")
    }
    baseline_rmse = F.max(when(col("model_name") == "none", col("rmse"))).over(
        Window.partitionBy("region")
    )
    return evaluate_forecasts(forecast(test, stage(fit_linear(train, specs)))).select(
        "region",
        col("model_name").alias("left_out"),
        col("num_points").alias("test_windows"),
        "rmse",
        "mae",
        (col("rmse") - baseline_rmse).alias("rmse_increase"),
    )


def day_ahead_strategy_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three strategies for forecasting 1 to 24 hours ahead from the last 24 loads, per region on one test set.

    ``direct`` fits a ridge regression per horizon, ``recursive`` feeds the one-hour model its own predictions, and
    ``seasonal`` repeats the previous day. A forecast origin needs 48 consecutive hours around it. The first 80% of
    origins are used for training and those at least a day later for testing, so no training target leaks into the
    test targets. Writes ``models`` and ``metrics`` to the output folder.
    """
    folder = resolve_output_folder(spark, output, "day_ahead_strategy_backtest")
    train, holdout = _build_origin_examples(
        latest_loads(read_archive(spark, data_dir))
    ).split(TRAIN_TEST_SPLIT)
    model_terms = map_region_moments(
        train, _fit_horizon_models, MODEL_TERMS_SCHEMA, {"all": Fraction(1)}
    )
    models = save_models(
        model_terms,
        f"{folder}/models",
        get_window_feature_names(["load_mw"], _STEPS_PER_DAY),
    )
    test = holdout.where(
        col("ts") >= col("last_trained") + hour_interval(_STEPS_PER_DAY)
    )
    error_sums = test.per_block_with(
        models,
        _compute_error_sums,
        f"train_origins bigint, {_ERROR_SUMS_SCHEMA}",
        ["region"],
    )
    metrics = error_sums.groupBy(
        "region", "strategy", "horizon_hours", "train_origins"
    ).agg(
        F.sum("origins").alias("test_origins"),
        sqrt(F.sum("squared") / F.sum("origins")).alias("rmse"),
        (F.sum("absolute") / F.sum("origins")).alias("mae"),
    )
    staged_metrics = stage(metrics)
    write_csv(staged_metrics, f"{folder}/metrics")
    return staged_metrics


def _build_origin_examples(loads: DataFrame) -> Examples:
    """Build one example per gap-free 48-hour window: the last load is the target and ``earlier`` holds the rest."""

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": collect_list("load_mw").over(
                window.rangeBetween(1 - 2 * _STEPS_PER_DAY, -1)
            )
        }

    complete_windows = stage(
        with_hourly_window_columns(
            loads, 2 * _STEPS_PER_DAY - 1, collect_history
        ).where(size("earlier") == 2 * _STEPS_PER_DAY - 1)
    )
    train_size = floor_fraction(col("series_rows"), TRAIN_TEST_SPLIT["train"])
    series = Series.of(complete_windows, ["ts"]).keep_series(train_size >= MIN_EXAMPLES)
    with_cutoff = series.with_totals(
        {"last_trained": F.max(when(col("position") <= train_size, col("ts")))}
    )
    return Examples.of(
        with_cutoff, WindowShape(["earlier"], horizon=0), labels=["ts", "last_trained"]
    )


def _fit_horizon_models(moments: dict[str, dict]) -> list[dict]:
    return [
        term
        for step in range(_STEPS_PER_DAY)
        for term in fit_linear_from_moments(
            select_moments(
                moments["all"], [*range(_STEPS_PER_DAY), _STEPS_PER_DAY + step]
            ),
            {f"horizon_{step + 1:02}": REGRESSORS["ridge"]},
        )
    ]


def _compute_error_sums(
    earlier: np.ndarray, targets: pa.Table, models: list[dict]
) -> Iterator[dict]:
    models = sorted(models, key=itemgetter("model_name"))
    inputs, actual = np.hsplit(np.column_stack([earlier, targets["target"]]), 2)
    recursive = inputs
    for _ in range(_STEPS_PER_DAY):
        recursive = np.column_stack(
            [recursive[:, 1:], sum_of_terms(models[:1], recursive)]
        )
    direct = np.column_stack([sum_of_terms([model], inputs) for model in models])
    metadata = {
        "region": models[0]["region"],
        "train_origins": models[0]["train_windows"],
        "origins": len(inputs),
    }
    for strategy, predicted in {
        "direct": direct,
        "recursive": recursive,
        "seasonal": inputs,
    }.items():
        errors = predicted - actual
        error_sums = {
            "horizon_hours": range(1, _STEPS_PER_DAY + 1),
            "squared": (errors**2).sum(0),
            "absolute": np.abs(errors).sum(0),
        }
        yield error_sums | {
            name: [value] * _STEPS_PER_DAY
            for name, value in (metadata | {"strategy": strategy}).items()
        }
