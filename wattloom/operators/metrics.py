"""Forecast evaluation and model ranking, based on the ``actual_mw`` and ``predicted_mw`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.numeric import FLAT, finite_or_default, is_finite
from wattloom.operators.joins import join_lookup, salted_join
from wattloom.operators.profile import top_n_per_group
from wattloom.workspace import stage

MODEL_KEY = ("region", "model_name")
METRICS = ("rmse", "mae", "r2")


def forecast_error() -> Column:
    return col("predicted_mw") - col("actual_mw")


def filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep forecasts that are finite and were issued no later than their target hour."""
    return forecast_log.where(
        is_finite(col("predicted_mw")) & (col("issued_at") <= col("target_ts"))
    )


def join_forecasts_with_actuals(forecast_log: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each model's latest valid forecast per hour to the actual load.

    ``loads`` must have one row per region and ``ts``.
    """
    joined_df = _get_latest_forecasts(forecast_log).join(
        _select_actuals(loads), ["region", "target_ts"]
    )
    return joined_df.select(*MODEL_KEY, "target_ts", "actual_mw", "predicted_mw")


def reconcile_forecasts(forecast_log: DataFrame, loads: DataFrame) -> DataFrame:
    """Deduplicate the forecasts and label each with a ``verdict``.

    The verdict is ``scored`` if :func:`join_forecasts_with_actuals` includes the forecast, or else the reason why not.
    """
    forecast_key = [*MODEL_KEY, "target_ts"]
    verdict = col("verdict")
    forecasts = stage(
        forecast_log.withColumn(
            "predicted_mw", finite_or_default(col("predicted_mw"))
        ).distinct()
    )
    latest_ids = _get_latest_forecasts(forecast_log).select(
        *forecast_key, col("forecast_id").alias("winner")
    )
    with_latest_id = salted_join(forecasts, latest_ids, forecast_key, "left")
    classified_df = salted_join(
        stage(with_latest_id), _select_actuals(loads), ["region", "target_ts"], "left"
    ).withColumn(
        "verdict",
        when(isnull("predicted_mw"), "no_value")
        .when(col("issued_at") > col("target_ts"), "issued_late")
        .when(col("forecast_id") != col("winner"), "superseded")
        .when(isnull("actual_mw"), "no_actual")
        .otherwise("scored"),
    )
    return classified_df.select(
        "forecast_id",
        *forecast_key,
        verdict,
        when(verdict == "superseded", col("winner")).alias("superseded_by"),
        "predicted_mw",
        "actual_mw",
        when(verdict == "scored", forecast_error()).alias("error_mw"),
    )


def evaluate_forecasts(
    forecasts: DataFrame,
    group_by: Sequence[Column | str] = MODEL_KEY,
    metric_names: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute ``num_points`` and the requested metrics (``bias``, ``mae``, ``rmse``, ``r2``) per group.

    When the actuals are constant, ``r2`` is 1 for an exact forecast and 0 otherwise.
    """
    error = forecast_error()
    mse = avg(error * error)
    is_constant = F.min("actual_mw") == F.max("actual_mw")
    r2 = 1 - try_divide(mse, var_pop("actual_mw"))
    metric_exprs = {
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(mse),
        "r2": when(is_constant, (sqrt(mse) < FLAT).cast("double")).otherwise(r2),
    }
    return forecasts.groupBy(*group_by).agg(
        count("*").alias("num_points"),
        *(metric_exprs[name].alias(name) for name in metric_names),
    )


def model_list_position(model_names: Sequence[str]) -> Column:
    """Return the 1-based position of ``model_name`` in ``model_names``."""
    return array_position(lit(list(model_names)), col("model_name"))


def rank_models(
    metrics: DataFrame, model_order: Sequence[str] | None = None
) -> DataFrame:
    """Add ``model_rank`` and ``is_best`` by ascending RMSE within each region.

    Ties are broken by position in ``model_order``. Without it, RMSE is rounded to six decimals and ties are
    broken by model name.
    """
    order_by = (
        [F.round("rmse", 6), "model_name"]
        if model_order is None
        else [asc_nulls_last("rmse"), model_list_position(model_order)]
    )
    ranked = metrics.withColumn(
        "model_rank", row_number().over(Window.partitionBy("region").orderBy(*order_by))
    )
    return ranked.withColumn(
        "is_best", (col("model_rank") == 1) & col("rmse").isNotNull()
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per region, model and ``metric``. ``is_win`` flags the region's best value, including ties."""
    unpivoted_df = metrics.unpivot(list(MODEL_KEY), list(METRICS), "metric", "value")
    loss = F.round("value", 6) * when(col("metric") == "r2", -1).otherwise(1)
    return unpivoted_df.withColumn(
        "is_win", loss == F.min(loss).over(Window.partitionBy("region", "metric"))
    )


def get_first_forecasts(
    forecasts: DataFrame, models: DataFrame, order_col: str, n: int
) -> DataFrame:
    """Return the first ``n`` forecasts for each region and model in ``models``, numbered in ``step``."""
    selected_df = join_lookup(forecasts, models.select(*MODEL_KEY), MODEL_KEY, "inner")
    return top_n_per_group(selected_df, MODEL_KEY, [order_col], n, "step")


def _get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    latest_first = [desc("issued_at"), desc("forecast_id")]
    return top_n_per_group(
        filter_valid_forecasts(forecast_log),
        [*MODEL_KEY, "target_ts"],
        latest_first,
        1,
        "issue",
    )


def _select_actuals(loads: DataFrame) -> DataFrame:
    return loads.select(
        "region", col("ts").alias("target_ts"), col("load_mw").alias("actual_mw")
    )
