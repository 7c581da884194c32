"""The light next-hour model: ridge regression on the loads one hour, one day and one week earlier."""

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from wattloom.functions.clock import hour_interval, month_start, interval_to_hours
from wattloom.models.fitted import MODEL_TERMS_SCHEMA
from wattloom.models.linear import fit_linear_from_moments, solve_linear_model
from wattloom.models.moments import moment_aggregates, pooled
from wattloom.models.specs import REGRESSORS
from wattloom.operators.joins import join_lookup
from wattloom.operators.lags import (
    MAX_LAG,
    LAGS,
    with_hourly_window_columns,
    lag_by_hours,
    with_clock_lags,
)
from wattloom.operators.metrics import forecast_error
from wattloom.operators.tasks import map_records, to_records, build_result_schemas

MIN_EXAMPLES = 100


def build_lag_examples(loads: DataFrame) -> DataFrame:
    """The loads whose three lags are all known. ``loads`` has one row per region and ``ts``."""
    return with_clock_lags(loads).select("region", "ts", *LAGS, "load_mw").dropna()


def fit_lag_models(examples: DataFrame) -> DataFrame:
    """One model per region that has enough examples."""
    moments = examples.groupBy("region").agg(*moment_aggregates([*LAGS, "load_mw"]))
    specs = {"ridge": REGRESSORS["ridge"]}
    return map_records(
        moments.where(col("count") >= MIN_EXAMPLES),
        lambda record: fit_linear_from_moments(record, specs),
        MODEL_TERMS_SCHEMA,
    )


def predict_from_lags(lagged: list[Column] | None = None) -> Column:
    """The output of the row's ``intercept`` and ``weights`` for its lag columns, or for the given three loads."""
    loads = lagged or [col(name) for name in LAGS]
    return sum(
        (col("weights")[index] * load for index, load in enumerate(loads)),
        col("intercept"),
    )


def forecast_next_hour(loads: DataFrame, models: DataFrame) -> DataFrame:
    """The ``predicted_mw`` for every ``forecast_ts`` whose three lags are among the loads, known itself or not."""

    def lags_of_next_hour(window: WindowSpec) -> dict[str, Column]:
        return {name: lag_by_hours(window, back - 1) for name, back in LAGS.items()}

    inputs = with_hourly_window_columns(loads, MAX_LAG, lags_of_next_hour)
    scored = join_lookup(
        inputs.dropna(),
        models.select("region", "intercept", "weights").dropna(),
        how="inner",
    )
    return scored.select(
        "region",
        (col("ts") + hour_interval(1)).alias("forecast_ts"),
        predict_from_lags().alias("predicted_mw"),
    )


def forecast_recursively(loads: DataFrame, models: DataFrame, steps: int) -> DataFrame:
    """Forecast the hours after each region's last load, feeding forecasts back in. Its mean load fills any gap."""
    ends = loads.groupBy("region").agg(
        F.max("ts").alias("last_ts"), avg("load_mw").alias("mean_mw")
    )
    starts = models.select("region", "intercept", "weights").join(ends, "region")
    age = col("last_ts") - col("ts")
    recent = join_lookup(loads, starts, how="inner").where(
        (age < hour_interval(MAX_LAG)) & (age == hour_interval(interval_to_hours(age)))
    )
    by_age = map_from_entries(
        collect_list(struct(interval_to_hours(age).cast("int"), "load_mw"))
    )
    weeks = recent.groupBy(*starts.columns).agg(by_age.alias("by_age"))

    def extended(series: Column, _: Column) -> Column:
        return array_append(
            series,
            predict_from_lags([element_at(series, -back) for back in LAGS.values()]),
        )

    ages = sequence(lit(MAX_LAG - 1), lit(0))
    last_week = transform(
        ages, lambda back: coalesce(try_element_at("by_age", back), "mean_mw")
    )
    ahead = F.slice(
        aggregate(sequence(lit(1), lit(steps)), last_week, extended), MAX_LAG + 1, steps
    )
    listed = weeks.select(
        "region", "last_ts", posexplode(ahead).alias("index", "predicted_mw")
    )
    step = col("index") + 1
    forecast_ts = col("last_ts") + hour_interval(step)
    return listed.select(
        "region", step.alias("step"), forecast_ts.alias("forecast_ts"), "predicted_mw"
    )


def backtest_by_month(examples: DataFrame) -> DataFrame:
    """Score each month with a model of all earlier ones.

    Each month is reduced to its moments once, and those add up along the calendar, so retraining costs no
    further pass over the examples.
    """
    keys = ["region", "month_start"]
    dated = examples.withColumn("month_start", month_start(col("ts")))
    schema, arrow = build_result_schemas(
        dated, keys, "train_windows bigint, intercept double, weights array<double>"
    )

    def of_region(months: pa.Table) -> pa.Table:
        (earlier, *later), models = (
            sorted(to_records(months), key=itemgetter("month_start")),
            [],
        )
        for month in later:
            if earlier["count"] >= MIN_EXAMPLES:
                models.append(month | solve_linear_model(earlier, REGRESSORS["ridge"]))
            earlier = pooled(earlier, month)
        return pa.Table.from_pylist(models, arrow)

    monthly = dated.groupBy(*keys).agg(*moment_aggregates([*LAGS, "load_mw"]))
    scored = join_lookup(
        dated, monthly.groupBy("region").applyInArrow(of_region, schema), keys, "inner"
    )
    error = forecast_error()
    return (
        scored.withColumns(
            {"actual_mw": col("load_mw"), "predicted_mw": predict_from_lags()}
        )
        .groupBy(*keys, col("train_windows").alias("train_examples"))
        .agg(
            count("*").alias("test_examples"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(F.abs(col("lag_1h") - col("actual_mw"))).alias("baseline_mae"),
        )
    )
