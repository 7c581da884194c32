"""Jobs that forecast beyond the end of the archive, and a backtest that measures their accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    map_from_arrays,
    raise_error,
    sqrt,
    transform,
    when,
)

from wattloom.functions.clock import hour_interval
from wattloom.functions.numeric import dot
from wattloom.models.fitted import load_models, save_models
from wattloom.models.lag_model import (
    backtest_by_month,
    fit_lag_models,
    build_lag_examples,
    predict_from_lags,
    forecast_recursively,
)
from wattloom.models.search import fit_models
from wattloom.models.specs import REGRESSORS
from wattloom.operators.corrections import deciding_corrections
from wattloom.operators.frames import build_regression_frame
from wattloom.operators.joins import join_lookup
from wattloom.operators.lags import LAGS
from wattloom.operators.windows import (
    DAY_AHEAD_STEPS,
    REGRESSION_WINDOW_LENGTH,
    build_latest_windows,
    get_window_feature_names,
)
from wattloom.plans.regressors import regression_examples
from wattloom.sources.archive import read_holidays_if_needed, latest_loads, read_archive
from wattloom.sources.sinks import publish
from wattloom.sources.tables import get_input_fingerprint, read_table
from wattloom.workspace import run_once, resolve_output_folder, stage

_LAG_MODEL_COLUMNS = ("region", "train_windows", "intercept", "weights")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model per region, then reload it to forecast the hour after the region's last row."""
    folder = resolve_output_folder(spark, output, "saved_model_scoring")
    train_and_save(spark, data_dir, folder)
    return score_saved(spark, data_dir, models=f"{folder}/models")


def train_and_save(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    archive: str | None = None,
) -> DataFrame:
    """Fit a ridge regression per region on all its windows and save it under ``models``, overwriting older models."""
    examples = regression_examples(read_archive(spark, data_dir, archive), data_dir)
    fitted_models = fit_models(examples, {"ridge": REGRESSORS["ridge"]})
    saved_models = save_models(
        fitted_models,
        f"{resolve_output_folder(spark, output, 'train_and_save')}/models",
        examples.shape.predictors,
    )
    return saved_models.select("region", "model_name", "train_windows", "failure")


def score_saved(
    spark: SparkSession, data_dir: str, *, models: str, archive: str | None = None
) -> DataFrame:
    """Forecast the hour after each region's last row with the models that ``train_and_save`` wrote to ``models``.

    Weights are matched to inputs by their saved names, so columns can be added to the archive after training.
    """
    archive_df = read_archive(spark, data_dir, archive)
    features_df, features = build_regression_frame(
        archive_df, read_holidays_if_needed(archive_df, data_dir)
    )
    input_names = lit(get_window_feature_names(features, REGRESSION_WINDOW_LENGTH))
    windows = build_latest_windows(
        features_df, features, REGRESSION_WINDOW_LENGTH
    ).withColumn("inputs", map_from_arrays(input_names, "inputs"))

    def get_predictor_value(name: Column) -> Column:
        return coalesce(
            col("inputs")[name],
            raise_error(concat(lit("The archive lacks predictor "), name)),
        )

    inputs = transform("predictors", get_predictor_value)
    return windows.join(load_models(spark, models), "region").select(
        "region",
        "train_windows",
        (col("ts") + hour_interval(1)).alias("forecast_ts"),
        (col("intercept") + dot(col("weights"), inputs)).alias("predicted_mw"),
    )


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next 24 hours by applying the next-hour model recursively to its own predictions."""
    loads = stage(latest_loads(read_archive(spark, data_dir)))
    return forecast_recursively(
        loads, fit_lag_models(build_lag_examples(loads)), DAY_AHEAD_STEPS
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-hour model's errors per region and month, retraining on all earlier data for each month."""
    return backtest_by_month(
        stage(build_lag_examples(latest_loads(read_archive(spark, data_dir))))
    )


def corrections_retrain_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the saved next-hour models after audit corrections and report how much their forecasts change.

    Models trained on the uncorrected archive are saved once under ``initial_models`` and never modified. Only regions
    with changed loads are retrained, into ``revised_models``, where a row with null weights is a tombstone for a model
    with too few examples left. ``read_current_models`` merges the two tables. The revisions depend only on the inputs,
    so the job is idempotent, even after an interrupted run.
    """
    folder = resolve_output_folder(spark, output, "corrections_retrain_job")
    original_loads = stage(latest_loads(read_archive(spark, data_dir)))
    initial_path = f"{folder}/initial_models"
    marker_path = f"{initial_path}/_trained_{get_input_fingerprint(spark, data_dir, ['load_history'])}"
    run_once(
        spark,
        marker_path,
        lambda: save_models(
            fit_lag_models(build_lag_examples(original_loads)), initial_path, list(LAGS)
        ),
    )

    joined = original_loads.join(
        deciding_corrections(read_table(spark, data_dir, "load_corrections")),
        ["region", "ts"],
        "full",
    )
    corrected_mw = when(isnull("decision"), col("load_mw")).otherwise(
        col("decision.load_mw")
    )
    corrected_loads = stage(
        joined.withColumns(
            {
                "load_mw": corrected_mw,
                "is_same": corrected_mw.eqNullSafe(col("load_mw")),
            }
        ).drop("decision")
    )
    change_counts = stage(
        corrected_loads.where("NOT is_same")
        .groupBy("region")
        .agg(count("*").alias("changed_loads"))
    )
    examples = stage(build_lag_examples(corrected_loads.dropna().drop("is_same")))
    retrained_models = fit_lag_models(join_lookup(examples, change_counts, how="inner"))
    publish(
        change_counts.join(retrained_models, "region", "left").select(
            *_LAG_MODEL_COLUMNS
        ),
        f"{folder}/revised_models",
    )

    for prediction_col, models in (
        ("old_mw", load_models(spark, initial_path)),
        ("new_mw", read_current_models(spark, folder)),
    ):
        with_weights = join_lookup(
            examples, models.select("region", "intercept", "weights")
        )
        examples = with_weights.withColumn(prediction_col, predict_from_lags()).drop(
            "intercept", "weights"
        )
    new_mw, old_mw = col("new_mw"), col("old_mw")
    metrics = (
        examples.dropna(subset="new_mw")
        .groupBy("region")
        .agg(
            count("*").alias("train_examples"),
            sqrt(avg((new_mw - col("load_mw")) ** 2)).alias("rmse"),
            F.max(F.abs(new_mw - old_mw)).alias("max_shift_mw"),
        )
    )
    return change_counts.join(metrics, "region", "right").fillna({"changed_loads": 0})


def read_current_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read each region's current model from the output folder of ``corrections_retrain_job``."""
    revised_models = spark.read.parquet(f"{folder}/revised_models")
    unchanged_models = load_models(spark, f"{folder}/initial_models").join(
        revised_models, "region", "left_anti"
    )
    return (
        unchanged_models.select(*_LAG_MODEL_COLUMNS)
        .union(revised_models)
        .dropna(subset="weights")
    )
