"""Ensemble jobs: a pooled model across all regions and a stacked blend of supplier forecasts."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_list, lit, size, sort_array, struct

from wattloom.models.changes import (
    CHANGE_REACH,
    EARLIER_CHANGES,
    MAX_CHANGE,
    changed,
    daily_shape,
    with_changes,
)
from wattloom.models.examples import Examples, WindowShape
from wattloom.models.fitted import forecast, save_models
from wattloom.models.search import fit_models
from wattloom.models.specs import REGRESSORS
from wattloom.operators.encoding import (
    get_category_sizes,
    fit_category_indexes,
    with_category_indexes,
)
from wattloom.operators.enrich import with_holiday_flag, with_region_attributes
from wattloom.operators.fill import fill_forward_backward
from wattloom.operators.frames import build_archive_series
from wattloom.operators.joins import join_lookup
from wattloom.operators.keyed import KeyedRows
from wattloom.operators.metrics import MODEL_KEY, evaluate_forecasts
from wattloom.operators.series import Series
from wattloom.operators.windows import (
    REGRESSION_WINDOW_LENGTH,
    TRAIN_TEST_SPLIT,
    window_number,
    window_split,
)
from wattloom.plans.evaluation import scored_forecasts
from wattloom.sources.archive import read_archive
from wattloom.sources.feeds import read_holidays
from wattloom.sources.sinks import publish, write_csv
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_output_folder, stage


def pooled_region_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_change: float = MAX_CHANGE,
) -> DataFrame:
    """Forecast each region's test period with one pooled model, which also covers new and short-history regions.

    The model is fitted on all training targets, with load changes winsorised at ``max_change``. Interaction terms add
    per-market daily seasonality to the shared one. The MLlib pipeline is saved under ``model`` and the market indexes
    under ``mappings``. If the training set is empty, no model is fitted and the previous load is used as the forecast.
    """
    output_dir = resolve_output_folder(spark, output, "pooled_region_forecast")
    targets_df = _build_pooled_targets(spark, data_dir, max_change)
    is_train = col("split") == "train"
    mappings_df = publish(
        fit_category_indexes(targets_df.where(is_train), ["market"]),
        f"{output_dir}/mappings",
    )
    seasonality = daily_shape(col("ts"))
    features_df = with_category_indexes(
        targets_df, mappings_df, get_category_sizes(mappings_df, ["market"])
    ).withColumns(seasonality)
    train_df = features_df.where(is_train)
    test_df = features_df.where(~is_train)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", lit(0.0))
    else:
        model = _build_pooled_pipeline(list(seasonality)).fit(train_df)
        model.write().overwrite().save(f"{output_dir}/model")
        scored_df = model.transform(test_df)
    predicted_mw = changed(col("last_mw"), col("prediction")).alias("predicted_mw")
    forecasts_df = publish(
        scored_df.select("row_id", "region", "ts", "actual_mw", predicted_mw),
        f"{output_dir}/forecasts",
    )
    write_csv(evaluate_forecasts(forecasts_df, ["region"]), f"{output_dir}/metrics")
    return forecasts_df


def stacked_forecast_blend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge blend of supplier forecasts per region and apply it to the last 20% of hours."""
    forecasts_df = stage(scored_forecasts(spark, data_dir))
    suppliers = forecasts_df.select(*MODEL_KEY).distinct().groupBy("region")
    suppliers = stage(
        suppliers.agg(sort_array(collect_list("model_name")).alias("suppliers"))
    )

    def aggregate_complete_hours(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("region", "target_ts", "actual_mw").agg(
            sort_array(collect_list(struct("model_name", "predicted_mw")))[
                "predicted_mw"
            ].alias("forecasts"),
            avg("predicted_mw").alias("mean_forecast_mw"),
        )
        joined_df = join_lookup(
            hourly_df, suppliers.select("region", size("suppliers").alias("expected"))
        )
        return joined_df.where(size("forecasts") == col("expected"))

    series = Series.of(
        KeyedRows.of(forecasts_df).map(aggregate_complete_hours), ["target_ts"]
    )
    window_shape = WindowShape(["forecasts"], horizon=0)
    examples = Examples.of(
        series, window_shape, "actual_mw", ["target_ts", "mean_forecast_mw"]
    )
    train, test = examples.split(TRAIN_TEST_SPLIT)
    models_df = fit_models(train, {"blend": REGRESSORS["ridge"]}).join(
        suppliers, "region"
    )
    saved_models = save_models(
        models_df,
        f"{resolve_output_folder(spark, output, 'stacked_forecast_blend')}/models",
        col("suppliers"),
    )
    return forecast(test, saved_models).select(
        "region", "target_ts", "actual_mw", "predicted_mw", "mean_forecast_mw"
    )


def _build_pooled_targets(
    spark: SparkSession, data_dir: str, max_change: float
) -> DataFrame:
    """Return the target rows with their ``split``, market, holiday flag, and current and lagged load changes."""
    loads_df = read_archive(spark, data_dir).select("row_id", "region", "ts", "load_mw")
    lagged_df = with_changes(
        fill_forward_backward(build_archive_series(loads_df, CHANGE_REACH)), max_change
    ).done()
    targets_df = lagged_df.where(window_number(REGRESSION_WINDOW_LENGTH) > 0).select(
        "row_id",
        "region",
        "ts",
        window_split(REGRESSION_WINDOW_LENGTH, TRAIN_TEST_SPLIT).alias("split"),
        col("load_mw").alias("actual_mw"),
        "last_mw",
        "change",
        *EARLIER_CHANGES,
    )
    enriched_df = with_region_attributes(
        targets_df, read_table(spark, data_dir, "grid_regions"), "market"
    )
    return stage(with_holiday_flag(enriched_df, read_holidays(spark, data_dir)))


def _build_pooled_pipeline(seasonality_columns: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCol="market_index", outputCol="market_vector", handleInvalid="keep"
            ),
            VectorAssembler(inputCols=seasonality_columns, outputCol="shape"),
            Interaction(inputCols=["market_vector", "shape"], outputCol="market_shape"),
            VectorAssembler(
                inputCols=[*EARLIER_CHANGES, "shape", "market_shape"],
                outputCol="features",
            ),
            LinearRegression(labelCol="change", regParam=1e-4),
        ]
    )
