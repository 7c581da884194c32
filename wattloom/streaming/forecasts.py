"""Streaming jobs that forecast next-hour load from the live feed and evaluate incoming supplier forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.models.fitted import load_models, save_models
from wattloom.models.lag_model import (
    fit_lag_models,
    build_lag_examples,
    forecast_next_hour,
)
from wattloom.operators.grid import filter_on_the_hour, settled_loads
from wattloom.operators.lags import LAGS
from wattloom.operators.metrics import (
    MODEL_KEY,
    evaluate_forecasts,
    join_forecasts_with_actuals,
    filter_valid_forecasts,
)
from wattloom.sources.archive import latest_loads, read_archive
from wattloom.sources.cells import CellTable, Journal, reading_journal
from wattloom.sources.tables import SCHEMAS
from wattloom.streaming.runner import (
    arrived_readings,
    lagged_cells,
    load_stream,
    read_stream,
    run_stream,
    stream_layout,
)
from wattloom.workspace import run_once, resolve_output_folder

_DAILY_METRICS_SCHEMA = "region string, model_name string, day date, num_points bigint, bias double, mae double, rmse double"


def stream_next_hour_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a lag model per region on the archive, then update ``forecasts`` as live readings arrive.

    The models are saved before the stream first starts and are reused on restart.
    """
    folder = resolve_output_folder(spark, output, "stream_next_hour_forecast")
    journal = reading_journal(spark, folder, stream_layout(spark, data_dir, folder))
    schema = "region string, forecast_ts timestamp_ntz, predicted_mw double"
    table = CellTable(
        spark,
        f"{folder}/forecasts",
        schema,
        journal.layout,
        time="forecast_ts",
        is_hourly=True,
    )

    def train_models() -> None:
        training_df = build_lag_examples(latest_loads(read_archive(spark, data_dir)))
        save_models(fit_lag_models(training_df), f"{folder}/models", list(LAGS))

    run_once(spark, f"{folder}/_TRAINED", train_models)
    models = load_models(spark, f"{folder}/models")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_cells, input_cells = lagged_cells(
            journal.layout,
            journal.append(filter_on_the_hour(arrived_readings(batch_df)), batch_id),
        )
        table.write(
            forecast_next_hour(settled_loads(journal.read(input_cells)), models),
            affected_cells,
        )

    run_stream(load_stream(spark, data_dir), folder, process_batch)
    return table.read()


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain error metrics per model, region and day in ``daily_metrics``. Reissued forecasts replace older ones."""
    folder = resolve_output_folder(spark, output, "stream_forecast_monitor")
    layout = stream_layout(spark, data_dir, folder, "load_history", "ts")
    journal = Journal(
        spark,
        f"{folder}/forecasts",
        f"{SCHEMAS['forecast_log']}, batch bigint",
        layout,
        "target_ts",
    )
    actuals = CellTable(
        spark,
        f"{folder}/actuals",
        "region string, ts timestamp_ntz, load_mw double",
        layout,
    )
    table = CellTable(
        spark,
        f"{folder}/daily_metrics",
        _DAILY_METRICS_SCHEMA,
        layout,
        time="day",
        is_hourly=True,
    )
    run_once(
        spark,
        f"{folder}/_ARRANGED",
        lambda: actuals.write(latest_loads(read_archive(spark, data_dir))),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_cells = journal.append(filter_valid_forecasts(batch_df), batch_id)
        joined_df = join_forecasts_with_actuals(
            journal.read(affected_cells), actuals.read(affected_cells)
        )
        day = col("target_ts").cast("date").alias("day")
        table.write(
            evaluate_forecasts(joined_df, [*MODEL_KEY, day], ["bias", "mae", "rmse"])
        )

    run_stream(read_stream(spark, data_dir, "forecast_log"), folder, process_batch)
    return table.read()
