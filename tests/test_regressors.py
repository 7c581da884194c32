"""Test linear regressors against brute-force references, and tree models and hyperparameter search on held-out accuracy."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.brute_force import HOUR, load_flattened_windows, ridge
from tests.comparison import assert_same_rows, run_reference_sql
from tests.outputs import list_data_files
from tests.tables import timestamp_at
from wattloom.plans.serving import saved_model_scoring, score_saved
from wattloom.sources.partitioned import with_year_month, write_by_month
from wattloom.sources.tables import read_table


def test_saved_models_score_next_hour_without_retraining(spark, steady, tmp_path):
    predictions = saved_model_scoring(spark, steady, str(tmp_path)).toArrow()
    features_pdf = (
        run_reference_sql("model_frame_zero_filled", steady)
        .to_pandas()
        .sort_values(["ts", "row_id"])
    )
    windows_by_region = load_flattened_windows(steady).groupby("region")
    assert predictions.num_rows == windows_by_region.ngroups
    for row in predictions.to_pylist():
        train_windows = windows_by_region.get_group(row["region"])
        latest_window = features_pdf[features_pdf.region == row["region"]].tail(12)
        (expected,) = ridge(train_windows.predictors, train_windows.target_mw)(
            [latest_window.iloc[:, 3:].to_numpy(float).ravel()]
        )
        assert (row["train_windows"], row["forecast_ts"]) == (
            len(train_windows),
            latest_window.ts.max() + HOUR,
        )
        assert row["predicted_mw"] == pytest.approx(expected, abs=1e-3)

    model_files = list_data_files(tmp_path / "models")
    history_df = with_year_month(read_table(spark, steady, "load_history"), "ts")
    write_by_month(
        history_df.withColumn("price", col("row_id") * 2.0), f"{tmp_path}/wider", ["ts"]
    )
    assert_same_rows(
        score_saved(
            spark, steady, models=f"{tmp_path}/models", archive=f"{tmp_path}/wider"
        ),
        predictions,
    )
    assert list_data_files(tmp_path / "models") == model_files
