"""Brute-force reference implementations of the models, using input rows prepared by DuckDB."""

from datetime import timedelta

import numpy as np
import pandas as pd

from tests.comparison import run_reference_sql

HOUR = timedelta(hours=1)
LAG_HOURS = (1, 24, 168)


def ridge(features, targets, penalty: float = 1.0):
    """Fit a ridge regression by least squares on the penalty-augmented matrix and return its prediction function."""
    features, targets = np.stack(list(features)), np.asarray(targets)
    feature_means = features.mean(axis=0)
    num_features = features.shape[1]
    augmented = np.vstack(
        [features - feature_means, np.sqrt(penalty) * np.eye(num_features)]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(targets - targets.mean(), np.zeros(num_features))
    )[0]
    return (
        lambda rows: (np.stack(list(rows)) - feature_means) @ weights + targets.mean()
    )


def load_flattened_windows(data_dir: str) -> pd.DataFrame:
    """Load all 12-row windows in time order, indexed by ``row_id``, adding the last load before the target as ``last_mw``."""
    windows = (
        run_reference_sql("flat_windows_12", data_dir)
        .to_pandas()
        .sort_values(["ts", "row_id"])
        .set_index("row_id")
    )
    return windows.assign(last_mw=[features[-18] for features in windows.predictors])


def iter_region_splits(data_dir: str):
    """Yield ``(region, train, test)`` for each region that has training windows."""
    for region, windows in load_flattened_windows(data_dir).groupby("region"):
        if (windows.split == "train").any():
            yield region, windows[windows.split == "train"], windows[
                windows.split == "test"
            ]


def assert_beats_persistence_baseline(forecasts, data_dir):
    forecasts = forecasts.set_index("row_id")
    splits = list(iter_region_splits(data_dir))
    assert sorted(forecasts.index) == sorted(
        row_id for _, _, test in splits for row_id in test.index
    )
    assert np.isfinite(forecasts.predicted_mw).all()
    for _, train, test in splits:
        np.testing.assert_array_equal(forecasts.actual_mw[test.index], test.target_mw)
        if len(train) >= 300 and test.target_mw.nunique() > 1:
            total_abs_error = (
                (forecasts.predicted_mw[test.index] - test.target_mw).abs().sum()
            )
            assert total_abs_error < 0.5 * (test.last_mw - test.target_mw).abs().sum()


def query_loads_by_region(statement_name: str, data_dir: str) -> dict[str, dict]:
    rows = run_reference_sql(statement_name, data_dir).to_pandas().sort_values("ts")
    return {
        region: dict(zip(loads.ts, loads.load_mw))
        for region, loads in rows.groupby("region")
    }


def build_lag_examples(loads: dict) -> pd.DataFrame:
    rows = [
        (ts, [loads.get(ts - lag * HOUR) for lag in LAG_HOURS], load)
        for ts, load in loads.items()
    ]
    return pd.DataFrame(
        [row for row in rows if None not in row[1]], columns=["ts", "inputs", "load_mw"]
    )


def fit_lag_models(data_dir: str) -> dict:
    """Fit a ridge regression on three lag features for each region with at least 100 examples."""
    examples = {
        region: build_lag_examples(loads)
        for region, loads in query_loads_by_region("latest_loads", data_dir).items()
    }
    return {
        region: ridge(rows.inputs, rows.load_mw)
        for region, rows in examples.items()
        if len(rows) >= 100
    }
