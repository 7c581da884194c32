"""Tests comparing feature ablation, the day-ahead backtest and retraining with brute-force results."""

import math
from random import Random

import numpy as np
import pytest

from tests.brute_force import (
    HOUR,
    build_lag_examples,
    query_loads_by_region,
    ridge,
    iter_region_splits,
)
from tests.comparison import assert_same_rows
from tests.outputs import list_data_files, read_csv_folder
from tests.tables import timestamp_at, make_history_rows, write_tables
from wattloom.models.fitted import load_models
from wattloom.plans import serving
from wattloom.plans.studies import day_ahead_strategy_backtest, feature_group_ablation


def compute_error_metrics(errors) -> list[float]:
    return [math.sqrt(np.mean(errors**2)), np.mean(np.abs(errors))]


def test_feature_group_ablation_matches_brute_force(cramped, steady):
    feature_groups = np.array((["load"] * 5 + ["weather"] * 3 + ["calendar"] * 10) * 12)
    expected = {}
    for region, train, test in iter_region_splits(steady):
        metrics = {}
        for dropped_group in ("none", "load", "weather", "calendar"):
            x_train, x_test = (
                np.stack(list(windows.predictors))[:, feature_groups != dropped_group]
                for windows in (train, test)
            )
            metrics[dropped_group] = compute_error_metrics(
                ridge(x_train, train.target_mw)(x_test) - test.target_mw
            )
            rmse_increase = metrics[dropped_group][0] - metrics["none"][0]
            expected[region, dropped_group] = pytest.approx(
                [len(test), *metrics[dropped_group], rmse_increase], abs=1e-3
            )
    assert {
        row[:2]: list(row[2:])
        for row in feature_group_ablation(cramped, steady).collect()
    } == expected


def test_day_ahead_strategies_are_evaluated_on_same_holdout_origins(cramped, tmp_path):
    irregular_hours = [
        *range(400),
        *range(401, 900),
        *(hour + 0.5 for hour in range(60)),
    ]
    hours_by_region = {"LONG": irregular_hours, "MID": range(172), "FEW": range(171)}
    data_dir = write_tables(
        tmp_path / "data", load_history=make_history_rows(hours_by_region, Random(1))
    )
    expected = {}
    for region, loads in query_loads_by_region("latest_loads", data_dir).items():
        windows = {
            ts: [loads.get(ts + step * HOUR) for step in range(-23, 25)] for ts in loads
        }
        origins = [ts for ts in loads if None not in windows[ts]]
        if (train_size := 4 * len(origins) // 5) < 100:
            continue
        train = np.array([windows[ts] for ts in origins[:train_size]])
        test = np.array(
            [windows[ts] for ts in origins if ts >= origins[train_size - 1] + 24 * HOUR]
        )
        recursive = test.copy()
        for target_index in range(24, 48):
            recursive[:, target_index] = ridge(train[:, :24], train[:, 24])(
                recursive[:, target_index - 24 : target_index]
            )
            direct = ridge(train[:, :24], train[:, target_index])(test[:, :24])
            forecasts = {
                "direct": direct,
                "recursive": recursive[:, target_index],
                "seasonal": test[:, target_index - 24],
            }
            for strategy, predictions in forecasts.items():
                metrics = [
                    len(train),
                    len(test),
                    *compute_error_metrics(predictions - test[:, target_index]),
                ]
                expected[region, strategy, target_index - 23] = pytest.approx(
                    metrics, abs=1e-4
                )
    rows = day_ahead_strategy_backtest(cramped, data_dir, str(tmp_path)).collect()
    assert len(rows) == 2 * 72 and {row[:3]: list(row[3:]) for row in rows} == expected
    assert load_models(cramped, f"{tmp_path}/models").count() == 48
    assert len(read_csv_folder(tmp_path / "metrics")) == 144


def test_retraining_updates_or_removes_models_only_for_changed_regions(
    spark, tmp_path, monkeypatch
):
    history = make_history_rows(
        {
            "SAME": range(300),
            "MOVED": range(300),
            "LOST": range(268),
            "WON": range(267),
        },
        Random(2),
    )
    original_loads = {
        name: {
            ts: load for _, row_region, ts, load, *_ in history if row_region == name
        }
        for name in ("SAME", "MOVED", "WON")
    }
    changes = [
        ("SAME", 5, "set", original_loads["SAME"][timestamp_at(5)]),
        ("SAME", 6, "SET", 1.0),
        ("SAME", 999, "delete", None),
    ]
    changes += [
        ("MOVED", 200, "delete", None),
        ("MOVED", 200, "set", 900.0),
        ("MOVED", 250, "set", math.nan),
    ]
    changes += [("LOST", 267, "delete", 3.0), ("WON", 267, "set", 1100.0)]
    corrections = [
        (correction_id, region, timestamp_at(hour), timestamp_at(2000), *rest)
        for correction_id, (region, hour, *rest) in enumerate(changes)
    ]
    data_dir = write_tables(
        tmp_path / "data", load_history=history, load_corrections=corrections * 2
    )

    expected = {}
    for region, changed_loads in {
        "SAME": {},
        "MOVED": {timestamp_at(200): 900.0, timestamp_at(250): None},
        "WON": {timestamp_at(267): 1100.0},
    }.items():
        old_examples = build_lag_examples(original_loads[region])
        new_examples = build_lag_examples(
            original_loads[region] | changed_loads
        ).dropna()
        predictions = ridge(new_examples.inputs, new_examples.load_mw)(
            new_examples.inputs
        )
        max_shift = (
            np.abs(
                predictions
                - ridge(old_examples.inputs, old_examples.load_mw)(new_examples.inputs)
            ).max()
            if len(old_examples) >= 100
            else None
        )
        expected[region] = pytest.approx(
            [
                len(changed_loads),
                len(new_examples),
                compute_error_metrics(predictions - new_examples.load_mw)[0],
                max_shift,
            ],
            abs=1e-6,
        )

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(serving, "publish", lambda *_: 1 / 0)
        serving.corrections_retrain_job(spark, data_dir, str(tmp_path))
    initial_files = list_data_files(tmp_path / "initial_models")
    models = []
    for _ in range(2):
        rows = serving.corrections_retrain_job(spark, data_dir, str(tmp_path)).collect()
        assert {region: rest for region, *rest in rows} == expected
        models.append(serving.read_current_models(spark, str(tmp_path)).toArrow())
    assert_same_rows(*models)
    assert sorted(models[0]["region"].to_pylist()) == sorted(expected)
    assert list_data_files(tmp_path / "initial_models") == initial_files
    assert set(spark.read.parquet(f"{tmp_path}/revised_models").toPandas().region) == {
        "MOVED",
        "LOST",
        "WON",
    }
