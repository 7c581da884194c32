"""Test executor-side numerical routines against brute-force references. No Spark session is needed."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import ridge
from wattloom.models.examples import WindowShape
from wattloom.models.fitted import try_fit
from wattloom.models.growing import Bins, TreeSample, cumulative_histogram
from wattloom.models.linear import solve_linear_model
from wattloom.models.moments import mean_squared_error, pooled
from wattloom.models.specs import RandomForestSpec, LinearSpec


@pytest.fixture
def problem():
    """Return regression data with features on very different scales, including a constant, a duplicate and an irrelevant one."""
    rng = np.random.default_rng(0)
    base_features = rng.normal(size=(400, 4)) * [1000, 1, 0.1, 1] + [5000, 0, 2020, 0]
    features = np.column_stack([base_features, np.full(400, 0.1), base_features[:, 0]])
    return features, base_features @ [0.5, 30, -100, 0] + rng.normal(size=400)


def compute_moments(features, targets):
    values = np.column_stack([features, targets])
    scatter = np.cov(values.T, ddof=0) * len(values)
    return {
        "count": len(values),
        "mean": values.mean(axis=0),
        "scatter": scatter.ravel(),
    }


def get_tree_depth(tree, node=0):
    return (
        0
        if tree["left"][node] == node
        else 1
        + max(get_tree_depth(tree, tree[side][node]) for side in ("left", "right"))
    )


def test_pooled_block_moments_match_full_dataset_moments(problem):
    features, targets = problem
    merged = pooled(
        compute_moments(features[:30], targets[:30]),
        compute_moments(features[30:], targets[30:]),
    )
    for name, value in compute_moments(features, targets).items():
        np.testing.assert_allclose(merged[name], value, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("penalty", [0.0, 1.0, 500.0])
def test_ridge_from_moments_matches_ridge_from_rows(problem, penalty):
    features, targets = problem
    model = solve_linear_model(
        compute_moments(features, targets), LinearSpec(ridge=penalty)
    )
    predictions = features @ model["weights"] + model["intercept"]
    np.testing.assert_allclose(
        predictions, ridge(features, targets, penalty)(features), atol=1e-6
    )
    assert mean_squared_error(
        compute_moments(features, targets), model
    ) == pytest.approx(np.mean((predictions - targets) ** 2))


@pytest.mark.parametrize("penalty", [0.001, 0.3])
def test_lasso_satisfies_kkt_conditions(problem, penalty):
    features, targets = problem
    model = solve_linear_model(
        compute_moments(features, targets), LinearSpec(lasso=penalty)
    )
    residuals = targets - features @ model["weights"] - model["intercept"]
    negative_gradient = (features - features.mean(axis=0)).T @ residuals / len(targets)
    is_active = model["weights"] != 0
    np.testing.assert_allclose(
        negative_gradient[is_active],
        penalty * np.sign(model["weights"][is_active]),
        atol=1e-6,
    )
    assert (np.abs(negative_gradient[~is_active]) <= penalty + 1e-6).all()
    assert is_active[3] == (penalty < 0.1)


def test_block_histograms_sum_exactly_to_full_histogram():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(20_000, 3))
    targets = rng.normal(size=20_000)
    row_numbers = np.arange(20_000)
    bins = Bins.of(features, np.abs(targets).max())

    def compute_histogram(indices):
        sample = TreeSample(
            bins.codes(features[indices]),
            row_numbers[indices],
            targets[indices] / bins.unit,
            RandomForestSpec(1, depth=1),
            1,
        )
        return cumulative_histogram(
            sample.codes, sample.tallies, sample.rows(1), bins.firsts, len(bins.edges)
        )

    np.testing.assert_array_equal(
        sum(map(compute_histogram, np.array_split(row_numbers, 7))),
        compute_histogram(row_numbers),
    )


def test_every_tree_bootstraps_from_all_parts_of_a_long_series():
    for start in (1, 10**6, 10**10):
        row_numbers, zeros = np.arange(start, start + 2000), np.zeros((2000, 1))
        bootstrap_samples = [
            TreeSample(
                zeros,
                row_numbers,
                zeros[:, 0],
                RandomForestSpec(80, depth=12),
                tree_number,
            ).rows(1)
            for tree_number in range(1, 81)
        ]
        assert all(
            len(rows) / 2000 == pytest.approx(1 - 1 / np.e, abs=0.05)
            for rows in bootstrap_samples
        )
        assert len(set(np.concatenate(bootstrap_samples))) == 2000


def test_windows_skip_gaps_and_duplicate_rows():
    row_numbers = [9, 0, 1, 2, 3, 2, 7, 8, 10]
    features, targets = WindowShape(["x"], length=2, horizon=2).cut(
        pa.table({"number": row_numbers, "x": row_numbers})
    )
    assert features.tolist() == [[0, 1], [7, 8]]
    assert targets["number"].to_pylist() == [3, 10]


def test_failed_fit_returns_failure_row():
    (row,) = try_fit("huge", lambda: [{"weights": np.array([1e300]) ** 2}])
    assert row["model_name"] == "huge" and "overflow" in row["failure"]
