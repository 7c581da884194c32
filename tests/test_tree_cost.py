"""Tests that histogram optimisations in tree training do not change the results."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from wattloom.models import examples, growing
from wattloom.models.specs import REGRESSORS, TreeSpec

SMALL_TREE_SPECS = {
    name: replace(spec, trees=3)
    for name, spec in REGRESSORS.items()
    if isinstance(spec, TreeSpec)
}
WINDOW_SHAPE = examples.WindowShape(
    ["load_mw", "temperature", "hour", "weekday", "month"], 12
)


def make_region_table(num_hours: int) -> pa.Table:
    rng = np.random.default_rng(7)
    hour = np.arange(num_hours)
    load = 500 + 80 * np.sin(hour * np.pi / 12) + rng.normal(0, 5, num_hours)
    features = (
        load,
        rng.normal(size=num_hours).cumsum(),
        hour % 24,
        hour // 24 % 7,
        hour // 730,
    )
    window_columns = {
        "number": hour + 1 - WINDOW_SHAPE.reach,
        "windows": [num_hours - WINDOW_SHAPE.reach] * num_hours,
        "target": load,
    }
    return pa.table(
        dict(
            zip(WINDOW_SHAPE.features, features),
            **window_columns,
            region=["A"] * num_hours,
            block=[-1] * num_hours,
        )
    )


def test_bundled_histogram_is_exact_with_empty_bins():
    rng = np.random.default_rng(8)
    inputs, _ = WINDOW_SHAPE.cut(make_region_table(4000))
    bins = growing.Bins.of(inputs, 1.0)
    row_indices = np.arange(0, 1500, 2)
    weights = rng.integers(-(2**40), 2**40, 750)
    codes = bins.codes(inputs[:1500])
    num_bins = len(bins.edges)
    expected = [
        weights[(codes[row_indices] == code).any(axis=1)].sum()
        for code in range(num_bins)
    ]
    bundles = growing.Bundles.of(codes, num_bins, rng.permutation(codes.shape[1]))
    assert 0 in expected and bundles.tally(row_indices, weights).tolist() == expected


@pytest.mark.parametrize("name", ["leafwise_boosted", "deep_boosted", "boosted"])
def test_root_histogram_avoids_per_window_accumulation(name):
    inputs, targets = WINDOW_SHAPE.cut(make_region_table(12_000))
    bins = growing.Bins.of(inputs, 1000.0)
    codes = bins.codes(inputs)
    bin_layout = (bins.firsts, len(bins.edges))
    bundles = growing.Bundles.of(
        codes, len(bins.edges), np.arange(60).reshape(12, 5).T.ravel()
    )
    residuals = (np.asarray(targets["target"]) - 500) / bins.unit
    sample = growing.TreeSample(
        codes, np.asarray(targets["number"]), residuals, SMALL_TREE_SPECS[name], 1
    )
    with patch.object(growing, "_tally", wraps=growing._tally) as tally_spy:
        histogram = growing.cumulative_histogram(
            codes, sample.tallies, sample.rows(1), *bin_layout, bundles
        )
    assert not tally_spy.called
    np.testing.assert_array_equal(
        histogram,
        growing.cumulative_histogram(
            codes, sample.tallies, sample.rows(1), *bin_layout
        ),
    )


@pytest.mark.parametrize("windows", [65_535, 65_536])
def test_packed_count_does_not_overflow_into_sum(windows):
    codes = np.zeros((windows, 1), np.uint8)
    sample = growing.TreeSample(
        codes,
        np.arange(windows),
        np.full(windows, -(2.0**28)),
        SMALL_TREE_SPECS["boosted"],
        1,
    )
    histogram = growing.cumulative_histogram(
        codes, sample.tallies, sample.rows(1), np.array([0]), 1
    )
    assert histogram.tolist() == [[windows], [-windows * 2**28]]


def build_verified_bundles(inputs: np.ndarray) -> growing.Bundles:
    """Build feature bundles and assert that their histograms are exact for a small and a large node."""
    rng = np.random.default_rng(9)
    bins = growing.Bins.of(inputs, 1.0)
    codes = bins.codes(inputs)
    num_bins = len(bins.edges)
    bundles = growing.Bundles.of(codes, num_bins, np.arange(codes.shape[1]))
    for row_indices in (np.arange(0, len(codes), 3), np.arange(len(codes))):
        weights = rng.integers(-(2**40), 2**40, len(row_indices))
        expected = [
            weights[(codes[row_indices] == code).any(axis=1)].sum()
            for code in range(num_bins)
        ]
        assert bundles.tally(row_indices, weights).tolist() == expected
    return bundles


def test_redundant_features_add_no_bundle_columns():
    rng = np.random.default_rng(10)
    load = rng.normal(size=3000)
    hour = rng.integers(24, size=3000)
    inputs = np.column_stack([np.sin(hour * np.pi / 12), load, hour, load, hour < 6])
    assert build_verified_bundles(inputs).codes.shape[1] == 2


@pytest.mark.parametrize(
    ("windows", "odd"), [(1, 0), (2, 1), (3000, 0), (3000, 1234), (3000, 2999)]
)
def test_features_differing_in_one_window_keep_separate_histograms(windows, odd):
    inputs = np.column_stack([np.arange(windows) % 24.0] * 2)
    inputs[odd, 0] = (inputs[odd, 0] + 5) % 24
    build_verified_bundles(inputs)


def test_sparse_flags_do_not_inflate_large_bundle():
    rng = np.random.default_rng(11)
    hour = np.arange(14_000)
    wind_speeds = rng.normal(size=(len(hour), 1)) + rng.normal(0, 0.3, (len(hour), 2))
    flags = [(hour + lag) % 4000 < 24 for lag in range(12)]
    assert len(
        build_verified_bundles(np.column_stack([wind_speeds, *flags])).members
    ) < 2 * len(build_verified_bundles(wind_speeds).members)


def test_binning_uses_inclusive_upper_edges():
    values = np.random.default_rng(12).normal(size=(500, 20)).round(1)
    bins = growing.Bins.of(values, 1.0)
    inputs = np.vstack([values, [np.inf] * 20, [-np.inf] * 20])
    expected = [
        upper_edges.searchsorted(feature_values)
        for upper_edges, feature_values in zip(
            np.split(bins.edges, bins.firsts[1:]), inputs.T
        )
    ]
    np.testing.assert_array_equal(
        bins.codes(inputs), bins.firsts + np.transpose(expected)
    )
