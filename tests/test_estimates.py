"""Test sketches, samples and density estimates against exact values."""

import math

import numpy as np
import pytest

from tests.comparison import run_reference_sql
from tests.tables import timestamp_at
from wattloom.plans.quality import approx_feed_cardinality


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, quantile, relative_error):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank, max_rank = np.clip(
        [
            math.floor((quantile - relative_error) * count),
            math.ceil((quantile + relative_error) * count) + 1,
        ],
        1,
        count,
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_cardinalities_are_close_to_exact_counts(spark, data_dir):
    readings_pdf = (
        run_reference_sql("typed_readings", data_dir).to_pandas().dropna(subset="ts")
    )
    monthly_groups = readings_pdf.groupby(
        ["region", readings_pdf.ts.dt.to_period("M").dt.start_time.dt.date]
    )
    rows = approx_feed_cardinality(spark, data_dir).collect()
    assert len(rows) == monthly_groups.ngroups
    for region, month, count, *estimates in rows:
        group = monthly_groups.get_group((region, month))
        assert count == len(group)
        assert estimates == pytest.approx(
            list(group[["reading_id", "ts", "load_mw"]].nunique()), rel=0.05, abs=3
        )
