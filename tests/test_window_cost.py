"""Tests that sliding windows contain the correct rows and scan the series once regardless of window length."""

import pytest
from pyspark.sql.functions import col, lit, when

from wattloom.operators.series import Series
from wattloom.operators.windows import build_sliding_windows


def make_series_with_gaps(session, num_rows: int) -> Series:
    value = when(col("id") % 5 > 0, -col("id"))
    return Series.of(
        session.range(num_rows).withColumns({"region": lit("A"), "value": value}),
        ["id"],
        margin=25,
    )


@pytest.mark.parametrize("flat", [False, True])
def test_window_function_count_is_independent_of_window_length(spark, flat):
    def count_window_functions(length: int) -> int:
        windows_df = build_sliding_windows(
            make_series_with_gaps(spark, 50), ["id", "value"], length, flat=flat
        )
        return (
            windows_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("windowspecdefinition")
        )

    assert count_window_functions(24) == count_window_functions(2)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_windows_preserve_order_and_nulls_across_blocks(request, session):
    series = make_series_with_gaps(request.getfixturevalue(session), 450)
    actual = dict(
        build_sliding_windows(series, ["id", "value"], 24, horizon=2)
        .select("id", "inputs")
        .collect()
    )
    rows = [[row_id, -row_id if row_id % 5 else None] for row_id in range(450)]
    assert series.is_cut == (session == "cramped")
    assert actual == {
        target: rows[target - 25 : target - 1] for target in range(25, 450)
    }
