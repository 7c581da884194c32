"""Tests for source mixing, covering hand-computed source targets and the invariants of cube method sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, collect_sorted_rows
from wattloom.llm import cube
from wattloom.llm.mixing import mix_sources, plan_mix, with_source_targets


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(60)
    sizes = np.sort(rng.lognormal(4, 1, 60).round())[::-1]
    trials = np.array(
        [cube.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(400)]
    )
    np.testing.assert_allclose(trials.sum(axis=1), inclusion_probs.sum())
    np.testing.assert_allclose(trials @ sizes, inclusion_probs @ sizes)
    np.testing.assert_allclose(trials.mean(axis=0), inclusion_probs, atol=0.1)
    assert (
        max(len(cube.undecided_indices(trial)) for trial in trials)
        <= cube.LANDING_UNITS
    )


@pytest.mark.parametrize("sizes", [[5] * 40, [0] * 40, [9000] + [5] * 39])
def test_landing_phase_handles_equal_sizes_and_outliers(sizes):
    sizes = np.array(sizes, float)
    selection = cube.run_landing_phase(
        cube.run_flight_phase(np.full(40, 0.25), sizes, np.random.default_rng(0)), sizes
    )
    assert (
        set(selection) == {0, 1}
        and abs(selection @ sizes - sizes.sum() / 4) <= sizes.max() / 2
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("B", 930), ("a", 10), ("z", 100), ("é", 0), (None, 160)]
    sources_df = spark.createDataFrame(sizes, "source string, source_size bigint")
    targets = dict(
        with_source_targets(sources_df, (1, 2, 3), 1.0, 3)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"B": 390, "a": 30, "z": 300, "é": 0, None: 480})


def test_plan_meets_word_and_document_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * int(rng.lognormvariate(3, 1)),
            None,
            "hot" if n % 3 == 0 else f"s{n % 7}",
        )
        for n in range(3000)
    ]
    docs = make_documents_df(spark, rows)
    plan_df = plan_mix(docs, block_size=64)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs.repartition(5), block_size=64)
    )
    assert collect_sorted_rows(plan_df, "doc_id") == collect_sorted_rows(docs, "doc_id")
    for _, source_plan in plan_df.toPandas().groupby("source"):
        sampling_rate = source_plan.target.max() / source_plan["size"].sum()
        assert source_plan.taken.sum() == pytest.approx(
            source_plan.target.max(), rel=0.005
        )
        assert source_plan.copies.sum() == pytest.approx(
            sampling_rate * len(source_plan), abs=2
        )
        assert set(source_plan.copies) <= {int(sampling_rate), int(sampling_rate) + 1}


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    docs = make_documents_df(spark, edge_case_rows())
    plan_rows = plan_mix(docs).collect()
    mixed_df = mix_sources(docs)
    assert len(plan_rows) == len(edge_case_rows()) and all(
        row.taken == row.copies * row.size <= 3 * row.size for row in plan_rows
    )
    assert mixed_df.dtypes == docs.dtypes
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_table(spark):
    assert mix_sources(make_documents_df(spark, [])).count() == 0
