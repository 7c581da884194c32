"""Test each job against its reference SQL on sample data, edge-case data with low size limits, and empty input."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from types import SimpleNamespace

import pytest

import wattloom
from tests.comparison import assert_same_rows, run_reference_sql
from wattloom.cli import discover_jobs

JOBS_WITH_SQL = [
    name
    for name in discover_jobs()
    if any(Path(wattloom.__file__).parent.glob(f"*/sql/{name}.sql"))
]
JOBS_WITHOUT_SQL = [
    name for name in discover_jobs() if name not in (*JOBS_WITH_SQL, "score_saved")
]

SESSION_FIXTURES = {"sample": "spark", "awkward": "cramped", "empty": "spark"}


@pytest.fixture(scope="module")
def outcomes(request, tmp_path_factory):
    """Yield a future for each selected test case. Jobs run concurrently because each uses only one core on tables this small."""

    def run_job(job, output_dir, spark, data_dir):
        result_df = job(
            spark,
            data_dir,
            *([str(output_dir)] if "output" in signature(job).parameters else []),
        )
        arrow_table = result_df.toArrow()
        return SimpleNamespace(
            rows=arrow_table,
            output=output_dir,
            plan=result_df._jdf.queryExecution().executedPlan().toString(),
        )

    def submit_job(job_name, dataset):
        fixture_values = map(
            request.getfixturevalue, (SESSION_FIXTURES[dataset], dataset)
        )
        return pool.submit(
            run_job,
            discover_jobs()[job_name],
            tmp_path_factory.mktemp(job_name),
            *fixture_values,
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: submit_job(*case)
        for case in dict.fromkeys(
            (params["name"], params["data"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", SESSION_FIXTURES)
def test_job_result_matches_reference_sql(request, outcomes, name, data):
    outcome = outcomes[name, data].result()
    assert_same_rows(
        outcome.rows, run_reference_sql(name, request.getfixturevalue(data))
    )
    assert outcome.rows.num_rows > 0 or data == "empty"
    assert not any(
        plan_node in outcome.plan
        for plan_node in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
