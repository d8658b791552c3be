"""Tests that compare each deterministic job's result against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, query_duckdb
from weirline import plans
from weirline.plans.expected import has_expected_sql

JOBS = [name for name in plans.__all__ if has_expected_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Start the selected tests' jobs concurrently in one Spark session and yield their futures."""

    def run_job(job, source):
        return getattr(plans, job)(spark, source).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["job"], case["data_set"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["data_set"])
        )
        for case in (test.callspec.params for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data_set", ["awkward", "sample", "no_rows"])
def test_job_result_matches_reference_sql(request, results, job, data_set):
    expected = query_duckdb(request.getfixturevalue(data_set), f"FROM ${job}")
    assert_rows_equal(results[job, data_set].result(), expected)
    if data_set == "awkward":
        assert len(expected) > 0
