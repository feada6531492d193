"""Check that jobs with reference SQL match DuckDB's results and that all jobs handle empty input."""

import re

import pytest

from tests.support import (
    assert_matches,
    get_executed_plan,
    run_cases_concurrently,
    run_reference_sql,
)
from wattmill.plans.catalogue import all_jobs, get_job_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module")
def on_samples(request, spark, small_tables):
    def check_job(name):
        assert_matches(
            JOBS[name](spark, small_tables),
            run_reference_sql(get_job_sql(name), small_tables),
        )

    return run_cases_concurrently(request, test_on_the_sample_tables, check_job)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_tables):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check_job(name):
        expected = run_reference_sql(get_job_sql(name), awkward_tables)
        assert expected.num_rows > 0
        result_df = JOBS[name](no_broadcast_session, awkward_tables)
        assert_matches(result_df, expected)
        assert not re.search("Broadcast|Cartesian|Python", get_executed_plan(result_df))

    return run_cases_concurrently(
        request, test_on_awkward_rows_without_broadcasts, check_job
    )


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_tables):
    def check_job(name):
        result_df = JOBS[name](spark, empty_tables)
        if name in JOBS_WITH_SQL:
            assert_matches(
                result_df, run_reference_sql(get_job_sql(name), empty_tables)
            )
        else:
            assert result_df.collect() == []

    return run_cases_concurrently(request, test_on_empty_tables, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_the_sample_tables(on_samples, name):
    on_samples[(name,)].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_awkward_rows_without_broadcasts(on_awkward_rows, name):
    on_awkward_rows[(name,)].result()


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(on_nothing, name):
    on_nothing[(name,)].result()
