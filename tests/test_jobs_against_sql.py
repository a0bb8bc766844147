"""Parity tests for every job that has a DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridemeter.catalog import discover_table_jobs
from ridemeter.duckdb_sql import get_duckdb_statement
from ridemeter.session import overriding
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import LOW_ROW_LIMITS

JOBS_WITH_SQL = [
    job for job in discover_table_jobs().values() if get_duckdb_statement(job)
]


@pytest.fixture(scope="module")
def results(request, spark, table_folders):
    """Yield a future per selected test, keyed by name. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, kind):
        session = spark.newSession()
        with overriding(session, LOW_ROW_LIMITS if kind == "awkward" else {}):
            return job(session, table_folders[kind]).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test.name: pool.submit(run_job, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("kind", ["sample", "awkward", "bare"])
def test_job_matches_duckdb_reference(request, results, table_folders, job, kind):
    expected = run_sql(table_folders[kind], get_duckdb_statement(job))
    assert_same_rows(results[request.node.name].result(), expected)
