"""Tests for invariants shared by all jobs in the catalog."""

from importlib.resources import files

import pytest

from ridemeter.catalog import get_job_description, discover_table_jobs

# Expected row counts for jobs without a SQL statement, given only three history rides of the same distance.
MINIMAL_TABLE_ROW_COUNTS = {
    "trend_cyclic_model": 288,
    "fare_trimmed_refit": 1,
    "fare_hourly_rate_model": 26,
}


def test_every_job_has_a_description():
    assert all(
        get_job_description(job).endswith(".") for job in discover_table_jobs().values()
    )


@pytest.mark.parametrize("package", ["ridemeter.plans", "ridemeter.streaming"])
def test_every_sql_file_has_a_matching_job(package):
    sql_names = {
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    }
    assert sql_names <= set(discover_table_jobs())
