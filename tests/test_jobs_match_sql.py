"""Verify that each built-in job with a reference SQL query returns the same results as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from panelcast.queries.catalog import discover_jobs
from tests.comparing import assert_matches_sql, session_settings

JOBS = discover_jobs()


def _find_reference_sql(job_name: str) -> str | None:
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    return find_spec(sql_module_name) and getattr(
        import_module(sql_module_name), f"{job_name.upper()}_SQL", None
    )


REFERENCE_SQL_BY_JOB = {
    name: statement for name in JOBS if (statement := _find_reference_sql(name))
}


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql_on_sample_data(spark, chain_dir, name):
    assert_matches_sql(
        JOBS[name](spark, chain_dir), REFERENCE_SQL_BY_JOB[name], chain_dir
    )


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_dir, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), REFERENCE_SQL_BY_JOB[name], awkward_dir
        )
