"""Check that each built-in job with a SQL definition returns the same result as that SQL."""

import pytest

from starmart.queries.definitions import discover_jobs, sql_definition

JOBS = discover_jobs().values()


@pytest.mark.parametrize("defined_query", [job for job in JOBS if sql_definition(job)])
def test_job_matches_sql_definition(comparisons, defined_query):
    comparisons[defined_query].result()


@pytest.mark.parametrize("query", [job for job in JOBS if not sql_definition(job)])
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, query
):
    assert query(spark, empty_dir).collect() == []
