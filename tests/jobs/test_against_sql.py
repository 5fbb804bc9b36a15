"""Check that every job with an equivalent DuckDB query returns the same result as that query."""

import pytest

from sluicebox.jobs import discover_jobs, get_equivalent_sql
from tests.support.compare import assert_rows_equal

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data, name):
    job = JOBS_WITH_SQL[name]
    expected_columns, expected_rows = data.sql(get_equivalent_sql(job))
    result_df = job(spark, data.path)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
