"""Every job with reference SQL returns the same rows as DuckDB running it."""

import pytest

from emberlens.plans import jobs
from emberlens.plans.sql import available, reference_sql
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    expected = duckdb_result(sf001, reference_sql(name))
    assert_same(result.collect(), result.columns, expected)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    expected = duckdb_result(odd, reference_sql(name))
    assert_same(result.collect(), result.columns, expected)
