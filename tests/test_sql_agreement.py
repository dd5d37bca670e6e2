"""Tests that every job with a ``.sql`` file matches the result of running that query in DuckDB."""

import re

import pytest

from custodymart.catalog import discover_jobs
from tests.support.compare import SQL_FILES, assert_matches_sql
from tests.support.spark import get_query_plan

JOBS = discover_jobs()


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_matches_sql(result, name, sample_dir)


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_sql_on_dirty_data_with_hot_key_splitting(strained, rough_dir, name):
    assert_matches_sql(JOBS[name](strained, rough_dir), name, rough_dir)
