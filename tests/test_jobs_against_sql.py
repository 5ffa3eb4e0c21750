"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from hopscope.cli import JOBS
from tests.support.comparing import assert_same_rows, run_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        JOBS[name](spark, small_dir), run_sql(get_reference_sql(name), small_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_dir, large_scale_plans, name
):
    expected = run_sql(get_reference_sql(name), awkward_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)
