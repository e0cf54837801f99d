"""Test each job against its reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from coaudience.plans import JOBS
from tests.helpers import arrow_to_rows, assert_same_rows, query_arrow_table


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


TABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
]


@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOBS if get_reference_sql(name)]
)
def test_job_matches_reference_sql(spark, name, small_dir, awkward_dir, empty_dir):
    def run_job(data_dir):
        return data_dir, JOBS[name](spark, data_dir).toArrow()

    # Run concurrently: query planning dominates on tables this small, leaving other cores idle.
    with ThreadPoolExecutor() as pool:
        results = dict(pool.map(run_job, [small_dir, awkward_dir, empty_dir]))
    assert len(results[awkward_dir]), "the made-up tables should exercise every job"
    for data_dir, actual in results.items():
        expected = query_arrow_table(data_dir, get_reference_sql(name))
        assert actual.column_names == expected.column_names
        assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))


@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOBS if not get_reference_sql(name)]
)
def test_job_without_reference_sql_handles_empty_tables(spark, name, empty_dir):
    assert JOBS[name](spark, empty_dir).collect() == []
