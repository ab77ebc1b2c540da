"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from modelyard.cli import discover_jobs
from tests.support import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job_result, data_dir, name):
    assert_matches_sql(
        job_result(name, data_dir), data_dir, _get_reference_sql(JOBS_WITH_SQL[name])
    )
