"""Check that every job with an exact result matches its reference SQL in rows and schema."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.cli import discover_jobs
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, session_settings

JOBS = discover_jobs()


def _get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module", params=["shared", "awkward_and_hot", "empty"])
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Compare the selected jobs concurrently on one dataset; return completed futures by job."""
    data_dir, settings = {
        "shared": (str(data_root / "sf0.01"), {}),
        "awkward_and_hot": (awkward_dir, LARGE_DATA_SETTINGS),
        "empty": (empty_dir, {}),
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in selected_jobs}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
