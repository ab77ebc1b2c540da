from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from modelyard.cli import discover_jobs
from modelyard.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The queries are tiny, so the JVM's optimizing compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("modelyard tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Return a directory holding the smallest dataset with all edge-case rows added."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_result(spark, request):
    """Yield a function that returns a job's collected result for an input directory.

    Intended for tests parametrized by job ``name``. Query planning dominates the runtime of small
    jobs, so all jobs named by the module's selected tests run concurrently.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [
        item.callspec.params["name"]
        for item in module_tests
        if hasattr(item, "callspec")
    ]

    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_jobs(folder: str) -> dict[str, Future]:
            def run_job(name: str) -> pa.Table:
                return discover_jobs()[name](spark, folder).toArrow()

            return {
                name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)
            }

        yield lambda name, folder: submit_jobs(folder)[name].result()


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
