"""Test helpers for reading tables without Spark, comparing results and tracking metrics."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.folders import locate
from modelyard.sources.tables import SCHEMAS, to_arrow_table
from modelyard.workspace import shared_folder, ship_package


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write input tables as Parquet, padding missing trailing columns with nulls."""
    for name, rows in tables.items():
        schema = StructType.fromDDL(SCHEMAS[name])
        padded = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
        pq.write_table(to_arrow_table(padded, schema), folder / f"{name}.parquet")
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the given key columns, asserting the key is unique."""
    rows = records(df)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query, allowing for float rounding."""
    tables = (result.toArrow() if isinstance(result, DataFrame) else result), run_sql(
        folder, sql
    )
    actual, expected = (
        from_arrow_schema(t.schema, prefer_timestamp_ntz=True) for t in tables
    )
    assert actual.simpleString() == expected.simpleString()
    assert_same_rows(
        *([tuple(row.values()) for row in table.to_pylist()] for table in tables)
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 2e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:400]} != {str(expected_row)[:400]}"
    assert len(actual) == len(expected)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def _job_group(spark: SparkSession) -> Iterator[Callable[[], list[int]]]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex

    def get_job_ids() -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc.statusTracker().getJobIdsForGroup(group_id)

    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield get_job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a callable that returns the number of Spark jobs run in the block."""
    with _job_group(spark) as get_job_ids:
        yield lambda: len(get_job_ids())


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: str
) -> Iterator[Callable[[], int]]:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()

    def sum_metric() -> int:
        stages = {
            stage for job in get_job_ids() for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = filter(tracker.getStageInfo, stages)
        return sum(
            getattr(store.lastStageAttempt(stage), metric)() for stage in tracked_stages
        )

    with _job_group(spark) as get_job_ids:
        yield sum_metric


def track_shuffle_bytes(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a callable that returns the shuffle bytes written by jobs in the block."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def track_scanned_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a callable that returns the number of input rows scanned by jobs in the block."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def stored_bytes(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a callable that returns the bytes added to the shared folder in the block."""
    ship_package(spark)

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for folder, _, names in Path(locate(shared_folder(spark))[1]).walk():
            for name in names:
                with suppress(FileNotFoundError):
                    sizes[folder / name] = (folder / name).stat().st_size
        return sizes

    before = get_file_sizes()
    yield lambda: sum(
        size for path, size in get_file_sizes().items() if path not in before
    )


def track_worker_reads() -> Callable[[], int]:
    """Return a callable that reports the bytes Python workers read from files after this call."""
    before = _bytes_read_by_worker()
    return lambda: sum(
        n - before.get(pid, 0) for pid, n in _bytes_read_by_worker().items()
    )


def _bytes_read_by_worker() -> dict[str, int]:
    if not Path("/proc/self/io").exists():
        pytest.skip("this system does not count the bytes that processes read")
    parents, bytes_read = {}, {}
    for process in Path("/proc").glob("[0-9]*"):
        with suppress(OSError):
            parents[process.name] = re.search(
                r"PPid:\s*(\d+)", (process / "status").read_text()
            )[1]
            if (process / "comm").read_text().startswith("python"):
                bytes_read[process.name] = int((process / "io").read_text().split()[1])

    def is_descendant(pid: str) -> bool:
        return pid in parents and (
            parents[pid] == str(os.getpid()) or is_descendant(parents[pid])
        )

    return {pid: n_bytes for pid, n_bytes in bytes_read.items() if is_descendant(pid)}


def _sort_key(row: tuple) -> list:
    exact = [
        (0, 0) if v is None else (1, v) for v in row if not isinstance(v, float | list)
    ]
    floats = [f"{v:.6g}" for v in row if isinstance(v, float)]
    return [
        [(null_order, str(type(value)), value) for null_order, value in exact],
        floats,
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
