"""A data source that reads only the requested byte ranges from files of any size.

A *plan* is a table with ``location, start, length`` and any other columns. Once registered, the
source loads a plan stored as Parquet, using one task per plan file::

    spark.dataSource.register(ByteRangeDataSource)
    spark.read.format("byte_ranges").load("/plans/headers")

It adds ``file_size`` and the range's ``bytes``, truncated at the end of the file. Both are null if
the file is missing or the range is null. A file without read permission is treated as empty.
``read_ranges`` does the same for any DataFrame and balances the reads across tasks.
"""

from __future__ import annotations

import math
import threading
import weakref
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.folders import absolute, locate, open_file
from modelyard.workspace import ship_package, new_work_folder

TASK_BYTES = 128 << 20
"""Approximate maximum number of bytes read per task."""

FILE_OPEN_COST_BYTES = 64 << 10
"""Estimated cost of opening or seeking in a file, expressed as bytes read."""

_BATCH_BYTES = 8 << 20
_MIN_TASK_BYTES = 8 << 20
_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_registration_lock = threading.Lock()


class RangeReader:
    """Reads byte ranges within a task, keeping the most recent file open for reuse."""

    def __init__(self):
        self._location = self._file = None

    def read(
        self, location: str | None, start: int, length: int
    ) -> tuple[int | None, bytes | None]:
        """Return the file size and the bytes in the requested range."""
        if start is None or length is None:
            return None, None
        if location != self._location:
            self.close()
            try:
                self._location, self._file = location, open_file(location)
            except PermissionError:
                return 0, b""
        if self._file is None:
            return None, None
        size = self._file.size()
        return size, (
            self._file.read_at(min(length, size - start), start)
            if start < size
            else b""
        )

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._location = self._file = None


def _with_result_fields(schema: StructType) -> StructType:
    return (
        StructType(list(schema.toNullable()))
        .add("file_size", "long")
        .add("bytes", "binary")
    )


def _list_plan_files(folder: str) -> list[str]:
    filesystem, path = locate(folder)
    names = (info.base_name for info in filesystem.get_file_info(fs.FileSelector(path)))
    return sorted(
        f"{absolute(folder)}/{name}" for name in names if name.endswith(".parquet")
    )


class ByteRangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "byte_ranges"

    def schema(self) -> StructType:
        with open_file(_list_plan_files(self.options["path"])[0]) as file:
            return _with_result_fields(
                from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True)
            )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PlanReader(self.options["path"], to_arrow_schema(schema))


class _PlanReader(DataSourceReader):
    def __init__(self, folder: str, schema: pa.Schema):
        self.folder, self.schema = folder, schema

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(location) for location in _list_plan_files(self.folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with open_file(partition.value) as file, closing(RangeReader()) as reader:
            for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                yield from self._fetch(batch, reader)

    def _fetch(
        self, batch: pa.RecordBatch, reader: RangeReader
    ) -> Iterator[pa.RecordBatch]:
        ranges = batch.select(["location", "start", "length"])
        results = []
        n_bytes = 0
        for n_read, byte_range in enumerate(ranges.to_pylist(), 1):
            results.append(reader.read(**byte_range))
            n_bytes += len(results[-1][1] or b"")
            if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                plan_columns = batch[n_read - len(results) : n_read].columns
                yield pa.record_batch(
                    [*plan_columns, *map(list, zip(*results))], schema=self.schema
                )
                results, n_bytes = [], 0


def estimate_task_count(df: DataFrame, length: str) -> int:
    """Estimate the number of tasks needed when each row transfers ``length`` bytes of a file."""
    cost = (
        df.selectExpr(f"sum(coalesce({length}, 0) + {FILE_OPEN_COST_BYTES}L)").first()[
            0
        ]
        or 1
    )
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, cost // _MIN_TASK_BYTES
    )
    return max(math.ceil(cost / TASK_BYTES), min_tasks)


def partition_ranges(plan: DataFrame) -> DataFrame:
    """Repartition ranges so tasks read similar amounts of data. This evaluates ``plan`` twice.

    Large files are spread across tasks, and each task reads its files in offset order.
    """
    block_index = expr(f"start DIV {_MIN_TASK_BYTES}")
    partitioned_df = plan.repartition(
        estimate_task_count(plan, "length"), "location", block_index
    )
    return partitioned_df.sortWithinPartitions("location", "start")


def read_ranges(plan: DataFrame) -> DataFrame:
    """Add ``file_size`` and ``bytes`` to each ``location, start, length`` row.

    The plan is written to the shared folder eagerly; the files themselves are read lazily.
    """
    spark = plan.sparkSession
    ship_package(spark)
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(ByteRangeDataSource)
            _registered_sessions.add(spark)
    folder = new_work_folder(spark, "ranges")
    partition_ranges(plan).write.parquet(folder)
    return spark.read.load(
        folder, ByteRangeDataSource.name(), _with_result_fields(plan.schema)
    )
