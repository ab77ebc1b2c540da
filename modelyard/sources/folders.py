"""Direct file access from tasks by shared path or URI, and recursive directory listing.

Spark's ``binaryFile`` source loads each file fully into memory and is limited to 2 GB. It also
skips empty files and names that start with a dot or an underscore, which version control must keep.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from modelyard.functions.arrow import map_batches
from modelyard.operators.skew import deal_out
from modelyard.sources.tables import create_small_df
from modelyard.workspace import materialize

ENTRY = "path string, is_file boolean, size_bytes bigint, modified_at timestamp_ntz"

_URI = re.compile(r"([a-z][a-z0-9+.-]*:(?://[^/]*)?)(/.*)", re.DOTALL)
_FOLDERS_PER_DESCENT = 256


@lru_cache
def _file_system(authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{authority}/")


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and a path in it. As in Spark, ``%`` is literal."""
    if uri := _URI.fullmatch(location):
        filesystem, root = _file_system(uri[1])
        return filesystem, root.rstrip("/") + uri[2]
    return fs.LocalFileSystem(), os.path.abspath(location)


def is_reachable(folder: str) -> bool:
    """Check whether PyArrow can access an existing folder. Some stores only work through Spark."""
    try:
        filesystem, path = locate(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def absolute(folder: str) -> str:
    """Return ``folder`` as an absolute path or URI, without a trailing slash."""
    return (folder if _URI.fullmatch(folder) else os.path.abspath(folder)).rstrip("/")


def open_file(location: str | None) -> pa.NativeFile | None:
    """Open ``location`` for random-access reads, or return None if there is no such file."""
    if not location or "\0" in location:
        return None
    filesystem, path = locate(location)
    return (
        filesystem.open_input_file(path)
        if filesystem.get_file_info(path).is_file
        else None
    )


def to_entries(infos: Iterable[fs.FileInfo], root: str) -> pa.RecordBatch:
    """Convert file and folder metadata to ``ENTRY`` rows, with paths relative to ``root``."""
    infos = [
        info for info in infos if info.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    mtimes_us = [info.mtime_ns and info.mtime_ns // 1000 for info in infos]
    return pa.record_batch(
        {
            "path": pa.array(
                [info.path[len(root) + 1 :] for info in infos], pa.string()
            ),
            "is_file": pa.array([info.is_file for info in infos], pa.bool_()),
            "size_bytes": pa.array([info.size for info in infos], pa.int64()),
            "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
        }
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``path, location, size_bytes, modified_at`` for all files under ``folder``.

    No file is opened. Each task traverses a bounded number of folders breadth-first; the remaining
    folders are repartitioned across tasks for the next pass.
    """
    folder, max_folders = absolute(folder), _FOLDERS_PER_DESCENT

    def list_subtrees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(folder)
        for start_path in batch["path"].to_pylist():
            queue = deque(
                [fs.FileInfo(f"{root}/{start_path}".rstrip("/"), fs.FileType.Directory)]
            )
            for _ in range(max_folders):
                if queue:
                    children = filesystem.get_file_info(
                        fs.FileSelector(queue.popleft().path)
                    )
                    queue += (
                        info for info in children if info.type == fs.FileType.Directory
                    )
                    yield to_entries((info for info in children if info.is_file), root)
            yield to_entries(queue, root)

    pending_folders = create_small_df(spark, [("",)], "path string")
    listings = []
    while not pending_folders.isEmpty():
        partitioned = (
            deal_out(pending_folders.select("path"), "path")
            if listings
            else pending_folders
        )
        listings.append(materialize(map_batches(partitioned, list_subtrees, ENTRY)))
        pending_folders = listings[-1].filter("NOT is_file")
    files = reduce(DataFrame.union, listings).filter("is_file").drop("is_file")
    return files.withColumn("location", concat(lit(f"{folder}/"), "path"))
