"""Write plain files to a directory tree in parallel across tasks."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from modelyard.sources.folders import ENTRY, locate, to_entries
from modelyard.sources.ranges import RangeReader
from modelyard.workspace import materialize, ship_package

_FILES_PER_BATCH = 1024


class _TreeWriter:
    """Per-task file writer. A file appears at its final path only once complete and verified."""

    def __init__(self, tree: str, staging: str, reader: RangeReader):
        self.system, self.root = locate(tree)
        self.staging = locate(staging)[1]
        self.reader = reader
        self.system.create_dir(self.staging)

    def place(self, name: str, rows: Iterator[dict]) -> fs.FileInfo:
        target, first = f"{self.root}/{name}", next(rows)
        if not self.system.get_file_info(target).is_file:
            self.system.create_dir(target.rpartition("/")[0])
            if first["object_hash"] is None:
                self._share(locate(first["location"])[1], target)
            else:
                self._write(
                    map(self._bytes_of, chain([first], rows)),
                    first["object_hash"],
                    target,
                )
        return self.system.get_file_info(target)

    def _bytes_of(self, row: dict) -> bytes:
        if row["content"] is not None:
            return row["content"]
        return self.reader.read(row["location"], row["start"], row["length"])[1] or b""

    def _draft(self) -> str:
        return f"{self.staging}/{uuid.uuid4().hex}"

    def _share(self, source: str, target: str) -> None:
        if isinstance(self.system, fs.LocalFileSystem):
            # Not every mounted file system supports hard links.
            with suppress(OSError):
                return os.link(os.path.realpath(source), target)
        self.system.copy_file(source, temp_path := self._draft())
        self.system.move(temp_path, target)

    def _write(self, parts: Iterable[bytes], object_hash: str, target: str) -> None:
        temp_path, digest = self._draft(), hashlib.md5()
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            for part in parts:
                digest.update(part)
                stream.write(part)
        if digest.hexdigest() == object_hash:
            self.system.move(temp_path, target)
        else:
            self.system.delete_file(temp_path)


def fill_tree(rows: DataFrame, tree: str, staging: str) -> DataFrame:
    """Write files under ``tree`` and return ``name, size_bytes, modified_at`` for those present.

    Rows with the same ``name`` must be consecutive. Each is one part of the file, given as inline
    ``content`` or as ``location, start, length``. A file is skipped if its MD5 checksum does not
    match ``object_hash``. If the hash is null, the whole file at ``location`` is hard-linked where
    possible and copied otherwise. Existing files are left unchanged, so retries are idempotent.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        with closing(RangeReader()) as reader:
            writer = _TreeWriter(tree, staging, reader)
            infos = (
                writer.place(*group) for group in groupby(parts, itemgetter("name"))
            )
            yield from (
                to_entries(chunk, writer.root)
                for chunk in batched(infos, _FILES_PER_BATCH)
            )

    ship_package(rows.sparkSession)
    filesystem, root = locate(tree)
    filesystem.create_dir(root)
    entries_df = materialize(rows.mapInArrow(write_files, ENTRY))
    return entries_df.selectExpr("path AS name", "size_bytes", "modified_at")
