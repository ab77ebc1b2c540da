"""Version tracking for files stored as table rows or in external storage.

Files are first hashed in the task that reads them. Deduplication then uses only the hashes to find
new content and pick one source file for each. Only those files are read again, and written once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from modelyard.operators.chunking import ChunkingConfig, scan_files
from modelyard.operators.skew import broadcast_if_small
from modelyard.operators.versions import (
    IS_INTACT_EXPR,
    file_manifest,
    get_verified_objects,
)
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.ranges import read_ranges
from modelyard.workspace import materialize

FILE_STATE_SCHEMA = "object_hash string, size_bytes bigint, modified_at timestamp_ntz"
"""Manifest columns that ``detect_changes`` needs in order to skip an unchanged file."""

_FILE_CHANGED_MESSAGE = "a file changed while it was being tracked"


class FileSet(ABC):
    """A set of files, backed by a ``rows`` DataFrame with one file per ``key``."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.rows, self.key = rows, list(key)

    @property
    @abstractmethod
    def manifest(self) -> DataFrame:
        """The key, ``size_bytes`` and ``object_hash`` of each file. Reads each file once."""

    @abstractmethod
    def only(self, keys: DataFrame) -> FileSet:
        """Return the subset of files that match ``keys``."""

    @abstractmethod
    def _store(self, new_files: DataFrame, cache: OverlayStore) -> None: ...

    def stats(self) -> DataFrame:
        """Return the key, ``size_bytes`` and ``modified_at`` of each file."""
        size = (
            "size_bytes"
            if "size_bytes" in self.rows.columns
            else "octet_length(content)"
        )
        mtime = "modified_at" if "modified_at" in self.rows.columns else "NULL"
        return self.rows.selectExpr(
            *self.key,
            f"bigint({size}) AS size_bytes",
            f"{mtime}::timestamp_ntz AS modified_at",
        )

    def store_in(self, cache: OverlayStore) -> None:
        """Write the objects missing from the cache. Fails if one changed since it was hashed."""
        deduped = self.manifest.dropDuplicates(["object_hash"])
        new_files = materialize(deduped.join(cache.names(), "object_hash", "left_anti"))
        if not new_files.isEmpty():
            self._store(new_files.select(*self.key, "object_hash"), cache)


def _store_unchunked_objects(objects: DataFrame, cache: OverlayStore) -> None:
    verified = f"IF({IS_INTACT_EXPR}, content, raise_error('{_FILE_CHANGED_MESSAGE}')) AS content"
    cache.add_distinct(objects.selectExpr("object_hash", verified))


class TableFileSet(FileSet):
    """Files whose bytes are stored in the ``content`` column."""

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        selected_keys: DataFrame | None = None,
    ):
        super().__init__(rows, key)
        self._chosen = selected_keys

    @cached_property
    def manifest(self) -> DataFrame:
        files = self.rows.select(*self.key, "content").filter("content IS NOT NULL")
        if self._chosen is None:
            return materialize(file_manifest(files))
        if (keys := broadcast_if_small(self._chosen)) is not self._chosen:
            return materialize(file_manifest(files.join(keys, self.key, "left_semi")))
        # Hashing every row before the join is cheaper than shuffling file contents to filter them.
        return materialize(file_manifest(files).join(keys, self.key, "left_semi"))

    def only(self, keys: DataFrame) -> TableFileSet:
        return TableFileSet(self.rows, self.key, keys.select(*self.key))

    def _store(self, new_files: DataFrame, cache: OverlayStore) -> None:
        files = self.rows.select(*self.key, "content")
        _store_unchunked_objects(
            files.join(broadcast_if_small(new_files), self.key), cache
        )


class ListedFileSet(FileSet):
    """Files of any size, listed by ``location`` and ``size_bytes``.

    Single-chunk files are stored unchunked. For larger files, only new chunks are stored.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        chunking: ChunkingConfig = ChunkingConfig(),
    ):
        super().__init__(rows, key)
        self.chunking = chunking

    @cached_property
    def _chunks(self) -> DataFrame:
        listing = self.rows.select(*self.key, "location", "size_bytes")
        return materialize(scan_files(listing, self.chunking))

    @property
    def manifest(self) -> DataFrame:
        last_chunks = self._chunks.filter("object_hash IS NOT NULL")
        return last_chunks.selectExpr(
            *self.key, "start + length AS size_bytes", "object_hash"
        )

    def only(self, keys: DataFrame) -> ListedFileSet:
        return ListedFileSet(
            self.rows.join(keys, self.key, "left_semi"), self.key, self.chunking
        )

    def _store(self, new_files: DataFrame, cache: OverlayStore) -> None:
        is_whole = "start = 0 AND object_hash IS NOT NULL AS is_whole"
        chunks = self._chunks.selectExpr(
            "* EXCEPT (object_hash)", "start AS offset", is_whole
        )
        file_chunks = materialize(chunks.join(new_files, self.key).drop(*self.key))
        n_whole, n_chunked = file_chunks.selectExpr(
            "count_if(is_whole)", "count_if(start = 0 AND NOT is_whole)"
        ).first()
        if n_whole:
            ranges = file_chunks.filter("is_whole").select(
                "object_hash", "location", "start", "length"
            )
            _store_unchunked_objects(
                read_ranges(ranges).withColumnRenamed("bytes", "content"), cache
            )
        if (
            n_chunked
            and cache.chunked.add(file_chunks.filter("NOT is_whole")).count()
            < n_chunked
        ):
            raise OSError(_FILE_CHANGED_MESSAGE)


class FileChanges(NamedTuple):
    """Result of ``detect_changes``: the per-file status ``rows`` and the files it ``read``."""

    rows: DataFrame
    read: FileSet

    def manifest(self) -> DataFrame:
        """Return the key and ``FILE_STATE_SCHEMA`` columns of the files that currently exist."""
        return self.rows.filter("status != 'removed'").drop("status", "differs")


def detect_changes(
    files: FileSet, manifest: DataFrame, *, rehash: bool = False
) -> FileChanges:
    """Compare files with a previous manifest that includes ``size_bytes`` and ``modified_at``.

    Returns both columns, ``object_hash`` and ``status`` for each key. Unless ``rehash`` is set, a
    file with the same size and non-null modification time is ``skipped``: it is not read and keeps
    its hash. Other files are ``added``, ``removed``, ``modified``, or ``touched`` if the hash is
    unchanged. ``differs`` flags the files whose manifest entry needs updating.
    """
    previous = manifest.selectExpr(
        *files.key,
        "size_bytes AS old_size",
        "modified_at AS old_time",
        "object_hash AS old_hash",
    )
    is_skipped = (
        f"({not rehash} AND size_bytes = old_size AND modified_at = old_time) IS TRUE"
    )
    joined = materialize(
        files.stats()
        .join(previous, files.key, "full")
        .withColumn("is_skipped", expr(is_skipped))
    )
    files_to_hash = files.only(
        joined.filter("size_bytes IS NOT NULL AND NOT is_skipped")
    )
    hashed = joined.drop("size_bytes").join(files_to_hash.manifest, files.key, "left")
    changes = hashed.selectExpr(
        *files.key,
        """CASE WHEN is_skipped THEN 'skipped' WHEN object_hash IS NULL THEN 'removed'
            WHEN old_hash IS NULL THEN 'added' WHEN object_hash = old_hash THEN 'touched'
            ELSE 'modified' END AS status""",
        "IF(is_skipped, old_hash, object_hash) AS object_hash",
        "IF(is_skipped, old_size, size_bytes) AS size_bytes",
        "modified_at",
        "NOT (is_skipped OR (object_hash <=> old_hash AND modified_at <=> old_time)) AS differs",
    )
    return FileChanges(materialize(changes), files_to_hash)


def copy_missing_objects(
    manifests: DataFrame, source: OverlayStore, target: OverlayStore
) -> DataFrame:
    """Copy the verified objects that the manifests reference and that are missing from ``target``.

    Returns ``n_files``, ``bytes_sent`` and an ``outcome`` (``present``, ``pushed`` or
    ``unavailable``) per ``object_hash``. For chunked objects, only the missing chunks are sent.
    """
    referenced = manifests.groupBy("object_hash").agg(count("*").alias("n_files"))
    present = target.names().withColumn("is_present", lit(True))
    referenced = materialize(referenced.join(present, "object_hash", "left"))
    missing = referenced.filter("is_present IS NULL")
    verified = get_verified_objects(source.copies(), missing)
    target.add(verified)

    sizes = verified.groupBy("object_hash").agg(
        expr("max(octet_length(content)) AS size")
    )
    if source.chunked.exists():
        chunks = source.chunked.pieces(missing.join(sizes, "object_hash", "left_anti"))
        sizes = sizes.union(target.chunked.add(chunks))
    outcome = """CASE WHEN is_present THEN 'present'
        WHEN size IS NOT NULL THEN 'pushed' ELSE 'unavailable' END AS outcome"""
    return referenced.join(sizes, "object_hash", "left").selectExpr(
        "object_hash", "n_files", outcome, "coalesce(size, 0L) AS bytes_sent"
    )
