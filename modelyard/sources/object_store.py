"""Writable overlays on content-addressed stores, and the workspaces checked out from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.sources.chunk_store import ChunkStore
from modelyard.sources.stored import KeyedTable, StoredTable
from modelyard.sources.tables import SCHEMAS, create_small_df
from modelyard.workspace import materialize

_OBJECT_COLUMNS = ("object_hash", "content")


class OverlayStore:
    """An object store that accepts writes without modifying or copying its base listing.

    New objects are appended to a separate overlay table, which reads merge with the listing.
    Objects too large for a single row are stored in ``chunked``.
    """

    def __init__(self, listings: DataFrame, store_name: str, path: str):
        self.listed = listings.filter(col("store_name") == store_name).select(
            *_OBJECT_COLUMNS
        )
        self.added = StoredTable(listings.sparkSession, path, schema=self.listed.schema)
        self.chunked = ChunkStore(listings.sparkSession, f"{path}/_chunked")

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> OverlayStore:
        """Open a store with an empty base listing, containing only objects added at ``path``."""
        return cls(create_small_df(spark, [], SCHEMAS["store_objects"]), "", path)

    def names(self) -> DataFrame:
        """Return each distinct ``object_hash``, including those of chunked or corrupt objects."""
        hashes = self.copies().select("object_hash")
        return (
            hashes.union(self.chunked.names()) if self.chunked.exists() else hashes
        ).distinct()

    def copies(self) -> DataFrame:
        """Return all base and overlay ``object_hash, content`` rows, even duplicate or corrupt."""
        return (
            self.listed.unionByName(self.added.read())
            if self.added.exists()
            else self.listed
        )

    def objects(self) -> DataFrame:
        """Return one row per object. Overlay objects override base objects with the same hash."""
        base_df = self.listed.dropDuplicates(["object_hash"])
        if not self.added.exists():
            return base_df
        overlay_df = self.added.read()
        return base_df.join(overlay_df, "object_hash", "left_anti").unionByName(
            overlay_df
        )

    def add(self, objects: DataFrame) -> None:
        """Deduplicate the objects by hash and append them atomically."""
        self.add_distinct(objects.dropDuplicates(["object_hash"]))

    def add_distinct(self, objects: DataFrame) -> None:
        """Atomically append objects that are already deduplicated, without a shuffle."""
        self.added.append(objects.select(*_OBJECT_COLUMNS))


class Workspace:
    """Checked-out files as ``dataset, path, content``. Updates write only the affected rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "dataset string, path string, content binary"
        self.table = KeyedTable(spark, path, ["dataset", "path"], schema=schema)

    def files(self) -> DataFrame:
        return self.table.read().filter("content IS NOT NULL")

    def update(self, files: DataFrame) -> None:
        """Atomically upsert the given files, deleting those whose content is null."""
        files = materialize(files.select(*self.table.key, "content"))
        deletes = files.filter("content IS NULL").join(
            self.files(), self.table.key, "left_semi"
        )
        changes = materialize(deletes).unionByName(files.filter("content IS NOT NULL"))
        if not changes.isEmpty():
            self.table.upsert(changes)
