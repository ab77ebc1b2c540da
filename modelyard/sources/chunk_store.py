"""Content-addressed storage for large objects, with chunk-level deduplication.

Tasks copy new chunks directly from their source into *pack files* (plain files of concatenated
chunks), so object bytes are never shuffled or fully loaded into memory. The ``index`` table maps
each chunk to its location, and ``recipes`` lists the chunks of each object. A pack file is visible
only once the index references it, so a failed task leaves no partial writes in the store.

*Chunk references* (``pieces``) describe where to read an object: ``object_hash, offset,
chunk_hash`` plus the byte range ``location, start, length``. A store both accepts and returns chunk
references, so objects can be copied from one store to another.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.arrow import map_batches
from modelyard.operators.skew import lookup
from modelyard.sources.folders import absolute, locate
from modelyard.sources.ranges import RangeReader, partition_ranges
from modelyard.sources.stored import StoredTable
from modelyard.workspace import materialize

_CHUNK_MANIFEST_SCHEMA = "object_hash string, offset bigint, chunk_hash string"
_INDEX_SCHEMA = pa.schema(
    {
        "chunk_hash": pa.string(),
        "pack": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)


def chunk_hash(content: bytes | memoryview) -> str:
    return hashlib.sha256(content).hexdigest()


class ChunkStore:
    def __init__(self, spark: SparkSession, path: str):
        self.recipes = StoredTable(
            spark, f"{path}/recipes", schema=_CHUNK_MANIFEST_SCHEMA
        )
        self.index = StoredTable(
            spark, f"{path}/index", schema=from_arrow_schema(_INDEX_SCHEMA)
        )
        self.packs = absolute(self.index.files.qualify(f"{path}/packs"))

    def exists(self) -> bool:
        return self.recipes.exists()

    def names(self) -> DataFrame:
        """Return the ``object_hash`` of every stored object."""
        return self.recipes.read().where("offset = 0").select("object_hash")

    def pieces(self, objects: DataFrame) -> DataFrame:
        """Return chunk references for the stored objects whose hashes appear in ``objects``."""
        manifests = self.recipes.read().join(
            objects.select("object_hash"), "object_hash", "left_semi"
        )
        chunk_refs = lookup(manifests, self.index.read(), ["chunk_hash"])
        return chunk_refs.withColumn(
            "location", concat(lit(f"{self.packs}/"), "pack")
        ).drop("pack")

    def add(self, chunk_refs: DataFrame) -> DataFrame:
        """Store new objects, reading only the chunks that are not already stored.

        Returns ``object_hash`` and ``bytes_written`` for each object added. An object is skipped if
        any of its new chunks fails hash verification.
        """
        chunk_refs = materialize(chunk_refs)
        distinct_chunks = chunk_refs.dropDuplicates(["chunk_hash"])
        new_chunks = materialize(
            distinct_chunks.join(self.index.read(), "chunk_hash", "left_anti")
        )
        self.index.append(self._write_packs(new_chunks))

        failed_chunks = new_chunks.join(
            self.index.read(), "chunk_hash", "left_anti"
        ).select("chunk_hash")
        incomplete_objects = (
            lookup(chunk_refs, failed_chunks, ["chunk_hash"])
            .select("object_hash")
            .distinct()
        )
        stored_refs = materialize(
            chunk_refs.join(incomplete_objects, "object_hash", "left_anti")
        )
        self.recipes.append(stored_refs.select("object_hash", "offset", "chunk_hash"))
        bytes_written = new_chunks.groupBy("object_hash").agg(
            F.sum("length").alias("bytes_written")
        )
        objects = stored_refs.where("offset = 0").select("object_hash")
        return objects.join(bytes_written, "object_hash", "left").fillna(0)

    def _write_packs(self, chunks: DataFrame) -> DataFrame:
        packs_dir = self.packs

        def write_pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            (filesystem, folder), pack_name, entries = (
                locate(packs_dir),
                uuid.uuid4().hex,
                [],
            )
            filesystem.create_dir(folder)
            pack = filesystem.open_output_stream(f"{folder}/{pack_name}")
            with pack, closing(RangeReader()) as reader:
                for chunk in batch.to_pylist():
                    _, content = reader.read(
                        chunk["location"], chunk["start"], chunk["length"]
                    )
                    if (
                        content is not None
                        and chunk_hash(content) == chunk["chunk_hash"]
                    ):
                        entries.append(
                            chunk | {"pack": pack_name, "start": pack.tell()}
                        )
                        pack.write(content)
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

        return map_batches(partition_ranges(chunks), write_pack, self.index.schema)
