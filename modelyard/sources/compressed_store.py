"""Storage for an inverted-file (IVF) index with product-quantized (PQ) vectors."""

from __future__ import annotations

import io
import uuid

import numpy as np
from pyspark.sql import SparkSession

from modelyard.operators.search import IvfIndex, SearchLimits, VectorSet
from modelyard.operators.search.compressed import CompressedLists, compress_members
from modelyard.operators.search.quantizer import ProductQuantizer
from modelyard.sources.stored import CommitFolder, StoredTable

_MODEL_FILENAME = "model.npz"


class CompressedStore:
    """Stores the ``model`` (centroids and codebooks), a table of PQ codes, and full-vector files.

    Each build writes to new folders and then commits a model that references them, so rebuilds are
    atomic and a failed build leaves the current index unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.model = CommitFolder(spark, f"{path}/model")
        self.spark, self.path = spark, self.model.files.qualify(path)

    def exists(self) -> bool:
        return self.model.exists()

    def rebuild(self, index: IvfIndex, code_bytes: int, n_probe: int) -> None:
        """Store ``index`` with PQ codes of up to ``code_bytes``, along with its ``n_probe``."""
        build_id = uuid.uuid4().hex
        quantizer = ProductQuantizer.train(
            VectorSet(index.members), index.centroids, code_bytes
        )
        self._members(build_id).append(
            compress_members(index.members, quantizer, self._vectors(build_id))
        )
        buffer = io.BytesIO()
        np.savez(buffer, **vars(quantizer), sizes=index.sizes, n_probe=n_probe)
        self.model.put({_MODEL_FILENAME: buffer.getvalue()}, label=build_id)

    def n_probe(self) -> int:
        return self._saved()["n_probe"].item()

    def open(
        self, shortlist: int = 4, limits: SearchLimits = SearchLimits()
    ) -> IvfIndex:
        model = self._saved()
        build_id = self.model.newest().label
        members_and_quantizer = self._members(build_id), ProductQuantizer(
            model["centroids"], model["words"]
        )
        lists = CompressedLists(
            *members_and_quantizer,
            self._vectors(build_id),
            model["sizes"],
            shortlist,
            limits,
        )
        return IvfIndex(lists, lists.sizes)

    def _saved(self) -> np.lib.npyio.NpzFile:
        return np.load(io.BytesIO(self.model.get(_MODEL_FILENAME)))

    def _members(self, build_id: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/members/{build_id}", cluster_by="list_id"
        )

    def _vectors(self, build_id: str) -> str:
        return f"{self.path}/vectors/{build_id}"
