"""Storage for an inverted-file (IVF) index."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.arrow import from_matrix, to_matrix
from modelyard.operators.search import IvfIndex, SearchLimits
from modelyard.operators.search.lists import StoredLists, compute_list_sizes
from modelyard.sources.stored import StoredTable

_MEMBER_SCHEMA = "id {}, list_id int, centroid_cosine double, vector array<float>"


class IndexStore:
    """Stores the ``centroids``, the members assigned to them, and the size of each inverted list.

    Each build writes its members to a new folder and then commits centroids that reference it, so
    rebuilds are atomic and a failed build leaves the current index unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.centroid_table = StoredTable(spark, f"{path}/centroids")

    def exists(self) -> bool:
        return self.centroid_table.exists()

    def rebuild(self, centroids: np.ndarray, members: DataFrame) -> None:
        build_id = uuid.uuid4().hex
        id_type = members.schema["id"].dataType.simpleString()
        stored_members = self._members(build_id).replace(members).read()
        self._save_sizes(build_id, compute_list_sizes(stored_members, len(centroids)))
        list_ids = np.arange(len(centroids), dtype=np.int32)
        columns = {"list_id": list_ids, "centroid": from_matrix(centroids)}
        self.centroid_table.replace_small(
            pa.table(columns, metadata={"id_type": id_type}), build_id
        )

    def append(self, members: DataFrame, label: str) -> None:
        """Append rows already assigned to lists. Idempotent per ``label``; reads the rows twice."""
        build_id = self.centroid_table.newest().label
        self._members(build_id).append(members, label)
        if not self._sizes(build_id).has_label(label):
            sizes = self.sizes()
            self._save_sizes(
                build_id, sizes + compute_list_sizes(members, sizes.shape[1]), label
            )

    def open(self, limits: SearchLimits = SearchLimits()) -> IvfIndex:
        """Open the index for searching. Each search reads only the lists that it probes."""
        n_rows, n_bytes = self.sizes()
        lists = StoredLists(self.members(), self.centroids(), n_rows, n_bytes, limits)
        return IvfIndex(lists, n_rows)

    def sizes(self) -> np.ndarray:
        """Return a ``(2, n_lists)`` array of each list's row count and size in bytes."""
        sizes_table = self._sizes(self.centroid_table.newest().label).read_small()
        return np.array([column.to_numpy() for column in sizes_table.columns])

    def centroids(self) -> np.ndarray:
        return to_matrix(self.centroid_table.read_small()["centroid"])

    def members(self) -> StoredTable:
        """Return the current build's members; ``read_cluster(list_id)`` reads a single list."""
        members = self._members(self.centroid_table.newest().label)
        id_type = self.centroid_table.read_small().schema.metadata[b"id_type"].decode()
        members.declare(_MEMBER_SCHEMA.format(id_type))
        return members

    def _members(self, build_id: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/members/{build_id}", cluster_by="list_id"
        )

    def _sizes(self, build_id: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/sizes/{build_id}")

    def _save_sizes(self, build_id: str, sizes: np.ndarray, label: str = "") -> None:
        self._sizes(build_id).replace_small(
            pa.table(list(sizes), ["n_rows", "n_bytes"]), label
        )
