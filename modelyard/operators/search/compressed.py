"""Search over product-quantized inverted lists, with the full vectors kept in external storage.

Only the PQ codes are shuffled into the tiles of ``search_tiles``. Within a tile, each query
shortlists members by approximate cosine similarity. Only the shortlisted vectors are then read, by
byte range, from the flat files written at index build time, and reranked by exact similarity.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.functions.arrays import MIN_NORM
from modelyard.functions.arrow import positions_within_groups, unit_rows
from modelyard.operators.search.blocks import (
    SCORE_SCALE,
    ListSearcher,
    to_finite_matrix,
)
from modelyard.operators.search.lists import SearchLimits
from modelyard.operators.search.quantizer import ProductQuantizer
from modelyard.operators.search.tiles import (
    ShardLayout,
    pack_rows,
    search_tiles,
    unpack_rows,
)
from modelyard.operators.sums import count_by
from modelyard.sources.folders import locate
from modelyard.sources.ranges import RangeReader
from modelyard.sources.stored import StoredTable
from modelyard.workspace import materialize, ship_package

_QUERIES_PER_SHORTLIST = 512
_ESTIMATES_PER_STEP = 1 << 17


def _entry_dtype(quantizer: ProductQuantizer) -> np.dtype:
    """Return the dtype of a compressed entry: a PQ code plus the full vector's file and slot."""
    return np.dtype(
        [("code", "u1", (len(quantizer.words),)), ("file", "<u8"), ("slot", "<u4")]
    )


def compress_members(
    members: DataFrame, quantizer: ProductQuantizer, folder: str
) -> DataFrame:
    """Write the normalized vectors to ``folder`` and replace them with compressed entries.

    ``members`` must have ``id``, ``vector`` and ``list_id`` columns. Each task writes a new file,
    in which the members of a list are stored contiguously.
    """

    def write_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (fs, path), file_id, n_written = locate(folder), secrets.randbits(64), 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_id:016x}") as file:
            for batch in chain([first_batch], batches):
                file.write(
                    unit_rows(to_finite_matrix(batch["vector"])).astype("<f4").tobytes()
                )
                entries = np.empty(len(batch), _entry_dtype(quantizer))
                entries["code"], entries["file"] = quantizer.encode(batch), file_id
                entries["slot"] = n_written + np.arange(len(batch))
                n_written += len(batch)
                yield batch.set_column(2, "vector", pack_rows(entries[:, None]))

    ship_package(members.sparkSession)
    rebalanced = members.select("id", "list_id", "vector").hint("rebalance", "list_id")
    schema = rebalanced.drop("vector").schema.toNullable().add("vector", "binary")
    return rebalanced.sortWithinPartitions("list_id", "id").mapInArrow(
        write_vectors, schema
    )


@dataclass(frozen=True)
class _QuantizedList:
    quantizer: ProductQuantizer
    list_id: int
    codes: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        norms = np.linalg.norm(self.quantizer.decode(self.codes, self.list_id), axis=1)
        return np.maximum(norms, MIN_NORM)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and their approximate scores, unsorted.

        Ties are broken by the lowest row index.
        """
        n_rows, top_keys = len(self.codes), []
        k = min(k, n_rows)
        chunk_size = max(_ESTIMATES_PER_STEP // n_rows, 16)
        for chunk in np.split(queries, range(chunk_size, len(queries), chunk_size)):
            cosines = (
                self.quantizer.products(chunk, self.codes, self.list_id) / self._lengths
            )
            keys = np.rint(cosines * -SCORE_SCALE).astype(
                np.int64
            ) * n_rows + np.arange(n_rows)
            top_keys.append(np.partition(keys, k - 1, axis=1)[:, :k].copy())
        negated_scores, rows = np.divmod(np.concatenate(top_keys), n_rows)
        return rows, negated_scores / -SCORE_SCALE


class QuantizedListSearcher(ListSearcher):
    """Searches a tile's compressed members, loading each full vector when first shortlisted."""

    def __init__(
        self, table: pa.Table, quantizer: ProductQuantizer, folder: str, shortlist: int
    ):
        super().__init__(table)
        self.quantizer = quantizer
        self.folder = folder
        self.shortlist = shortlist
        self._entries = unpack_rows(
            self.table["vector"], _entry_dtype(quantizer)
        ).ravel()
        self._vectors = np.empty((len(table), quantizer.centroids.shape[1]), "<f4")
        self.is_read = np.zeros(len(table), bool)

    @cached_property
    def _lists(self) -> dict[int, tuple[int, _QuantizedList]]:
        ids, starts = np.unique(self.table["list_id"], return_index=True)
        lists = zip(ids, starts, np.split(self._entries["code"], starts[1:]))
        return {
            i: (start, _QuantizedList(self.quantizer, i, codes))
            for i, start, codes in lists
        }

    def _candidates(self, queries: pa.Table, k: int) -> tuple[np.ndarray, ...]:
        shortlist_size, results = self.shortlist * k, []
        for offset in range(0, max(len(queries), 1), _QUERIES_PER_SHORTLIST):
            chunk = queries.slice(offset, _QUERIES_PER_SHORTLIST)
            query_idx, member_idx, approx_scores = super()._candidates(
                chunk, shortlist_size
            )
            order = np.lexsort((self._id_order[member_idx], -approx_scores, query_idx))
            shortlisted = order[
                positions_within_groups(np.bincount(query_idx)) < shortlist_size
            ]
            query_idx = query_idx[shortlisted]
            member_idx = member_idx[shortlisted]
            unit_vectors = unit_rows(to_finite_matrix(chunk["vector"]))[query_idx]
            cosines = (
                (unit_vectors * self._read(member_idx)).sum(axis=1)
                if len(query_idx)
                else np.empty(0)
            )
            results.append(
                (
                    offset + query_idx,
                    member_idx,
                    np.rint(cosines * SCORE_SCALE) / SCORE_SCALE,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _read(self, member_idx: np.ndarray) -> np.ndarray:
        unread = np.unique(member_idx[~self.is_read[member_idx]])
        unread = unread[
            np.lexsort((self._entries["slot"][unread], self._entries["file"][unread]))
        ]
        files = self._entries["file"][unread]
        slots = self._entries["slot"][unread].astype(np.int64)
        run_starts = 1 + np.flatnonzero((np.diff(files) != 0) | (np.diff(slots) != 1))
        vector_bytes = self._vectors[0].nbytes
        with closing(RangeReader()) as reader:
            for run in filter(len, np.split(unread, run_starts)):
                _, file_id, slot = self._entries[run[0]].item()
                location = f"{self.folder}/{file_id:016x}"
                _, content = reader.read(
                    location, slot * vector_bytes, len(run) * vector_bytes
                )
                self._vectors[run] = np.frombuffer(content, "<f4").reshape(len(run), -1)
        self.is_read[unread] = True
        return self._vectors[member_idx]


@dataclass(frozen=True)
class CompressedLists:
    """Counterpart of ``StoredLists`` for a table produced by ``compress_members``.

    The full vectors are stored in ``folder``. In each tile, a query for ``k`` neighbours shortlists
    ``shortlist * k`` members for reranking.
    """

    table: StoredTable
    quantizer: ProductQuantizer
    folder: str
    sizes: np.ndarray
    shortlist: int
    limits: SearchLimits

    @property
    def centroids(self) -> np.ndarray:
        return self.quantizer.centroids

    @property
    def members(self) -> DataFrame:
        return self.table.read()

    def search(self, queries: DataFrame, k: int, skip_self: bool = False) -> DataFrame:
        queries = materialize(queries)
        searcher_args = (self.quantizer, self.folder, self.shortlist)
        probes = queries.selectExpr("explode(lists) AS list_id")
        is_probed = count_by(probes, "list_id", len(self.sizes)) > 0
        members = self.table.read_clusters(np.flatnonzero(is_probed).tolist())
        layout = ShardLayout(
            self.centroids, self.sizes * is_probed, self.limits.tile_rows
        )
        return search_tiles(
            queries,
            members,
            layout,
            k,
            skip_self,
            lambda tile: QuantizedListSearcher(tile, *searcher_args),
        )
