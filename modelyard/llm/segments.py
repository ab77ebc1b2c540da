"""Co-locate identical text windows without shuffling every window.

A window is a fixed number of consecutive units (bytes or words). Its *minimizer* is the smallest
hash among its n-grams (Roberts et al., 2004), and a *segment* is a run of consecutive windows that
share a minimizer. Identical windows have the same minimizer, which has two consequences:

- A segment with a unique minimizer contains no repeated window, so its text need not be shuffled.
- Sharding the remaining segments by minimizer puts all occurrences of a window in the same shard,
  so each shard can be indexed and searched independently.

Hashes are used only for partitioning. Matching happens within each shard, on the text itself.

Skew is handled in two ways. Identical segments are deduplicated within each batch before the
shuffle. The remaining segments of a hot (very frequent) minimizer are merged back into contiguous
*stretches*, which become the input of the next *level*. That level uses longer n-grams, which
extend past the boilerplate that made the minimizer hot and into page-specific text. Most of them
then turn out to be unique, and runs of windows stay intact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.arrow import map_batches, positions_within_groups, to_lists
from modelyard.llm import documents
from modelyard.llm.documents import KEY_COLUMNS
from modelyard.llm.spans import TextUnit
from modelyard.llm.staging import (
    broadcast_if_small,
    get_shuffle_partitions,
    stage_table,
)
from modelyard.llm.text_arrays import (
    byte_lengths,
    hash_ngrams,
    is_run_start,
    slice_by_weight,
)
from modelyard.workspace import materialize

HOT_SEGMENT_THRESHOLD = 1 << 12
"""A minimizer with more segments than this is treated as a hot key."""

_HOT_REDUCTION_FACTOR = 8
"""Divides the hot threshold at each level, because shorter segments are costlier to shuffle."""

_MAX_SEGMENT_WINDOWS = 1 << 10
_BYTES_PER_COUNT_GROUP = 12 << 20
_HASH_SLICE_BYTES = 128 << 10
_SEGMENTS_PER_MERGE = 1 << 17
_LOCATION_COLUMNS = (*KEY_COLUMNS, "origin")

_MARK_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int32(),
        "origin": pa.int32(),
        "start": pa.int32(),
        "n_windows": pa.int16(),
        "minimizer": pa.int64(),
        "copies": pa.int32(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "content": pa.binary(),
        "has_copies": pa.bool_(),
    }
)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _mark_segments(
    texts: pa.RecordBatch, unit: TextUnit, window: int, ngram_size: int
) -> pa.RecordBatch:
    """Return one mark (location, minimizer and count) per segment.

    A segment counts twice if its text has duplicates or its minimizer recurs within it.
    """
    hashes, offsets = unit.hashes(texts["text"])
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    minimizers = _sliding_min(ngram_hashes, window - ngram_size + 1)

    has_windows = np.diff(offsets) >= window
    is_boundary = np.append(is_run_start(minimizers), True)
    is_boundary[offsets[:-1][has_windows]] = is_boundary[
        offsets[1:][has_windows] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    repeat_positions = np.flatnonzero(
        (ngram_hashes[window - ngram_size :] == minimizers) & ~is_boundary[:-1]
    )
    counts = np.ones(len(boundaries), np.int32)
    counts[np.searchsorted(boundaries, repeat_positions, "right") - 1] = 2

    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_within_text = boundaries[:-1] + window <= offsets[rows + 1]
    n_parts = is_within_text * -(-np.diff(boundaries) // _MAX_SEGMENT_WINDOWS)
    runs = np.repeat(np.arange(len(rows)), n_parts)
    starts, rows = (
        boundaries[runs] + positions_within_groups(n_parts) * _MAX_SEGMENT_WINDOWS,
        rows[runs],
    )
    n_windows = np.minimum(boundaries[runs + 1] - starts, _MAX_SEGMENT_WINDOWS)
    counts = np.where(np.asarray(texts["has_copies"])[rows], 2, counts[runs])
    columns = [
        starts - offsets[rows],
        n_windows,
        minimizers[starts].view(np.int64),
        counts,
    ]
    return pa.record_batch(
        [*(texts[name].take(rows) for name in _LOCATION_COLUMNS), *columns],
        schema=_MARK_SCHEMA,
    )


def _count_minimizers(
    marks: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each mark's minimizer count within ``marks``, and each minimizer's first index."""
    _, first_indices, inverse = np.unique(
        marks["minimizer"], return_index=True, return_inverse=True
    )
    totals = np.minimum(np.bincount(inverse, marks["copies"]), np.iinfo(np.int32).max)
    return totals.astype(np.int32)[inverse], first_indices


def _partition_marks(marks: pa.RecordBatch, n_groups: int) -> pa.RecordBatch:
    """Partition marks into groups for minimizer counting, with one row of list columns per group.

    Only the first mark of each minimizer is partitioned by minimizer, and it carries the partial
    count. The others are already known to repeat, so they can go to any group.
    """
    totals, first_indices = _count_minimizers(marks)
    groups = np.bitwise_xor(marks["doc"], marks["variant"]) % n_groups
    counts = np.full_like(totals, 2)
    groups[first_indices] = np.asarray(marks["minimizer"])[first_indices] % n_groups
    counts[first_indices] = totals[first_indices]
    marks = marks.drop_columns("copies").append_column("copies", pa.array(counts))
    group_ids, group_sizes = np.unique(groups, return_counts=True)
    columns = marks.take(np.argsort(groups, kind="stable")).columns
    list_columns = [to_lists(group_sizes, column) for column in columns]
    return pa.record_batch([group_ids, *list_columns], ["group", *_MARK_SCHEMA.names])


def _filter_repeated_marks(group: pa.Table) -> pa.Table:
    marks = pa.table(
        {name: pc.list_flatten(group[name]) for name in _MARK_SCHEMA.names}
    )
    totals, _ = _count_minimizers(marks)
    return (
        marks.drop_columns("copies")
        .append_column("copies", [totals])
        .filter(totals > 1)
    )


def _iter_marked_segments(
    texts: pa.RecordBatch, unit: TextUnit, window: int
) -> Iterator[tuple]:
    """Yield a batch's marked segments as tuples in corpus order, ignoring duplicate input rows."""
    row_keys = zip(
        *(texts[column].to_pylist() for column in (*_LOCATION_COLUMNS, "has_copies"))
    )
    for (doc, variant, origin, has_copies), row in dict(
        zip(row_keys, range(len(texts)))
    ).items():
        units = unit.split(texts["text"][row].as_py())
        mark_fields = (
            np.asarray(field).tolist() for field in texts["marks"][row].values.flatten()
        )
        for start, n_windows, shard in sorted(zip(*mark_fields)):
            stop = start + n_windows + window - 1
            content = unit.join(units[start:stop])
            yield shard, doc, variant, origin + start, origin + stop, content, has_copies


def _merge_adjacent_segments(
    segments: Iterable[tuple], unit: TextUnit, window: int
) -> Iterator[tuple]:
    """Merge segments that have consecutive windows and the same ``has_copies`` flag."""
    merged = []
    for shard, doc, variant, start, stop, content, has_copies in segments:
        key = (doc, variant, has_copies)
        if not merged or merged[-1][:2] != [key, start + window - 1]:
            merged.append(
                [key, stop, start, shard, [unit.split(content)[: window - 1]]]
            )
        merged[-1][1] = stop
        merged[-1][-1].append(unit.split(content)[window - 1 :])
    for (doc, variant, has_copies), stop, start, shard, parts in merged:
        yield shard, doc, variant, start, stop, unit.join(
            list(chain(*parts))
        ), has_copies


def _deduplicate_segments(
    segments: Iterable[tuple], n_shards: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the first segment per distinct content, and a null-content row per run of duplicates."""
    first_by_content, duplicate_runs = {}, []
    for segment in segments:
        _, doc, variant, start, stop, content, _ = segment
        first = first_by_content.setdefault(content, segment)
        if first is segment:
            continue
        first_by_content[content] = (*first[:-1], True)
        if (
            duplicate_runs
            and duplicate_runs[-1][:2] == [doc, variant]
            and start <= duplicate_runs[-1][-1]
        ):
            duplicate_runs[-1][-1] = stop
        else:
            duplicate_runs.append([doc, variant, start, stop])
    return list(first_by_content.values()), [
        ((r[0] ^ r[1]) % n_shards, *r, None, True) for r in duplicate_runs
    ]


@dataclass(frozen=True)
class CandidateSegments:
    """Segments that may contain a repeated window, with an upper bound on their total unit count.

    ``rows`` holds each segment's ``shard``, document key, ``start``, ``stop`` and ``content``. A row
    with null content is a duplicate of earlier segments, which have ``has_copies`` set.
    """

    rows: DataFrame
    n_units: int

    def by_shard(
        self, function: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return self.rows.groupBy("shard").applyInArrow(function, schema)


class _MinimizerLevel:
    """Texts and the ``marks`` of their segments whose minimizer repeats, for one ``ngram_size``.

    Each text is either a full document or a stretch of one, starting at offset ``origin``.
    """

    def __init__(
        self,
        texts: DataFrame,
        unit: TextUnit,
        window: int,
        ngram_size: int,
        hot_segments: int,
    ):
        self.texts = texts
        self.unit = unit
        self.window = window
        n_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
        # Fewer n-grams per window means shorter segments, and therefore more marks per byte.
        weighted_bytes = n_bytes * window // (window - ngram_size + 1)
        n_groups = _choose_group_count(texts, weighted_bytes, _BYTES_PER_COUNT_GROUP)

        def mark_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            slices = slice_by_weight(byte_lengths(batch["text"]), _HASH_SLICE_BYTES)
            marks = (
                _mark_segments(batch[row_slice], unit, window, ngram_size)
                for row_slice in slices
            )
            for mark_batches in batched(marks, 8 * (window - ngram_size + 1)):
                yield _partition_marks(pa.concat_batches(mark_batches), n_groups)

        schema = from_arrow_schema(_MARK_SCHEMA)
        array_fields_ddl = ", ".join(
            f"{f.name} array<{f.dataType.simpleString()}>" for f in schema
        )
        partitioned = _map_sorted_batches(
            texts, mark_segments, f"group long, {array_fields_ddl}"
        )
        marks = stage_table(
            partitioned.groupBy("group").applyInArrow(_filter_repeated_marks, schema),
            "segments",
        )
        # At the last level the n-gram is the full window and cannot grow, so no minimizer is flagged hot.
        hot_keys = marks.where(
            f"copies > {hot_segments} AND {ngram_size < window}"
        ).select("minimizer")
        hot_keys = broadcast_if_small(
            hot_keys.distinct().withColumn("is_hot", lit(True))
        )
        self.marks = marks.join(hot_keys, "minimizer", "left").fillna(False)

    def cold_segments(self, n_shards: int, docs: DataFrame | None = None) -> DataFrame:
        """Return the ``CandidateSegments`` rows for minimizers that are not hot.

        Pass ``docs`` when the texts are the full documents, so that this join and the later join
        with their spans share one shuffle.
        """
        cold_marks = self.marks.where("NOT is_hot")
        marks_agg = collect_set(_mark_struct(n_shards)).alias("marks")
        if docs is None:
            marked = self.texts.join(
                cold_marks.groupBy(*_LOCATION_COLUMNS).agg(marks_agg),
                list(_LOCATION_COLUMNS),
            )
        else:
            joined, result_col = documents.join_document_results(
                docs, cold_marks.groupBy(*KEY_COLUMNS).agg(marks_agg)
            )
            marked = _select_full_texts(
                joined.where(joined[result_col].isNotNull()), col(f"{result_col}.marks")
            )
        return self._cut(marked, n_shards, rejoin=False)

    def hot_stretches(self) -> DataFrame:
        """Return the segment rows for hot minimizers, with adjacent segments merged.

        If few texts have hot segments, a broadcast semi join ensures only those are shuffled.
        """
        marks_agg = collect_set(when(col("is_hot"), _mark_struct(1))).alias("marks")
        hot_marks = materialize(
            self.marks.groupBy(*_LOCATION_COLUMNS)
            .agg(marks_agg)
            .where("size(marks) > 0")
        )
        texts = self.texts.join(
            broadcast_if_small(hot_marks.drop("marks")),
            list(_LOCATION_COLUMNS),
            "left_semi",
        )
        return self._cut(
            texts.dropDuplicates(_LOCATION_COLUMNS).join(
                hot_marks, list(_LOCATION_COLUMNS)
            ),
            1,
            rejoin=True,
        )

    def _cut(self, marked: DataFrame, n_shards: int, rejoin: bool) -> DataFrame:
        unit, window = self.unit, self.window

        def extract_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for segments in batched(
                _iter_marked_segments(batch, unit, window), _SEGMENTS_PER_MERGE
            ):
                distinct, duplicates = _deduplicate_segments(segments, n_shards)
                output = chain(
                    duplicates,
                    (
                        _merge_adjacent_segments(distinct, unit, window)
                        if rejoin
                        else distinct
                    ),
                )
                for rows in batched(output, 1 << 14):
                    yield pa.record_batch(
                        [list(column) for column in zip(*rows)], schema=_SEGMENT_SCHEMA
                    )

        return _map_sorted_batches(
            marked, extract_segments, from_arrow_schema(_SEGMENT_SCHEMA)
        )


def _mark_struct(n_shards: int) -> Column:
    return struct("start", "n_windows", pmod("minimizer", lit(n_shards)).alias("shard"))


def _select_full_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    full_text_columns = {
        "text": col("text").cast("binary"),
        "origin": lit(0),
        "has_copies": lit(False),
    }
    return documents.select_keyed_texts(docs, *extra_columns).withColumns(
        full_text_columns
    )


def find_candidate_segments(
    docs: DataFrame,
    unit: TextUnit,
    window: int,
    shard_units: int,
    hot_segments: int = HOT_SEGMENT_THRESHOLD,
) -> CandidateSegments:
    """Find segments with repeated minimizers and partition them into shards of about ``shard_units``."""
    if window < 1:
        raise ValueError("a window needs at least one unit")
    texts = _select_full_texts(docs)
    levels = []
    duplicate_dfs = []
    n_units = 0
    for ngram_size in sorted(
        {-(-window // 3), window - window // 3, window - window // 9, window}
    ):
        level = _MinimizerLevel(
            texts,
            unit,
            window,
            ngram_size,
            hot_segments // _HOT_REDUCTION_FACTOR ** len(levels) + 1,
        )
        cold_units_expr = f"if(is_hot, 0, n_windows + {window - 1})"
        n_cold_units, n_hot_segments = level.marks.selectExpr(
            f"sum({cold_units_expr})", "count_if(is_hot)"
        ).first()
        levels.append(level)
        n_units += n_cold_units or 0
        if not n_hot_segments:
            break
        hot_df = stage_table(level.hot_stretches(), "stretches")
        duplicate_dfs.append(hot_df.where("content IS NULL"))
        stretches = hot_df.where("content IS NOT NULL")
        texts = stretches.selectExpr(
            *KEY_COLUMNS, "content AS text", "start AS origin", "has_copies"
        )

    n_shards = _choose_group_count(docs, n_units, shard_units)
    doc_hash_shard = pmod(xxhash64(*KEY_COLUMNS), lit(n_shards))
    segment_dfs = [levels[0].cold_segments(n_shards, docs)]
    segment_dfs += [level.cold_segments(n_shards) for level in levels[1:]]
    segment_dfs += [df.withColumn("shard", doc_hash_shard) for df in duplicate_dfs]
    return CandidateSegments(reduce(DataFrame.union, segment_dfs), n_units)


def _map_sorted_batches(
    texts: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Sort within partitions, then apply ``function`` to each batch.

    A row's shuffle destination depends on its batch, so a retried task must form the same batches.
    """
    return map_batches(texts.sortWithinPartitions(*_LOCATION_COLUMNS), function, schema)


def _choose_group_count(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return a group count that keeps the average group size within ``max_group_size``.

    Groups may be up to 64 times smaller if that balances the shuffle partitions.
    """
    balanced_count = 8 * get_shuffle_partitions(df.sparkSession)
    return (
        max(
            total_size // max_group_size,
            min(balanced_count, 64 * total_size // max_group_size),
        )
        + 1
    )
