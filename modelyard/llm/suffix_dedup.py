"""Remove long byte strings that already occurred earlier in the corpus, using suffix arrays.

This is exact substring deduplication (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022). ``segments`` partitions the suffixes into shards of bounded size so that
suffixes with a long common prefix are co-located. Each shard adds its text in corpus order, batch
by batch, to the incremental suffix array in ``suffix_levels``. Matching compares bytes, not hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelyard.functions.arrow import positions_within_groups
from modelyard.llm import documents, spans
from modelyard.llm.segments import HOT_SEGMENT_THRESHOLD, find_candidate_segments
from modelyard.llm.suffix_levels import SuffixLevels
from modelyard.llm.text_arrays import is_run_start, flatten_binaries

SHARD_BYTES = 1 << 20
BATCH_SUFFIXES = 1 << 14


def _find_repeats_in_shard(
    shard: pa.Table, min_bytes: int, batch_suffixes: int
) -> pa.Table:
    shard = shard.sort_by([(column, "ascending") for column in spans.SPAN_COLUMNS])
    # Deduplicate by span: duplicate input rows may emit the same segment from several batches.
    shard = shard.filter(
        np.any([is_run_start(np.asarray(shard[c])) for c in spans.SPAN_COLUMNS], 0)
    )
    # A duplicate of an earlier segment is removed entirely and would add no new suffixes to the index.
    codes = np.asarray(
        shard["content"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicates = shard.filter(~is_first)
    segments = shard.filter(is_first)

    text, offsets = flatten_binaries(segments["content"].combine_chunks())
    n_suffixes = np.diff(offsets) - min_bytes + 1
    positions = np.repeat(offsets[:-1], n_suffixes) + positions_within_groups(
        n_suffixes
    )
    index = SuffixLevels(text, min_bytes)
    batches = np.split(positions, range(batch_suffixes, len(positions), batch_suffixes))
    repeat_starts = np.sort(np.concatenate([index.add(batch) for batch in batches]))
    doc_spans = spans.to_document_spans(
        segments, *spans.covered_spans(repeat_starts, min_bytes, offsets)
    )
    return pa.concat_tables([doc_spans, duplicates.select(spans.SPAN_COLUMNS)])


def remove_earlier_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    shard_bytes: int = SHARD_BYTES,
    batch_suffixes: int = BATCH_SUFFIXES,
    hot_segments: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or starts at a smaller offset in the
    same document, even if the two overlap. Matching is always against the original input and never
    crosses document boundaries. Adds the columns ``kept`` (the remaining bytes, which may be cut
    inside a multi-byte character), ``spans`` (the maximal removed spans) and ``n_removed``. The
    keyword-only arguments tune how the work is distributed and do not affect the result.

    Null, empty and short texts are unchanged. Among identical texts, the first is kept apart from
    its own internal repeats. Duplicates of the same row do not count as repeats. See ``documents``
    for the handling of null and shared ids, other columns and empty tables.
    """

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_bytes, batch_suffixes)

    segments = find_candidate_segments(
        docs, spans.BYTES, min_bytes, shard_bytes, hot_segments
    )
    df, spans_col = spans.join_spans(
        docs, segments.by_shard(find_repeats, spans.SPAN_SCHEMA)
    )
    return documents.with_result_columns(
        df, spans.remove_spans(col(spans_col), spans.BYTES)
    ).drop(spans_col)
