"""Remove long passages that occur more than once in the corpus, using suffix automata.

The corpus is matched against itself. ``segments`` filters it down to text that may repeat and
partitions that into reference shards of bounded size, and an ``automaton`` is built for each shard.
Text is streamed through the automata to compute matching statistics, and the maximal spans covered
by long matches are removed.

If the automata fit within the broadcast limit, they are broadcast to every executor and full
documents are matched without a shuffle. Above the limit, that would cost corpus size times
reference size, so each automaton stays in the task that built it and is matched only against the
segments of its own shard. Both strategies produce the same result.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from modelyard.functions.arrow import batch_udf, to_lists, to_struct
from modelyard.llm import documents, spans
from modelyard.llm.automaton import RepeatAutomaton
from modelyard.llm.segments import (
    HOT_SEGMENT_THRESHOLD,
    CandidateSegments,
    find_candidate_segments,
)
from modelyard.llm.text_arrays import in_slices, split_words
from modelyard.operators.skew import MAX_BROADCAST_BYTES
from modelyard.workspace import materialize

SHARD_WORDS = 1 << 17

# An automaton has at most two 8-byte states and three 12-byte edges per word.
_AUTOMATON_BYTES_PER_WORD = 52


def _build_automaton(shard: pa.Table) -> RepeatAutomaton:
    """Build an automaton over the distinct segments of a shard.

    Identical segments are inserted once and flagged as repeated, unless they only come from
    duplicates of the same input row.
    """
    locations = zip(
        *(shard[column].to_numpy().tolist() for column in spans.SPAN_COLUMNS)
    )
    first_locations, is_repeated = {}, {}
    contents, copy_flags = (
        shard[column].to_numpy() for column in ("content", "has_copies")
    )
    for content, has_copies, location in zip(
        contents, copy_flags, locations, strict=True
    ):
        if content is not None:
            seen_elsewhere = first_locations.setdefault(content, location) != location
            is_repeated[content] = (
                seen_elsewhere or has_copies or is_repeated.get(content, False)
            )
    passages = split_words(pa.array(list(is_repeated), pa.binary()))
    return RepeatAutomaton.build(*passages, np.fromiter(is_repeated.values(), bool))


def _match_in_shards(segments: CandidateSegments, min_words: int) -> DataFrame:
    def match_in_shard(shard: pa.Table) -> pa.Table:
        is_duplicate = np.asarray(shard["content"].is_null())
        duplicates = shard.filter(is_duplicate)
        candidates = shard.filter(~is_duplicate)
        words, offsets = split_words(candidates["content"].combine_chunks())
        match_ends = np.flatnonzero(
            _build_automaton(shard).long_matches(words, offsets, min_words)
        )
        segment_spans = spans.covered_spans(
            match_ends - min_words + 1, min_words, offsets
        )
        doc_spans = spans.to_document_spans(candidates, *segment_spans)
        return pa.concat_tables([doc_spans, duplicates.select(spans.SPAN_COLUMNS)])

    return segments.by_shard(match_in_shard, spans.SPAN_SCHEMA)


def _collect_automata(
    segments: CandidateSegments, shard_words: int, max_bytes: int
) -> list[RepeatAutomaton] | None:
    """Collect all shard automata, or return None if their estimated or actual size exceeds ``max_bytes``."""
    if segments.n_units * _AUTOMATON_BYTES_PER_WORD >= max_bytes:
        return None

    def build_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"automaton": [pickle.dumps(_build_automaton(shard))]})

    # Every text is matched against every automaton, so merge small shards into full-size ones.
    merged_shard_id = col("shard") % (segments.n_units // shard_words + 1)
    merged_shards = CandidateSegments(
        segments.rows.withColumn("shard", merged_shard_id), segments.n_units
    )
    automata_df = materialize(
        merged_shards.by_shard(build_automaton, "automaton binary")
    )
    if (
        automata_df.select(F.sum(octet_length("automaton"))).first()[0] or 0
    ) > max_bytes:
        return None
    return [pickle.loads(row.automaton) for row in automata_df.collect()]


def _match_by_broadcast(
    docs: DataFrame, automata: list[RepeatAutomaton], min_words: int
) -> Column:
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)

    @in_slices
    def find_repeated_spans(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        is_match_end = np.zeros(len(words), bool)
        for automaton in broadcast_automata.value:
            is_match_end |= automaton.long_matches(words, offsets, min_words)
        match_starts = np.flatnonzero(is_match_end) - min_words + 1
        rows, starts, stops = spans.covered_spans(match_starts, min_words, offsets)
        span_structs = to_struct(
            start=starts.astype(np.int32), stop=stops.astype(np.int32)
        )
        return to_lists(np.bincount(rows, minlength=len(texts)), span_structs)

    return batch_udf(find_repeated_spans, spans.SPAN_ARRAY_TYPE)(documents.text())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_words: int = SHARD_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_segments: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones in the same text, and matching is always
    against the original input. Words are compared exactly, ignoring the whitespace between them.
    Adds the columns ``kept`` (the remaining text, otherwise unchanged), ``spans`` (the maximal
    removed spans, in words) and ``n_removed``. The keyword-only arguments tune how the work is
    distributed and do not affect the result.

    Null, empty and short texts are unchanged. Identical texts with different ids are removed
    entirely, but duplicates of the same row do not count as repeats. See ``documents`` for the
    handling of null and shared ids, other columns and empty tables.
    """
    segments = find_candidate_segments(
        docs, spans.WORDS, min_words, shard_words, hot_segments
    )
    automata = _collect_automata(segments, shard_words, max_broadcast_bytes)
    if automata is None:
        df, spans_col = spans.join_spans(docs, _match_in_shards(segments, min_words))
    else:
        spans_col = documents.unique_column_name(docs, "found")
        df = docs.withColumn(spans_col, _match_by_broadcast(docs, automata, min_words))
    df = documents.with_result_columns(
        df, spans.remove_spans(col(spans_col), spans.WORDS)
    ).drop(spans_col)
    return df.withColumn("kept", col("kept").cast("string"))
