"""Token alignment between two tokenizers, A and B, over a corpus.

Documents are grouped by their full text, with map-side partial aggregation, giving one row and a
duplicate count per distinct text. Each distinct text is tokenized and aligned once, as described in
``token_paths``. Its id pairs are weighted by the duplicate count, and its metrics are joined back
to document ids using the text's SHA-256 as the join key, so the texts are shuffled only once.

A text has no tokens if it is null or empty, or does not round-trip exactly through a tokenizer.
Invalid UTF-8 is read as U+FFFD, and texts are never truncated. Every row counts as a document and
gets a result, even if it is a duplicate or has a null id. Other columns are ignored, and empty
input produces empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from modelyard.functions.arrow import map_batches
from modelyard.llm import documents
from modelyard.llm.encoders import load_encoder
from modelyard.llm.staging import stage_table
from modelyard.llm.text_arrays import byte_lengths, is_run_start, slice_by_weight
from modelyard.llm.token_paths import ID_BITS, AlignmentPaths, compute_alignment_paths
from modelyard.operators.skew import lookup

PAIRS_PER_PASS = 1 << 21
"""Maximum id pairs per broadcast (34 MB). May be exceeded by the pairs of a single A id."""

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
METRIC_COLUMNS = (*COUNT_COLUMNS, "n_best", "count_sum")

_PATH_COLUMNS = ("ids_a", "ids_b", "path")
_TEXTS_SCHEMA = """text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long,
    ids_a binary, ids_b binary, path binary"""
_LINKS_PER_SLICE = 1 << 19


def _text_key() -> Column:
    return unhex(sha2("text", 256)).alias("text_key")


def _iter_path_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, AlignmentPaths]]:
    for row_slice in slice_by_weight(byte_lengths(batch["path"]), _LINKS_PER_SLICE):
        yield batch[row_slice], AlignmentPaths(batch[row_slice])


def _count_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each pair's document frequency per slice, adding each text's ``copies`` once."""
    for rows, paths in _iter_path_slices(batch):
        pairs, pair_idx = paths.links()
        text_pair_keys = (
            np.repeat(np.arange(len(rows)) * len(pairs), np.diff(paths.first_link))
            + pair_idx
        )
        text_pair_keys.sort()
        text_idx, pair_idx = np.divmod(
            text_pair_keys[is_run_start(text_pair_keys)], max(len(pairs), 1)
        )
        counts = np.bincount(pair_idx, np.asarray(rows["copies"])[text_idx], len(pairs))
        yield pa.record_batch({"pair": pairs, "n": counts.astype(np.int64)})


@dataclass(frozen=True)
class Alignment:
    """The result of running ``align`` on a corpus.

    - ``members`` maps each document's ``doc_id`` to its ``text_key``.
    - ``texts`` has one row per ``text_key``: its duplicate count ``copies``, the packed ``ids_a``
      and ``ids_b``, their alignment ``path``, and the token, group and link counts.
    - ``pairs`` is the mapping between the vocabularies. It has each linked ``id_a, id_b`` with its
      document frequency ``n_documents``. ``is_best`` flags the most frequent pairs for each A id.
    """

    members: DataFrame
    texts: DataFrame
    pairs: DataFrame

    def groups(self) -> DataFrame:
        """Return each ``text_key`` with its ``groups`` of ids, formatted ``a1,a2|b1;a3|b2,b3``."""

        def format_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, paths in _iter_path_slices(batch):
                yield pa.record_batch(
                    {"text_key": rows["text_key"], "groups": paths.groups()}
                )

        schema = "text_key binary, groups string"
        return map_batches(
            self.texts.select("text_key", *_PATH_COLUMNS), format_groups, schema
        )

    def measures(self, wave_pairs: int = PAIRS_PER_PASS) -> DataFrame:
        """Return each ``text_key`` with its counts and corpus-level link frequency metrics.

        ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums ``n_documents``
        over all links. A join would shuffle one row per link. Instead ``pairs``, whose size is
        bounded by the vocabularies, is broadcast one A id range at a time, so texts aren't shuffled.
        """
        pair_counts = self.pairs.groupBy("id_a").count().toArrow().sort_by("id_a")
        ids, n_pairs = (column.to_numpy() for column in pair_counts.columns)
        id_ranges = [
            ids[id_slice][[0, -1]].tolist()
            for id_slice in slice_by_weight(n_pairs, wave_pairs)
        ]
        scored_dfs = [
            self._score_wave(first, last) for first, last in id_ranges or [(0, 0)]
        ]
        sums = (
            F.sum(name).alias(name)
            for name in METRIC_COLUMNS
            if name not in COUNT_COLUMNS
        )
        return (
            reduce(DataFrame.union, scored_dfs)
            .groupBy("text_key", *COUNT_COLUMNS)
            .agg(*sums)
        )

    def _score_wave(self, first_id: int, last_id: int) -> DataFrame:
        pairs_df = self.pairs.filter(col("id_a").between(first_id, last_id)).selectExpr(
            f"shiftleft(id_a, {ID_BITS}) | id_b AS pair", "n_documents", "is_best"
        )
        columns = [
            column.to_numpy() for column in pairs_df.toArrow().sort_by("pair").columns
        ]
        broadcast_pairs = self.pairs.sparkSession.sparkContext.broadcast(columns)

        def score_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sorted_pairs, n_documents, is_best = broadcast_pairs.value
            for rows, paths in _iter_path_slices(batch):
                pairs, pair_idx = paths.links()
                lookup_idx = np.searchsorted(sorted_pairs, pairs).clip(
                    max=len(sorted_pairs) - 1
                )
                scored = rows.drop_columns(_PATH_COLUMNS)
                for name, values in (("n_best", is_best), ("count_sum", n_documents)):
                    pair_scores = values[lookup_idx] * (
                        sorted_pairs[lookup_idx] == pairs
                    )
                    scored = scored.append_column(
                        name, pa.array(paths.totals(pair_scores[pair_idx]))
                    )
                yield scored

        schema = ", ".join(
            ["text_key binary", *(f"{name} long" for name in METRIC_COLUMNS)]
        )
        try:
            return stage_table(
                map_batches(self.texts.drop("copies"), score_links, schema),
                "link_scores",
            )
        finally:
            broadcast_pairs.destroy()

    def per_document(self, per_text_df: DataFrame) -> DataFrame:
        """Join the numeric and string columns of ``per_text_df`` to each ``doc_id``.

        Null or empty texts get zeros and empty strings. To handle skew, heavily duplicated texts
        are spread across tasks.
        """
        joined_df = lookup(self.members, per_text_df, ["text_key"], "left")
        return (
            joined_df.drop("text_key")
            .fillna(0, per_text_df.drop("text_key").columns)
            .fillna("")
        )


def align(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> Alignment:
    """Align all texts between two tokenizer files (byte-level ``tokenizers`` or SentencePiece).

    Both tokenizers encode the text with a leading space and treat special tokens as plain text.
    """
    spark = docs.sparkSession
    encoders = spark.sparkContext.broadcast(
        [load_encoder(spark, path) for path in (tokenizer_a, tokenizer_b)]
    )

    def align_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_weight(byte_lengths(batch["text"])):
            passthrough = {
                name: batch[name][row_slice] for name in ("text_key", "copies")
            }
            yield pa.record_batch(
                passthrough
                | compute_alignment_paths(batch["text"][row_slice], *encoders.value)
            )

    sanitized_df = documents.sanitize_texts(docs)
    distinct_df = (
        sanitized_df.filter("text != ''")
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    aligned_df = map_batches(
        distinct_df.select(_text_key(), "copies", "text"), align_texts, _TEXTS_SCHEMA
    )
    texts_df = stage_table(aligned_df, "aligned_texts")

    partial_counts_df = map_batches(
        texts_df.select("copies", *_PATH_COLUMNS), _count_pairs, "pair long, n long"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    pairs_df = counts_df.selectExpr(
        f"shiftright(pair, {ID_BITS}) AS id_a",
        f"pair % {1 << ID_BITS} AS id_b",
        "n_documents",
    )
    # Each window partition is bounded by the size of vocabulary B.
    is_best = col("n_documents") == F.max("n_documents").over(
        Window.partitionBy("id_a")
    )
    pairs_df = stage_table(pairs_df.withColumn("is_best", is_best), "token_pairs")
    return Alignment(sanitized_df.select("doc_id", _text_key()), texts_df, pairs_df)
