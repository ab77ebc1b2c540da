"""Tests for tokenizer alignment against a pure-Python reference built on the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modelyard.llm import queries
from modelyard.llm.alignment import METRIC_COLUMNS, Alignment, align
from modelyard.llm.piece_cache import vocabulary_path
from tests.llm import corpora
from tests.llm.corpora import random_text, table
from tests.support import assert_same_rows, read_table_rows, collect_sorted_tuples

TOKENIZER_FILES = (queries.TOKENIZER_FILE, queries.PIECE_FILE)
TEXTS = [
    *(random_text(seed, 60, vocabulary=300) for seed in range(12)),
    *["the same text, again and again"] * 5,
    "special <|endoftext|> and <s> </s> <unk> <0x41> strings",
    "a block ▁ is read as a space by one side",
    "  two spaces first, and last  ",
    "日本語のテキスト 🦀 ᚠᚢᚦ",
]
ROWS = [
    *corpora.with_edge_case_texts(TEXTS).items(),
    (None, "no id"),
    (500, "twice"),
    (500, "twice"),
]


class ReferenceAligner:
    def __init__(self):
        tokenizer_dir = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/{TOKENIZER_FILES[1]}"
        )
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(256)) - set(printable))
        self.byte_of = {chr(byte): byte for byte in printable}
        self.byte_of |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}

    @cache
    def bytes_a(self, token_id: int) -> bytes:
        return bytes(
            self.byte_of[character] for character in self.a.id_to_token(token_id)
        )

    @cache
    def bytes_b(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align(
        self, text: str | None
    ) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Return both token counts, the aligned token groups and the overlapping token pairs."""
        ids_a = self.a.encode(f" {text}", add_special_tokens=False).ids
        ids_b = self.b.encode(text or "")
        token_bytes = [list(map(self.bytes_a, ids_a)), list(map(self.bytes_b, ids_b))]
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            return 0, 0, [], []
        offsets_a, offsets_b = (
            [0, *accumulate(map(len, side))] for side in token_bytes
        )
        groups = [
            "|".join(
                ",".join(
                    map(
                        str,
                        ids[bisect_left(offsets, start) : bisect_left(offsets, stop)],
                    )
                )
                for ids, offsets in ((ids_a, offsets_a), (ids_b, offsets_b))
            )
            for start, stop in pairwise(sorted(set(offsets_a) & set(offsets_b)))
        ]
        links = [
            (id_a, id_b)
            for id_a, (start, stop) in zip(ids_a, pairwise(offsets_a), strict=True)
            for id_b in ids_b[
                bisect_right(offsets_b, start) - 1 : bisect_left(offsets_b, stop)
            ]
        ]
        return len(ids_a), len(ids_b), groups, links


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected document rows (ID, metrics, groups) and token-pair dictionary."""
    aligner = ReferenceAligner()
    alignments = [aligner.align(text) for _, text in rows]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    documents = [
        (
            *(doc_id, n_a, n_b, len(groups), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(groups),
        )
        for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, alignments, strict=True)
    ]
    return documents, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


def build_alignment(docs, files=TOKENIZER_FILES) -> Alignment:
    return align(docs, *map(vocabulary_path, files))


def collect_document_rows(alignment: Alignment, **options) -> list[tuple]:
    return collect_sorted_tuples(
        alignment.per_document(
            alignment.measures(**options).join(alignment.groups(), "text_key")
        )
    )


@pytest.fixture(scope="module")
def aligned(spark) -> Alignment:
    docs = corpora.with_conflicting_columns(table(spark, ROWS)).selectExpr(
        "*", "1 AS copies", "2 AS text_key"
    )
    return build_alignment(docs)


def test_metrics_groups_and_dictionary_match_reference(aligned):
    documents, pairs = reference_alignment(ROWS)
    assert_same_rows(collect_document_rows(aligned), documents)
    assert_same_rows(collect_sorted_tuples(aligned.pairs), pairs)
    assert sum(not n_a for _, n_a, *_ in documents) == 3


def test_each_distinct_text_is_aligned_once(aligned):
    text_counts = Counter(text for _, text in ROWS if text)
    assert collect_sorted_tuples(aligned.texts.select("copies")) == sorted(
        (n,) for n in text_counts.values()
    )


def test_metrics_match_when_dictionary_is_broadcast_in_batches(aligned):
    batched_rows = collect_document_rows(aligned, wave_pairs=aligned.pairs.count() // 3)
    assert_same_rows(batched_rows, reference_alignment(ROWS)[0])


def test_swapping_tokenizers_swaps_dictionary_ids(spark, aligned):
    swapped_pairs = build_alignment(table(spark, ROWS), TOKENIZER_FILES[::-1]).pairs
    assert collect_sorted_tuples(
        swapped_pairs.select("id_b", "id_a", "n_documents")
    ) == collect_sorted_tuples(aligned.pairs.drop("is_best"))


def test_handles_multi_megabyte_and_heavily_duplicated_texts(spark):
    rows = [
        (0, "understanding international relationships é\n" * 50_000),
        (1, "understanding it"),
    ]
    documents, _ = reference_alignment(rows)
    assert_same_rows(
        collect_document_rows(build_alignment(table(spark, rows))), documents
    )

    alignment = build_alignment(
        spark.range(30_000).selectExpr("id AS doc_id", "'copied' AS text")
    )
    metric_counts = (
        alignment.per_document(alignment.measures())
        .groupBy("n_links", "count_sum")
        .count()
    )
    ((n_links, count_sum, n_rows),) = metric_counts.collect()
    assert (count_sum, n_rows) == (30_000 * n_links, 30_000)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "only ▁ here")]])
def test_input_without_alignable_tokens_yields_zero_metrics(spark, rows):
    alignment = build_alignment(table(spark, rows))
    assert collect_document_rows(alignment) == [
        (doc_id, *[0] * len(METRIC_COLUMNS), "") for doc_id, _ in rows
    ]
    assert alignment.pairs.isEmpty()


def test_job_reports_groups_sha256_per_document(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in reference_alignment(rows)[0]
    ]
    result = queries.tokenizer_alignment(spark, tiny_dir)
    numeric_dtypes = [(name, "bigint") for name in ("doc_id", *METRIC_COLUMNS)]
    assert result.dtypes == [*numeric_dtypes, ("groups_sha256", "string")]
    assert_same_rows(collect_sorted_tuples(result), expected)
