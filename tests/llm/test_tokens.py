"""Test byte-level BPE and token files against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Regex, Tokenizer, pre_tokenizers

from modelyard.llm import bpe, piece_cache, queries
from modelyard.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from modelyard.llm.piece_cache import vocabulary_path
from modelyard.llm.pretokenize import split_pieces
from modelyard.llm.token_files import read_token_range, read_tokens, write_tokens
from tests.llm import corpora
from tests.llm.corpora import random_text, table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "  '''strvelmdaSé1٣.-\n\t\x1c\x85\xa0\u2028中😀\u0301", max_size=14
)
TEXTS = corpora.with_edge_case_texts(
    [random_text(0, 20_000), "x <|endoftext|> y", *["the same text"] * 2]
)
EDGE_CASE_ROWS = [
    *TEXTS.items(),
    (None, "no id"),
    (500, "twice"),
    (500, "twice"),
    (500, "other"),
]


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, vocabulary_file(queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary(vocabulary_file(queries.RANK_FILE).read_bytes())


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_split_pieces_matches_regex(texts):
    pieces, offsets = split_pieces(pa.array(["skipped", *texts])[1:])
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert pieces[start:stop].cast(pa.string()).to_pylist() == regex.findall(
            PATTERN, text
        )


def test_character_classes_match_libraries_for_all_code_points(vocabulary, encoding):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    expected = pre_tokenizers.Split(Regex(PATTERN), "isolated").pre_tokenize_str(text)
    pieces, _ = split_pieces(pa.array([text]))
    assert pieces.cast(pa.string()).to_pylist() == [piece for piece, _ in expected]

    # A letter and a digit added in Unicode 16, each followed by a contraction.
    unicode16_text = "\u1c89's \U00010d40'll"
    assert vocabulary.encode(pa.array([unicode16_text]))[0].as_py() == packed(
        encoding.encode(unicode16_text)
    )


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text("ae ", max_size=200), max_size=4))
def test_token_ids_match_tiktoken(vocabulary, encoding, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [packed(encoding.encode_ordinary(text)) for text in texts]


def test_full_cache_does_not_affect_encoding(vocabulary, encoding, monkeypatch):
    monkeypatch.setattr(piece_cache, "MAX_CACHE_BYTES", 400)
    for text in (random_text(seed, 100, 200) for seed in range(4)):
        assert vocabulary.encode(pa.array([text]))[0].as_py() == packed(
            encoding.encode(text)
        )


def test_edge_case_rows_round_trip(spark, encoding):
    ranks_path = vocabulary_path(queries.RANK_FILE)
    docs = corpora.with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    rows = records(bpe.decode(bpe.encode(docs, ranks_path), ranks_path))
    corpora.assert_columns_preserved(rows, "ids")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        ids = encoding.encode_ordinary(row["text"] or "")
        offsets = list(
            accumulate(map(len, encoding.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        assert (row["ids"], row["n_tokens"], row["offsets"]) == (ids, len(ids), offsets)
        assert row["decoded"] == (row["text"] or "").encode()
    expected = [
        (r["doc_id"], r["n_tokens"], packed(r["ids"]), r["decoded"]) for r in rows
    ]
    assert_same_rows(collect_sorted_tuples(bpe.round_trip(docs, ranks_path)), expected)
    assert (
        bpe.decode(bpe.encode(table(spark, []), ranks_path), ranks_path).collect() == []
    )
    assert bpe.round_trip(table(spark, []), ranks_path).collect() == []


def test_invalid_text_and_ids(spark):
    ranks_path = vocabulary_path(queries.RANK_FILE)
    # The invalid UTF-8 is synthetic test data.
    malformed = bpe.encode(spark.sql("SELECT string(X'61FF62') AS text"), ranks_path)
    assert bpe.decode(malformed, ranks_path).first().decoded == "a\ufffdb".encode()
    assert (
        bpe.decode(spark.sql("SELECT NULL::array<int> AS ids"), ranks_path)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(spark.sql("SELECT array(1, 99999) AS ids"), ranks_path).collect()


def test_bpe_job(spark, sample_dir, encoding):
    result = collect_by_key(queries.bpe_round_trip(spark, sample_dir), "doc_id")
    for row in read_table_rows(sample_dir, "documents"):
        ids = encoding.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(part).hexdigest()
            for part in (packed(ids), row["text"].encode())
        ]
        assert list(result[row["doc_id"]].values())[1:] == [len(ids), *digests]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=40),
    st.integers(1, 30),
    st.integers(0, 400),
    st.integers(0, 400),
)
def test_grammar_decompresses_any_range(ids, repeats, start, stop):
    ids *= repeats
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    pairs = list(zip(grammar.sequence, grammar.sequence[1:]))
    assert all(pairs.count(pair) < MIN_PAIR_COUNT for pair in pairs)


def test_repetitive_input_compresses_to_nested_rules():
    grammar = compress(np.tile(np.arange(16, dtype=np.uint32), 4096))
    assert len(grammar.to_bytes()) < 500 and grammar.lengths.max() > 4096


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_are_stored_in_order(spark, out, name):
    docs = corpora.with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    write_tokens(docs, out, vocabulary_path(name), end_id=2, shard_tokens=64)
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    stream = []
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: zlib.crc32((row[1] or "").encode())
    )
    sorted_rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    stored = records(read_tokens(spark, out).orderBy("start"))
    for (doc_id, text), row in zip(sorted_rows, stored, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert list(row.values()) == [doc_id, len(stream), len(ids), ids]
        stream += ids
    chunks = records(read_token_range(spark, out, 33, 2500).orderBy("start"))
    assert [token for chunk in chunks for token in chunk["ids"]] == stream[33:2500]


def test_empty_table_round_trips(spark, out):
    write_tokens(
        table(spark, []), out, vocabulary_path(queries.TOKENIZER_FILE), end_id=2
    )
    assert read_tokens(spark, out).collect() == []


def test_write_can_be_rerun_after_interruption_or_completion(spark, out):
    def write(docs) -> None:
        write_tokens(docs, out, vocabulary_path(queries.TOKENIZER_FILE), end_id=2)

    write(table(spark, {1: "first"}))
    # Simulate an interrupted write.
    Path(out, "commit=000000002-full-", "shards").mkdir(parents=True)
    assert collect_sorted_tuples(read_tokens(spark, out).select("doc_id")) == [(1,)]
    write(table(spark, {2: "second"}))
    assert collect_sorted_tuples(read_tokens(spark, out).select("doc_id")) == [(2,)]


def test_token_file_job(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.TOKENIZER_FILE)))
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_index(spark, sample_dir)) == expected
    )
