"""Tests that run each job on a corpus containing one multi-megabyte document."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from modelyard.llm import queries
from tests.llm.corpora import random_text
from tests.support import collect_by_key

PASSAGE = random_text(1, 60)
NOTICE = "Released under the MIT License."
LONG_TEXT = f"{random_text(0, 440_000)}\n{NOTICE}\n"
N_WORDS = 440_065
N_BYTES = len(LONG_TEXT + PASSAGE)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


EXPECTED = {
    queries.source_mix: {"size": N_WORDS, "source_size": N_WORDS + 60},
    queries.quality_verdicts: {
        "n_words": N_WORDS,
        "n_repeat_words": 0,
        "base_failed": False,
    },
    queries.earlier_repeats: {
        "n_bytes": N_BYTES,
        "n_spans": 1,
        "kept_sha256": sha256(LONG_TEXT),
    },
    queries.near_copy_groups: {"n_shingles": N_WORDS - 3, "component_id": 2},
    queries.bpe_round_trip: {"decoded_sha256": sha256(LONG_TEXT + PASSAGE)},
    queries.document_licenses: {"licenses": ["MIT"]},
    queries.repeated_passages: {
        "n_removed": 60,
        "kept_sha256": sha256(" ".join(LONG_TEXT.split())),
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("long")
    docs = {
        "doc_id": [1, 2],
        "text": [PASSAGE, LONG_TEXT + PASSAGE],
        "source": ["web"] * 2,
    }
    pq.write_table(pa.table(docs), path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [2], "quality": [1], "toxic": [0]}), path / "labels.parquet"
    )
    return str(path)


@pytest.mark.parametrize("job", EXPECTED)
def test_long_text_is_processed_without_truncation(spark, folder, job):
    row = collect_by_key(job(spark, folder), "doc_id")[2]
    assert {name: row[name] for name in EXPECTED[job]} == EXPECTED[job]


def test_long_text_tokens_are_stored_without_truncation(spark, folder):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    ids = np.array([*tokenizer.encode(LONG_TEXT + PASSAGE).ids, 2], "<u4")
    row = collect_by_key(queries.token_file_index(spark, folder), "doc_id")[2]
    assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids))
