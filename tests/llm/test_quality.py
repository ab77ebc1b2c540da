from __future__ import annotations

import math
import string
from collections import Counter
from itertools import groupby

import pytest
import xxhash

from modelyard.llm import queries
from modelyard.llm.quality import fit_log_ratios, score_quality
from modelyard.sources.tables import read_table, create_small_df
from tests.llm import corpora
from tests.llm.corpora import random_text, table, words_of
from tests.support import (
    executed_plan,
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


def reference_counts(text: str | None) -> dict:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def reference_buckets(text: str | None, n_buckets: int) -> list[int]:
    def hash_to_bucket(*ngram: str) -> int:
        digest = 42
        for word in ngram:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        return digest % n_buckets

    runs = (
        run
        for w in words_of(text)
        for _, run in groupby(w, string.punctuation.__contains__)
    )
    tokens = ["".join(run) for run in runs]
    return [*map(hash_to_bucket, tokens), *map(hash_to_bucket, ["", *tokens], tokens)]


def test_counts_and_log_ratios_match_brute_force(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        random_text(3, 49),
        random_text(4, 50),
        half_repeated,
        half_repeated + " x" * 4,
    ]
    texts.append(random_text(5, 20_000, vocabulary=30))
    rows = [
        *corpora.with_edge_case_texts([*texts, "<a> #1 | 5% $&*"]).items(),
        (None, texts[1]),
    ]
    rows += rows[-4:]
    trusted_ids = [row[0] for row in rows[-9:-6]] + [None, 12345]
    docs = corpora.with_conflicting_columns(table(spark, rows))
    trusted = create_small_df(spark, [(i,) for i in trusted_ids * 2], "doc_id long")
    result = records(
        score_quality(docs, fit_log_ratios(docs, trusted, n_buckets=64, smoothing=2))
    )

    raw = Counter(b for _, text in rows for b in reference_buckets(text, 64))
    target = Counter(
        b
        for i, text in rows
        if i in trusted_ids[:3]
        for b in reference_buckets(text, 64)
    )
    corpora.assert_columns_preserved(result, "kept", "n_words")
    assert len(result) == len(rows)
    for row in result:
        assert reference_counts(row["text"]).items() <= row.items()
        bucket_stats = [
            (target[b], raw[b] / raw.total())
            for b in reference_buckets(row["text"], 64)
        ]
        log_ratios = [
            math.log((n + 128 * p) / (target.total() + 128) / p)
            for n, p in bucket_stats
        ]
        assert row["log_ratio"] == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1)
        )
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= -0.2)


def test_only_heuristic_rules_apply_without_trusted_documents(spark):
    docs = table(spark, {1: random_text(1, 80), 2: "short"})
    scored = score_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    assert collect_sorted_tuples(scored.select("doc_id", "log_ratio", "kept")) == [
        (1, 0, True),
        (2, 0, False),
    ]


def test_empty_table(spark):
    docs = table(spark, [])
    assert score_quality(docs, fit_log_ratios(docs, docs)).collect() == []


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    predictions = held_out.selectExpr("quality", "int(kept)")
    pass_rate = dict(predictions.groupBy("quality").avg("kept").collect())
    assert pass_rate[1] >= 0.97 and pass_rate[0] <= 0.05


def test_job_matches_reference_counts_without_python_udfs(spark, sample_dir):
    scored = queries.quality_verdicts(spark, sample_dir)
    result = collect_by_key(scored, "doc_id")
    for row in read_table_rows(sample_dir, "documents"):
        assert reference_counts(row["text"]).items() <= result[row["doc_id"]].items()
    assert not any(keyword in executed_plan(scored) for keyword in ("Python", "Arrow"))
