from __future__ import annotations

from collections import Counter

import corpus_pipeline
from modelyard.llm import bpe
from modelyard.llm.piece_cache import vocabulary_path
from modelyard.llm.queries import RANK_FILE
from modelyard.llm.staging import stage_table
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.llm.corpora import random_text
from tests.support import records, read_table_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = str(tmp_path)
    passage = random_text(0, 60)
    labels = create_small_df(spark, [], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    texts = {
        1: random_text(1, 100),
        2: "too short",
        3: random_text(1, 100) + " more",
        4: f"{random_text(4, 70)}\n{passage}",
        5: f"{passage} {random_text(5, 70)}",
        6: passage,
    }
    docs = create_small_df(
        spark, [(i, t, "en", "web", len(t)) for i, t in texts.items()], SCHEMA
    )
    results = []
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = stage_table(stage_fn(spark, docs, folder), name)
        results.append(records(docs))

    filtered, near_deduped, substring_deduped, mixed, _ = results
    expected_texts = {1: texts[1], 4: f"{random_text(4, 70)}\n", 5: random_text(5, 70)}
    assert all(
        tuple(rows[0]) == corpus_pipeline.OUTPUT_COLUMNS for rows in results[:-1]
    )
    assert sorted(row["doc_id"] for row in filtered) == [1, 3, 4, 5, 6]
    assert sorted(row["doc_id"] for row in near_deduped) == [1, 4, 5, 6]
    assert {row["doc_id"]: row["text"] for row in substring_deduped} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in substring_deduped)
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    decoded = bpe.decode(docs, vocabulary_path(RANK_FILE)).collect()
    assert sorted(row.decoded.decode() for row in decoded) == sorted(
        row["text"] for row in mixed
    )


def test_sorting_encoded_rows_restores_mix_order(spark, tiny_dir):
    rows = [(i, random_text(i, 900), "en", "abc"[i % 3], 0) for i in range(200)]
    mixed = corpus_pipeline.mix_sources(
        spark, create_small_df(spark, rows, SCHEMA), tiny_dir
    )
    staged = stage_table(mixed, "mixed")
    encoded = corpus_pipeline.encode_texts(spark, staged, tiny_dir).orderBy("place")
    assert len(staged.inputFiles()) > 1
    assert encoded.select("doc_id").collect() == mixed.select("doc_id").collect()


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(tiny_dir, "labels") if row["quality"]
    }
    rows = [tuple(row.values()) for row in read_table_rows(tiny_dir, "documents")]
    clean = next(
        row for row in rows if row[0] in high_quality_ids and len(row[1]) > 1000
    )
    blank = (-1, "", None, None, None)
    very_long = (-2, "ab " * 30_000, "en", "x", 0)
    edge_case_rows = [clean, clean, (None,) * 5, blank, very_long]
    docs = corpora.with_conflicting_columns(
        create_small_df(spark, edge_case_rows, SCHEMA)
    )
    expected_ids = {
        "quality_rules": [clean[0]] * 2,
        "near_dedup": [clean[0], None, -1, -2],
        "substring_dedup": [clean[0], clean[0], None, -1],
        "source_mix": [clean[0], clean[0], -2],
        "bpe_encode": [row[0] for row in edge_case_rows],
    }
    for name, stage_fn in corpus_pipeline.STAGES:
        result = stage_fn(spark, docs, tiny_dir)
        assert Counter(row.doc_id for row in result.collect()) == Counter(
            expected_ids[name]
        ), name
        empty = stage_fn(spark, create_small_df(spark, [], SCHEMA), tiny_dir)
        assert empty.collect() == [] and empty.dtypes == result.dtypes


def test_run_drops_low_quality_and_duplicate_documents(spark, tiny_dir):
    doc_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, tiny_dir).collect()
    )
    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(tiny_dir, "labels")
        if not row["quality"]
    }
    texts = [
        row["text"]
        for row in read_table_rows(tiny_dir, "documents")
        if row["doc_id"] in doc_counts
    ]
    assert len(doc_counts) > 100 and max(doc_counts.values()) == 2
    assert not low_quality_ids & doc_counts.keys() and len(set(texts)) == len(texts)
