"""Tests that search jobs avoid unnecessary shuffles, scans and stored copies."""

from __future__ import annotations

import json
import shutil
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.cli import discover_jobs
from modelyard.operators.search import SearchLimits, VectorSet, knn_join
from modelyard.operators.skew import is_scan_balanced
from modelyard.plans import search
from tests.support import (
    assert_same_rows,
    executed_plan,
    track_scanned_rows,
    track_shuffle_bytes,
    stored_bytes,
    collect_sorted_tuples,
    write_tables,
)

POINTS = np.random.default_rng(1).normal(size=(2000, 128)).astype("f4")
LABELS = [str(i % 3) for i in range(len(POINTS))]
TABLE = pa.table(
    {
        "vec_id": np.arange(len(POINTS)),
        "emb": list(POINTS),
        "intent": LABELS,
        "target": LABELS,
    }
)


@pytest.fixture
def stored_in(tmp_path, monkeypatch):
    """Return a factory that writes job inputs as `n_files` Parquet files of one row group each."""
    monkeypatch.setattr("modelyard.operators.skew._MIN_SPLIT_BYTES", 0)

    def write_vectors(n_files: int, table: pa.Table = TABLE) -> dict[str, str]:
        (input_dir := tmp_path / f"in_{n_files}_files").mkdir(exist_ok=True)
        for i, row_indices in enumerate(np.array_split(np.arange(len(table)), n_files)):
            pq.write_table(table.take(row_indices), input_dir / f"{i}.parquet")
        return {"intent_vectors": str(input_dir)}

    return write_vectors


@pytest.fixture
def copies_made(spark, stored_in, monkeypatch):
    """Return a function that runs a job as if its input were too large to broadcast.

    The function asserts that the output matches a run with the default limits, and returns the
    bytes shuffled and stored as multiples of the raw vector size.
    """
    large_table_limits = SearchLimits(
        broadcast_bytes=0, tile_rows=512, flat_pairs=0, list_rows=400, few_queries=10
    )

    def run_job(
        job: str, data: dict[str, str] | None = None, **options
    ) -> tuple[float, float]:
        data = data or stored_in(spark.sparkContext.defaultParallelism)
        expected = collect_sorted_tuples(discover_jobs()[job](spark, data, **options))
        for name, value in vars(large_table_limits).items():
            if isinstance(value, int):
                constant_property = property(
                    lambda _, value=value: value, lambda *_: None
                )
                monkeypatch.setattr(SearchLimits, name, constant_property)
        with track_shuffle_bytes(spark) as n_shuffled, stored_bytes(spark) as n_stored:
            result_df = discover_jobs()[job](spark, data, **options)
            assert_same_rows(collect_sorted_tuples(result_df), expected)
        return n_shuffled() / POINTS.nbytes, n_stored() / POINTS.nbytes

    return run_job


@pytest.fixture
def corpus_of(tiny_dir, tmp_path):
    """Return a factory that writes the text encoder, a corpus of `pairs` and any extra tables."""

    def write_corpus(pairs: list[list], **tables: list[tuple]) -> str:
        shutil.copy(f"{tiny_dir}/model_registry.parquet", tmp_path)
        files = [(1, "corpus.json", json.dumps({"train": pairs}))]
        return write_tables(tmp_path, intent_files=files, **tables)

    return write_corpus


def test_empty_splits_do_not_make_scan_balanced(spark, stored_in, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    scan_df = spark.read.parquet(stored_in(1)["intent_vectors"])
    assert scan_df.rdd.getNumPartitions() > 30
    assert is_scan_balanced(scan_df) == (spark.sparkContext.defaultParallelism <= 2)
    assert not is_scan_balanced(scan_df.filter("vec_id < 0"))


@pytest.mark.parametrize(
    "job",
    [
        "projection_accuracy_sweep",
        "approximate_neighbor_graph",
        "nn_accuracy_benchmark",
        "ivf_probe_sweep",
        "projected_search_rerank",
        "knn_exact_top_k",
        "nn_accuracy_by_class",
        "stream_nn_classify",
    ],
)
def test_balanced_scan_is_not_repartitioned(spark, stored_in, job):
    with track_shuffle_bytes(spark) as n_bytes:
        actual = collect_sorted_tuples(
            discover_jobs()[job](
                spark, stored_in(spark.sparkContext.defaultParallelism)
            )
        )
    assert n_bytes() < POINTS.nbytes / 2
    assert_same_rows(
        actual, collect_sorted_tuples(discover_jobs()[job](spark, stored_in(1)))
    )


def test_index_build_and_search_share_one_scan(spark, stored_in, out):
    data = stored_in(1)
    with track_shuffle_bytes(spark) as n_bytes:
        first_rows = collect_sorted_tuples(
            discover_jobs()["search_stored_index"](spark, data, out=out)
        )
    assert n_bytes() < 2.5 * POINTS.nbytes
    rerun_df = discover_jobs()["search_stored_index"](
        spark, data, index_path=f"{out}/index"
    )
    assert_same_rows(first_rows, collect_sorted_tuples(rerun_df))


def test_neighbor_graph_reads_queries_from_stored_inverted_lists(copies_made):
    shuffle_ratio, storage_ratio = copies_made("approximate_neighbor_graph")
    assert shuffle_ratio < 1.5 and storage_ratio < 3.7


def test_benchmark_stores_base_vectors_once_per_index(copies_made):
    _, storage_ratio = copies_made("nn_accuracy_benchmark", list_counts=(1, 2))
    assert storage_ratio < 6.3


def test_probe_sweep_does_not_store_unused_index(copies_made):
    _, storage_ratio = copies_made("ivf_probe_sweep")
    assert storage_ratio < 3.6


def test_projected_search_does_not_shuffle_labels(spark, stored_in, copies_made):
    long_labels = [point.tobytes().hex() for point in POINTS]
    table = TABLE.drop_columns("target").append_column("target", [long_labels])
    data = stored_in(spark.sparkContext.defaultParallelism, table)
    shuffle_ratio, _ = copies_made("projected_search_rerank", data)
    assert shuffle_ratio < 1.5


def test_clustered_base_is_stored_only_in_inverted_list_files(copies_made):
    shuffle_ratio, storage_ratio = copies_made("knn_exact_top_k")
    assert shuffle_ratio < 1.5 and storage_ratio < 2.6


def test_classification_stores_only_table_and_base_inverted_lists(copies_made):
    shuffle_ratio, storage_ratio = copies_made("nn_accuracy_by_class")
    assert shuffle_ratio < 1.5 and storage_ratio < 2.1


def test_stream_shuffles_balanced_input_once_and_stores_only_base(
    copies_made, monkeypatch
):
    # Shuffles inside a streaming query are not tracked, so make repartitioning its input fail.
    monkeypatch.delattr("modelyard.streaming.vectors.deal_out")
    shuffle_ratio, storage_ratio = copies_made("stream_nn_classify")
    assert shuffle_ratio < 1.25 and storage_ratio < 2.6


def test_large_prediction_join_shuffles_once_and_splits_skewed_key(
    spark, corpus_of, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    # Synthetic requests: many with the same text, then duplicate, empty and invalid ones.
    payloads = [*enumerate([[b"hello"]] * 5000), *[(-1, [b"", b"bye"])] * 2]
    payloads += [(-2, None), (-3, [b"hello", None]), (-4, [b"\xff"]), (-5, [])]
    requests = [
        (request_id, None, "embed", None, texts) for request_id, texts in payloads
    ]
    pairs = [
        ["hello", "welcome"],
        ["hello", "greet"],
        ["bye", "leave"],
        ["", "none"],
        [None, "x"],
    ]
    job = discover_jobs()["classify_request_intents"]
    data = corpus_of(pairs, serving_requests=requests)
    broadcast_df = job(spark, data)
    assert "Broadcast" in executed_plan(broadcast_df)

    monkeypatch.setattr(
        "modelyard.plans.search._MAX_BROADCAST_ANSWERS", 2, raising=False
    )
    plan = executed_plan(shuffled_df := job(spark, data))
    assert (
        plan.count("Exchange") == 2 and "skew=true" in plan and "Broadcast" not in plan
    )
    skewed_rows = [(request_id, 0, "hello", "greet") for request_id in range(5000)]
    other_rows = [(-1, 0, "", "none"), (-1, 1, "bye", "leave")]
    assert collect_sorted_tuples(shuffled_df.drop("score")) == other_rows + skewed_rows
    assert collect_sorted_tuples(shuffled_df) == collect_sorted_tuples(broadcast_df)

    tiled_limits = SearchLimits(broadcast_bytes=0, few_queries=0)
    monkeypatch.setattr(
        "modelyard.plans.search.knn_join", partial(knn_join, limits=tiled_limits)
    )
    assert "skew=true" in executed_plan(tiled_df := job(spark, data))
    assert collect_sorted_tuples(tiled_df) == collect_sorted_tuples(broadcast_df)


def test_stored_embeddings_are_not_rescanned_for_size_stats(
    spark, corpus_of, configure, out
):
    configure({"spark.sql.parquet.columnarReaderBatchSize": "50"})
    pairs = [[f"say {i % 700}", str(i % 7)] for i in range(1000)]
    data = corpus_of([*pairs, [None, "x"], ["no class", None]])
    first_rows = collect_sorted_tuples(
        search.embed_and_classify_corpus(spark, data, out=out)
    )
    with track_scanned_rows(spark) as n_rows:
        rerun_df = search.embed_and_classify_corpus(spark, data, out=out)
    assert n_rows() < 3.75 * len(pairs)
    assert len(first_rows) == 200 and collect_sorted_tuples(rerun_df) == first_rows


@pytest.mark.parametrize("n_pairs", [0, 1, 6])
def test_classifies_tiny_corpus_of_duplicate_empty_texts(spark, corpus_of, n_pairs):
    result_df = search.embed_and_classify_corpus(
        spark, corpus_of([["", "x"]] * n_pairs)
    )
    expected = {0: [], 1: [(None, None)], 6: [("x", 1.0)] * 2}
    assert (
        collect_sorted_tuples(result_df.select("predicted", "score"))
        == expected[n_pairs]
    )


def test_size_is_not_underestimated_with_long_labels(spark):
    corpus_df = spark.range(50).selectExpr(
        *(
            "concat('1:', id) AS id",
            "array(1F, 2F) AS vector",
            "1L AS file_id",
            "id AS row_no",
        ),
        "IF(id % 9 = 0, NULL, repeat('x', 100 * int(id))) AS target",
    )
    for split in search._split_holdout_with_stats(corpus_df):
        measured = VectorSet(split.rows)
        assert (split.n_rows, split.width) == (measured.n_rows, measured.width)
        assert split.n_bytes >= measured.n_bytes


def test_corpus_too_large_to_broadcast_gets_same_predictions(corpus_of, copies_made):
    pairs = [[f"say {i % 700}", str(i % 7)] for i in range(1000)]
    copies_made("embed_and_classify_corpus", corpus_of(pairs))
