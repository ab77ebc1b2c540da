"""Tests that stopped, replayed and restarted streams match an uninterrupted run."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.plans import runs, runs_sql, search, serving, serving_sql
from modelyard.sources.index_store import IndexStore
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import KeyedTable
from modelyard.sources.tables import SCHEMAS, stream_table
from modelyard.streaming import sinks
from modelyard.streaming.seen_ids import BLOCK_IDS, decode_block, encode_block
from modelyard.streaming.serving import count_requests, score_stream
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_table_rows,
    collect_sorted_tuples,
)


def deliver_files(source: str, target: Path, table: str, *parts: int) -> str:
    (target / f"{table}.parquet").mkdir(exist_ok=True)
    for part in parts:
        shutil.copy(
            f"{source}/{table}.parquet/part-{part}.parquet", target / f"{table}.parquet"
        )
    return str(target)


def run_with_restart(
    spark, job, source: str, table: str, target: Path, out: str, **options
):
    """Process one file, simulate a crash before the batch commits, and restart with two more."""
    job(spark, deliver_files(source, target, table, 0), out=out, **options)
    for commit_file in Path(out, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    return job(
        spark,
        deliver_files(source, target, table, 1, 2),
        files_per_batch=1,
        out=out,
        **options,
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            serving.serve_record_requests,
            "serving_requests",
            serving_sql.SERVE_RECORD_REQUESTS,
        ),
        (
            serving.stream_request_counts,
            "serving_requests",
            serving_sql.STREAM_REQUEST_COUNTS,
        ),
        (runs.stream_latest_metrics, "metric_logs", runs_sql.STREAM_LATEST_METRICS),
        (runs.stream_best_checkpoint, "metric_logs", runs_sql.STREAM_BEST_CHECKPOINT),
    ],
    ids=["responses", "counts", "latest", "best"],
)
def test_output_is_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, out, monkeypatch, job, table, sql
):
    monkeypatch.setattr(sinks, "MAX_LIVE_COMMITS", 2)
    assert_matches_sql(
        run_with_restart(spark, job, awkward_dir, table, tmp_path, out),
        awkward_dir,
        sql,
    )


def test_index_keeps_centroids_and_appends_each_vector_once(
    spark, awkward_dir, tmp_path, out
):
    assignments_df = run_with_restart(
        spark, search.stream_index_append, awkward_dir, "intent_vectors", tmp_path, out
    )
    index = IndexStore(spark, f"{out}/index")
    rows = brute_force.usable_vectors(awkward_dir)
    assert len(index.centroid_table.commits()) == 1
    list_ids = (
        (brute_force.directions(rows) @ index.centroids().T).round(9).argmax(axis=1)
    )
    assert collect_sorted_tuples(assignments_df.select("vec_id", "list_id")) == [
        (r["vec_id"], i) for r, i in zip(rows, list_ids)
    ]
    assert list(index.sizes()[0]) == list(
        np.bincount(list_ids, minlength=len(index.centroids()))
    )
    rejected = collect_by_key(Outputs(spark, out).quarantined("arrivals"), "id")
    assert len(rejected) == len(read_table_rows(awkward_dir, "intent_vectors")) - len(
        rows
    )


def test_streamed_vectors_are_classified_against_given_base(
    spark, awkward_dir, tiny_dir, tmp_path, out
):
    options = {"base": f"{tiny_dir}/intent_vectors.parquet"}
    predictions_df = run_with_restart(
        spark,
        search.stream_nn_classify,
        awkward_dir,
        "intent_vectors",
        tmp_path,
        out,
        **options,
    )
    base, queries = map(brute_force.usable_vectors, (tiny_dir, awkward_dir))
    nearest = (
        (brute_force.directions(queries) @ brute_force.directions(base).T)
        .round(9)
        .argmax(1)
    )
    expected = [
        (query["vec_id"], base[i]["vec_id"]) for query, i in zip(queries, nearest)
    ]
    assert (
        collect_sorted_tuples(predictions_df.select("vec_id", "neighbor_id"))
        == expected
    )


def test_holdout_predictions_are_independent_of_input_batching(
    spark, awkward_dir, tmp_path, out
):
    for parts in ([0], [1, 2]):
        input_dir = deliver_files(awkward_dir, tmp_path, "intent_vectors", *parts)
        predictions_df = search.stream_nn_classify(
            spark, input_dir, files_per_batch=2, out=out
        )
    assert collect_sorted_tuples(predictions_df) == collect_sorted_tuples(
        search.stream_nn_classify(spark, awkward_dir)
    )


def test_updated_loss_retracts_previous_best_checkpoint(spark, tmp_path, out):
    def append_and_run(day: int, *losses: tuple[int, float]) -> list[tuple]:
        rows = [
            (1, "val_loss", e, e, loss, 8, datetime(2024, 1, day)) for e, loss in losses
        ]
        rows.append((1, "lr", None, day, 0.1, None, datetime(2024, 1, day)))
        log_df = spark.createDataFrame(rows, SCHEMAS["metric_logs"]).coalesce(1)
        log_df.write.mode("append").parquet(str(tmp_path / "metric_logs.parquet"))
        return collect_sorted_tuples(
            runs.stream_best_checkpoint(spark, str(tmp_path), out=out)
        )

    assert append_and_run(2, (0, 0.1), (1, 0.5)) == [(1, 2, 0, 0.1)]
    assert (
        append_and_run(3, (0, 0.9))
        == append_and_run(1, (0, 0.0))
        == append_and_run(5)
        == [(1, 2, 1, 0.5)]
    )
    assert append_and_run(4, (0, float("nan")), (1, None)) == []


def test_uses_rocksdb_state_store_regardless_of_session_config(spark, tiny_dir, out):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hourly_counts = KeyedTable(spark, f"{out}/hours", ["endpoint", "hour_start"])
    requests_df = stream_table(spark, tiny_dir, "serving_requests")
    query = count_requests(requests_df, hourly_counts, f"{out}/checkpoint")
    query.awaitTermination()
    assert_matches_sql(
        hourly_counts.read(), tiny_dir, serving_sql.STREAM_REQUEST_COUNTS
    )
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)
    assert "RocksDB" not in spark.conf.get(provider_key)


@given(st.integers(0, BLOCK_IDS), st.randoms())
def test_encoded_block_uses_two_bytes_per_run_boundary_up_to_bitmap_size(
    n_boundaries, rng
):
    is_seen = np.zeros(BLOCK_IDS, bool)
    for boundary in np.random.default_rng(rng.getrandbits(32)).permutation(BLOCK_IDS)[
        :n_boundaries
    ]:
        is_seen[boundary:] ^= True
    encoded = encode_block(is_seen)
    assert (
        len(encoded) == min(2 * n_boundaries, BLOCK_IDS // 8)
        and (decode_block(encoded) == is_seen).all()
    )


@pytest.mark.parametrize("scattered_ids", [False, True])
def test_late_requests_are_deduplicated_and_state_scales_with_id_gaps(
    spark, tmp_path, out, scattered_ids
):
    # The body is invalid UTF-8 on purpose.
    body_expr = "string(X'61FF') AS body"
    gap_ids = [7, 5000, 5002]
    extreme_ids = [-(2**63), 2**63 - 1]

    def append_and_score(ids_df) -> list[int]:
        requests_df = ids_df.selectExpr("id AS request_id", body_expr)
        requests_df.write.mode("append").parquet(f"{tmp_path}/requests")
        stream_df = spark.readStream.schema(requests_df.schema).parquet(
            f"{tmp_path}/requests"
        )
        paths = f"{out}/responses", f"{out}/checkpoint"
        score_stream(
            stream_df, lambda df: df, *paths, None, scattered_ids
        ).awaitTermination()
        responses_df = spark.read.parquet(paths[0]).filter("hex(body) = '61FF'")
        return sorted(responses_df.select("request_id").toArrow()[0].to_pylist())

    def get_state_rows_and_bytes() -> tuple[int, int]:
        state_df = spark.read.format("statestore").load(f"{out}/checkpoint")
        return tuple(
            state_df.selectExpr(
                "count(*)", "sum(length(value.groupState.seen))"
            ).first()
        )

    id_range = range(-BLOCK_IDS, 9 * BLOCK_IDS)
    on_time_df = spark.range(id_range.start, id_range.stop).filter(
        f"id NOT IN {tuple(gap_ids)}"
    )
    assert append_and_score(on_time_df) == sorted({*id_range} - {*gap_ids})
    assert scattered_ids or get_state_rows_and_bytes() == (
        10,
        10 * 2 + len(gap_ids) * 4,
    )
    late_df = spark.createDataFrame(
        [(i,) for i in [*gap_ids, *extreme_ids, -1, 0, 4096] * 2], "id long"
    )
    assert append_and_score(late_df) == sorted([*id_range, *extreme_ids])
    assert scattered_ids or get_state_rows_and_bytes() == (12, 10 * 2 + 4 + 2)
