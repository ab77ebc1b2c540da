from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from modelyard.plans.runs import store_metric_logs
from modelyard.plans.runs_sql import STORE_METRIC_LOGS
from modelyard.sources.corpus import read_embeddings
from modelyard.sources.csv_files import read_scored_csv
from modelyard.sources.metric_store import MetricStore
from modelyard.sources.stored import KeyedTable, StoredTable
from modelyard.sources.tables import SCHEMAS, read_table
from modelyard.workspace import shared_folder, new_work_folder
from tests.support import (
    assert_matches_sql,
    executed_plan,
    collect_by_key,
    collect_sorted_tuples,
    write_tables,
)


def test_failed_write_leaves_table_unchanged(spark, out):
    table = StoredTable(spark, out).replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_tuples(StoredTable(spark, out).read()) == [(0,), (1,)]

    previous_path = table.newest().path
    assert collect_sorted_tuples(table.replace(spark.range(5, 6)).read()) == [(5,)]
    assert previous_path in table.stale() and table.newest().path not in table.stale()


def test_labelled_append_is_idempotent_after_compaction(spark, out):
    table = (
        StoredTable(spark, out).append(spark.range(1), "a").append(spark.range(1), "b")
    )
    assert table.compact().append(spark.range(1), "a").read().count() == 2
    assert len(table.live()) == 1


def test_read_table_returns_latest_snapshot_of_stored_table(spark, out):
    table = StoredTable(spark, out).replace(spark.range(5)).replace(spark.range(1))
    assert collect_sorted_tuples(read_table(spark, {"numbers": out}, "numbers")) == [
        (0,)
    ]
    with pytest.raises(ValueError, match="bucket"):
        table.replace(spark.range(1).toDF("bucket"))


def test_unwritten_table_reads_as_empty_only_with_schema(spark, out):
    assert StoredTable(spark, out, schema="id int").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out).read()


def test_latest_upsert_overwrites_values_even_with_nulls(spark, out):
    table = KeyedTable(spark, out, ["id"]).upsert(
        spark.range(2).selectExpr("id", "'old' AS x")
    )
    table.upsert(spark.range(1, 3).selectExpr("id", "string(NULL) AS x"))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.compact().read())
        == [(0, "old"), (1, None), (2, None)]
    )


def test_batches_load_in_any_order_and_experiment_reads_prune_partitions(
    spark, tmp_path
):
    experiments = ["a/b=c", "", None, "007", "A/B=C"]
    runs_df = spark.createDataFrame(
        enumerate(experiments), "run_id bigint, experiment string"
    )

    def make_batch(day: int):
        rows = [
            (run_id, "loss", 0, 0, float(day), 8, datetime(2024, 1, day))
            for run_id in range(5)
        ]
        return spark.createDataFrame(rows * 2, SCHEMAS["metric_logs"])

    store = MetricStore(spark, str(tmp_path))
    for day in (2, 3, 1, 2):
        store.load({"": make_batch(day)}, runs_df)
    assert collect_sorted_tuples(
        store.read().select("run_id", "experiment", "value")
    ) == [(run_id, name, 3.0) for run_id, name in enumerate(experiments)]
    for run_id, name in enumerate(experiments):
        assert list(collect_by_key(store.read_experiment(name), "run_id")) == [run_id]
    assert "PartitionFilters: [isnotnull(bucket" in executed_plan(
        store.read_experiment("007")
    )


def test_reloading_same_log_adds_no_commit(spark, tiny_dir, out):
    initial_count = store_metric_logs(spark, tiny_dir, out=out).count()
    assert store_metric_logs(spark, tiny_dir, out=out).count() == initial_count
    commits = MetricStore(spark, f"{out}/metrics").table.commits()
    assert [commit.is_full for commit in commits] == [False, False, True]


def test_metrics_are_reassigned_to_experiments_when_runs_arrive_late(
    spark, tiny_dir, tmp_path, out
):
    write_tables(tmp_path, train_runs=[])
    tables = {"metric_logs": f"{tiny_dir}/metric_logs.parquet"}
    store_metric_logs(
        spark, tables | {"train_runs": tmp_path / "train_runs.parquet"}, out=out
    )
    reassigned_df = store_metric_logs(spark, tiny_dir, out=out)
    assert_matches_sql(reassigned_df, tiny_dir, STORE_METRIC_LOGS)
    assert "Exchange" not in executed_plan(reassigned_df)
    store = MetricStore(spark, f"{out}/metrics")
    for name, n_rows in (
        {None: 0} | dict(reassigned_df.groupBy("experiment").count().collect())
    ).items():
        assert store.read_experiment(name).count() == n_rows


@pytest.mark.parametrize(("limit", "pushed_down"), [(9, True), (1, False)])
def test_cluster_filter_is_applied_before_merging_upserts(
    spark, out, configure, monkeypatch, limit, pushed_down
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr("modelyard.sources.stored.MAX_LISTED_CLUSTERS", limit)
    table = KeyedTable(spark, out, ["id"], cluster_by="id")
    for value in ("old", "new"):
        table.upsert(
            spark.range(50, numPartitions=1).selectExpr("id", f"'{value}' AS x")
        )
    matched_df = table.read_matching(spark.range(0, 50, 49))
    assert collect_sorted_tuples(matched_df) == [(0, "new"), (49, "new")]
    assert ("In(id, [0,49])" in executed_plan(matched_df)) == pushed_down


def test_csv_reader_handles_crlf_and_rejects_wrong_header(spark, tmp_path):
    Path(tmp_path, "a.csv").write_bytes(
        b'text,score\r\n"one\r\ntwo ""2""",1.5\r\n plain ,\r\n'
    )
    df = read_scored_csv(spark, str(tmp_path), "text string, score double")
    assert collect_sorted_tuples(df) == [(" plain ", None), ('one\r\ntwo "2"', 1.5)]
    with pytest.raises(Exception, match="header"):
        read_scored_csv(spark, str(tmp_path), "text string, grade double").collect()


def test_read_embeddings_prunes_unused_vector_columns(spark, out):
    columns = (
        "id AS vec_id",
        "array(1F) AS emb",
        "array(2F) AS proj8",
        "'a' intent",
        "'b' target",
    )
    spark.range(1).selectExpr(*columns).write.parquet(out)
    df = read_embeddings(spark, out, "proj8")
    assert collect_sorted_tuples(df) == [(0, [2.0], "a", "b")]
    assert "emb:" not in executed_plan(df)


def test_work_folders_are_unique_and_under_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in shared_folder(spark)
    assert new_work_folder(spark, "a").startswith(shared_folder(spark))
    assert new_work_folder(spark, "a") != new_work_folder(spark, "a")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
