"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest

from modelyard.operators import datasets, skew
from modelyard.operators.video import with_clip_layout, extract_frames, probe_videos
from modelyard.plans import embeddings, evaluation, runs, serving, versions, video
from modelyard.plans.inputs import read_distinct_videos
from modelyard.sources.tables import read_table
from tests.support import executed_plan, collect_sorted_tuples


@pytest.fixture
def nothing_is_small(configure):
    """Make Spark plan the test tables as large ones, without forcing skew join optimization."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed tables in which run 0 and dataset 0 hold 90% of the rows."""
    table_dir = tmp_path_factory.mktemp("hot")
    skewed_key = "IF(id % 10 > 0, 0, id)"
    measures = (
        "cohesion",
        "syntax",
        "vocabulary",
        "phraseology",
        "grammar",
        "conventions",
    )
    tables = {
        "metric_logs": f"""{skewed_key} run_id, 'lr' metric, id step, sin(id) value,
            timestamp_ntz'2024-01-01' logged_at""",
        "train_runs": """id run_id, 0.1D learning_rate, 'cosine' lr_schedule, 1L warmup_steps,
            9L training_steps""",
        "essays": ", ".join(
            ["id essay_id", *(f"3D {measure}" for measure in measures)]
        ),
        "essay_predictions": f"""{skewed_key} run_id, 0 epoch, id essay_id, 0 view_no,
            array_repeat(float(sin(id)), 6) scores""",
        "dataset_files": f"""string({skewed_key}) dataset, int(id % 50 = 1) version_no, string(id) path,
            binary(string(id)) content""",
    }
    for name, columns in tables.items():
        df = spark.sql(f"SELECT {columns} FROM range(0, 20000, 1, 8)")
        df.write.parquet(f"{table_dir}/{name}.parquet")
    return str(table_dir)


@pytest.mark.parametrize(
    "job",
    [
        runs.learning_rate_audit,
        evaluation.checkpoint_ensemble_gain,
        versions.diff_dataset_versions,
    ],
)
def test_hot_join_key_triggers_skew_join(spark, hot_dir, nothing_is_small, job):
    assert "skew=true" in executed_plan(job(spark, hot_dir))


@pytest.mark.parametrize("job", [runs.running_mean_loss, runs.early_stop_points])
def test_windows_are_partitioned_by_block_and_log_is_read_once(spark, tiny_dir, job):
    plan = executed_plan(job(spark, tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert (
        len(set(re.findall(r"Exchange hashpartitioning\(.*step.*plan_id=(\d+)", plan)))
        == 1
    )


def test_metric_filter_is_pushed_down_and_columns_are_pruned(
    spark, tiny_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(runs.gradient_norm_profile(spark, tiny_dir))
    assert "EqualTo(metric,grad_norm)" in plan and "weight" not in plan


@pytest.mark.parametrize(
    "job",
    [
        embeddings.random_project_embeddings,
        embeddings.normalize_embeddings,
        serving.score_table_with_model,
    ],
)
def test_row_wise_jobs_use_one_python_pass_and_no_shuffle(spark, tiny_dir, job):
    plan = executed_plan(job(spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [video.probe_videos, video.plan_video_clips, versions.verify_store_objects]
)
def test_content_column_is_scanned_once_and_never_shuffled(spark, tiny_dir, job):
    plan = executed_plan(job(spark, tiny_dir))
    assert (
        plan.count("FileScan") == 1 and "content#" not in plan.rpartition("Exchange")[0]
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_semi_join_broadcasts_keys_only_within_size_limit(
    spark, nothing_is_small, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    df, keys_df = (spark.range(n).selectExpr("string(id) AS key") for n in (9, 2))
    matched_df = skew.semi_join_on_key(df, keys_df, "key")
    assert collect_sorted_tuples(matched_df) == [("0",), ("1",)]
    assert ("Broadcast" in executed_plan(matched_df)) == is_broadcast


@pytest.mark.parametrize(("split_bytes", "is_shuffled"), [(1 << 40, True), (1, False)])
def test_reused_scan_is_materialized_regardless_of_size(
    spark, tiny_dir, monkeypatch, split_bytes, is_shuffled
):
    monkeypatch.setattr(skew, "_SPLIT_BYTES", split_bytes)
    materialized_df = skew.repartition_small_scan(
        read_table(spark, tiny_dir, "essays"), keep=True, min_tasks=3
    )
    assert "FileScan" not in executed_plan(materialized_df)
    assert materialized_df.rdd.getNumPartitions() == (3 if is_shuffled else 1)


def test_raw_frame_extraction_uses_no_python_udf_or_shuffle(
    spark, awkward_dir, nothing_is_small
):
    probed_df = probe_videos(read_distinct_videos(spark, awkward_dir))
    plan = executed_plan(extract_frames(with_clip_layout(probed_df, max_clips=1)))
    assert plan.count("FileScan") == 1 and not re.search(
        r"Arrow|Python|\bExchange", plan
    )


@pytest.mark.parametrize(("limit", "n_shuffles"), [(1000, 0), (0, 2)])
def test_batch_assignment_avoids_shuffle_within_broadcast_limit(
    spark, nothing_is_small, monkeypatch, limit, n_shuffles
):
    monkeypatch.setattr(datasets, "MAX_BROADCAST_BYTES", limit)
    batched_df = datasets.assign_batches_by_key(spark.range(-8, 20, 4), "id", 3)
    assert [batch_no for _, batch_no in collect_sorted_tuples(batched_df)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
    ]
    assert executed_plan(batched_df).count("Exchange") == n_shuffles
