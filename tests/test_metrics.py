"""Tests for the metric and training-log operators, using cases small enough to verify by hand."""

from __future__ import annotations

import pytest

from modelyard.operators import runs
from modelyard.operators.metrics import accuracy, batched_smooth_l1, mcrmse, smooth_l1
from tests.support import collect_sorted_tuples


@pytest.fixture
def judged(spark):
    rows = [
        (0, [3.5, 2.0], [3.0, 2.0]),
        (1, [2.0, 3.5], [4.0, 2.5]),
        (2, [1.0, 2.0], [1.0, 5.0]),
    ]
    return spark.createDataFrame(
        rows, "id int, p array<float>, t array<double>"
    ).selectExpr("*", "0 g")


@pytest.fixture
def losses(spark):
    rows = [(1, epoch, loss) for epoch, loss in enumerate([0.9, 0.7, 0.7, 0.8, 0.6])]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, val_loss double")


def test_smooth_l1(judged):
    assert collect_sorted_tuples(smooth_l1(judged, "p", "t", 2)) == [
        (3, pytest.approx(0.770833, abs=1e-6))
    ]
    assert collect_sorted_tuples(smooth_l1(judged, "p", "t", 2, beta=4.0)) == [
        (3, pytest.approx(14.25 / 8 / 6))
    ]
    batched = batched_smooth_l1(judged, "p", "t", 2, ["g"], "id", batch_size=2).first()
    assert batched.batch_mean_loss == pytest.approx(0.890625)


def test_mcrmse_averages_per_column_rmse(judged):
    row = mcrmse(judged, "p", "t", 2).first()
    assert [*row.rmse, row.mcrmse] == pytest.approx(
        [1.190238, 1.825742, 1.507990], abs=1e-6
    )


def test_accuracy_accepts_class_scores(judged):
    assert collect_sorted_tuples(accuracy(judged, "p", "nullif(id, 2)")) == [
        (3, 2, pytest.approx(2 / 3))
    ]


@pytest.mark.parametrize(
    ("mode", "improving", "stop", "best"),
    [
        ("min", [0, 1, 4], (1, 3, 1, 0.7, 1), [4, 1, 2]),
        ("max", [0], (1, 2, 0, 0.9, 2), [0, 3, 1]),
    ],
)
def test_equal_loss_does_not_count_as_improvement(losses, mode, improving, stop, best):
    assert [
        row[1]
        for row in collect_sorted_tuples(
            runs.with_running_best(losses, mode).filter("improved")
        )
    ] == improving
    assert collect_sorted_tuples(runs.find_early_stop_points(losses, 2, mode)) == [stop]
    assert [
        row[2] for row in collect_sorted_tuples(runs.top_checkpoints(losses, 3, mode))
    ] == best


def test_pivot_and_unpivot_metrics_round_trip(spark):
    log_df = spark.createDataFrame(
        [(1, 0, "lr", 0.1, 0), (1, 0, "loss", 2.0, 0), (1, 1, "loss", 1.0, 0)],
        "run_id int, step int, metric string, value double, logged_at int",
    )
    unpivoted_df = runs.unpivot_metrics(
        runs.pivot_metrics(log_df, ["lr", "loss"]), ["lr", "loss"]
    )
    assert collect_sorted_tuples(unpivoted_df) == collect_sorted_tuples(
        log_df.drop("logged_at")
    )
