from __future__ import annotations

import pytest

from modelyard.operators.datasets import (
    assign_batches,
    collate,
    concat_splits,
    epoch_shuffle,
    take_first,
    train_test_split,
    unbatch,
)
from tests.brute_force import holdout_split
from tests.support import executed_plan, collect_by_key, collect_sorted_tuples


@pytest.mark.parametrize("n", [0, 1, 15, 150_001])
def test_split_has_exact_size_without_shuffle(spark, n):
    expected_test, expected_train = holdout_split([{"id": i} for i in range(n)], "id")
    split = train_test_split(spark.range(n), ["id"])
    assert (split.n_test, split.n_train, split.train.count()) == (
        len(expected_test),
        len(expected_train),
        len(expected_train),
    )
    assert set(collect_by_key(split.test, "id")) == {row["id"] for row in expected_test}
    assert "Exchange" not in executed_plan(split.test)


def test_split_depends_on_seed_and_validates_size(spark):
    df = spark.range(10)
    assert collect_sorted_tuples(train_test_split(df, ["id"]).test) == [(5,), (8,)]
    assert collect_sorted_tuples(train_test_split(df, ["id"], seed=1).test) != [
        (5,),
        (8,),
    ]
    with pytest.raises(ValueError):
        train_test_split(df, ["id"], 20)


def test_take_first_follows_split_order(spark):
    assert collect_sorted_tuples(take_first(spark.range(10), ["id"], 3)) == [
        (5,),
        (6,),
        (8,),
    ]
    assert take_first(spark.range(10), ["id"], 99).count() == 10


def test_epoch_shuffle_is_independent_of_partitioning_and_other_epochs(spark):
    single_epoch_df = epoch_shuffle(spark.range(50, numPartitions=1), ["id"], [2])
    multi_epoch_df = epoch_shuffle(
        spark.range(49, -1, -1, numPartitions=7), ["id"], [5, 2, 0]
    )
    assert collect_sorted_tuples(single_epoch_df) == collect_sorted_tuples(
        multi_epoch_df.filter("epoch = 2")
    )


def test_assign_batches_keeps_partial_last_batch_and_step(spark):
    batches_df = assign_batches(
        spark.range(42).toDF("position"), batch_size=8, accum_steps=4
    )
    layout = collect_sorted_tuples(batches_df.drop("position").distinct())
    assert layout == [(0, 0, 8), (1, 0, 8), (2, 0, 8), (3, 0, 8), (4, 1, 8), (5, 1, 2)]


def test_collate_and_unbatch_round_trip(spark):
    df = spark.range(10).selectExpr(
        "id DIV 4 AS batch",
        "int(id % 4) AS item_no",
        "nullif(id, 5) AS x",
        "array(id, NULL) AS v",
    )
    batches_df = collate(df.repartition(3), ["batch"], "item_no", ["x", "v"])
    flat_df = batches_df.selectExpr("batch", "n_rows", "x", "flatten(v) AS v")
    assert collect_sorted_tuples(
        unbatch(flat_df, ["batch"], "n_rows", {"x": None, "v": 2})
    ) == collect_sorted_tuples(df)


def test_concat_splits_preserves_order_and_duplicates(spark):
    merged_df = concat_splits(
        {"val": spark.range(2), "train": spark.range(1, 3)}, ["id"]
    )
    expected = [(0, "val", 0), (1, "val", 1), (2, "train", 1), (3, "train", 2)]
    assert (
        collect_sorted_tuples(merged_df.select("row_id", "split_name", "id"))
        == expected
    )
