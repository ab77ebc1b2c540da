"""Tests for ranking, running aggregates and sums on skewed data."""

from __future__ import annotations

import numpy as np
import pytest

from modelyard.operators.ordering import with_running_aggregates, top_k, with_row_index
from modelyard.operators.sums import BatchSumAggregator
from tests.support import executed_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Half of the rows are in group 0, some have a null group, and `counter` spans many blocks."""
    return spark.range(3000, numPartitions=6).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 7 END AS g",
        "(id - 1000) * 997 AS counter",
        "nullif(xxhash64(id) % 100, 3) AS x",
    )


def test_running_aggregates_match_window_functions(skewed):
    window = "(PARTITION BY g ORDER BY counter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = skewed.selectExpr(
        "*", *(f"{agg}(x) OVER {window}" for agg in ("sum", "min", "max"))
    )
    result = with_running_aggregates(
        skewed, ["g"], "counter", a=("sum", "x"), b=("min", "x"), c=("max", "x")
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(expected)


def test_running_aggregates_reject_unsupported_function(skewed):
    with pytest.raises(ValueError):
        with_running_aggregates(skewed, ["g"], "counter", mean=("avg", "x"))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_index_matches_row_number_window(skewed, configure, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_by = f"PARTITION BY {by[0] if by else 1}"
    expected = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY x, counter) - 1",
        f"count(*) OVER ({partition_by})",
    )
    result = with_row_index(skewed, ["x", "counter"], by, size="n")
    assert collect_sorted_tuples(result) == collect_sorted_tuples(expected)
    assert "Window" not in executed_plan(result)


def test_top_k_limits_groups_before_the_shuffle(skewed):
    assert "2, Partial" in executed_plan(top_k(skewed, ["g"], ["counter DESC"], 2))


def test_partial_sums_are_reduced_in_stages(spark):
    aggregator = BatchSumAggregator(spark.range(1000, numPartitions=11), max_fan_in=2)
    total = aggregator.total(
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]),
        2,
        "id >= 500",
    )
    assert list(total) == [500, sum(range(500, 1000))]
