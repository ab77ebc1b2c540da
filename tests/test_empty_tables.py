"""Tests for how jobs handle empty input tables."""

from __future__ import annotations

import pytest

from modelyard.cli import discover_jobs
from modelyard.plans import training

JOBS_REQUIRING_EXAMPLES = set(discover_jobs([training])) - {
    "fit_intent_head",
    "train_by_step_budget",
    "train_with_weight_averaging",
}


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in JOBS_REQUIRING_EXAMPLES]
)
def test_job_returns_no_rows_or_zero_query_count(job_result, empty_dir, name):
    assert all(row["n_queries"] == 0 for row in job_result(name, empty_dir).to_pylist())


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="at least one"):
        training.train_essay_scorer(spark, empty_dir)
