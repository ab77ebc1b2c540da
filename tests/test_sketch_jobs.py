"""Tests that compare approximate aggregates with exact values."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from modelyard.plans import exports, runs, versions
from tests.support import collect_by_key, read_table_rows


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_near_quantile(
    estimate: float, values: list[float], q: float, rank_error: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    low = max(1, math.floor((q - rank_error) * n))
    high = min(n, math.ceil((q + rank_error) * n))
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_gradient_norm_profile(spark, data_dir):
    log = sorted(
        read_table_rows(data_dir, "metric_logs"), key=lambda row: row["logged_at"]
    )
    latest = {
        (r["run_id"], r["step"]): r["value"] for r in log if r["metric"] == "grad_norm"
    }
    norms = defaultdict(list)
    for (run_id, _), value in latest.items():
        if is_finite(value):
            norms[run_id].append(value)

    result = collect_by_key(runs.gradient_norm_profile(spark, data_dir), "run_id")
    assert set(result) == set(norms)
    for run_id, values in norms.items():
        _, n_steps, n_clipped, max_norm, p50, p95 = result[run_id].values()
        assert (n_steps, n_clipped, max_norm) == (
            len(values),
            sum(v > 1 for v in values),
            max(values),
        )
        assert is_near_quantile(p50, values, 0.5, 0.01) and is_near_quantile(
            p95, values, 0.95, 0.01
        )


def test_backend_error_quantiles(spark, data_dir):
    outputs = {
        (row["call_id"], row["backend"], row["tensor"]): row["floats"]
        for row in read_table_rows(data_dir, "tensor_dumps")
        if row["tensor"] in ("EMBEDDINGS", "CLASS_PROBS") and row["floats"] is not None
    }
    errors = defaultdict(list)
    for (call_id, backend, tensor), values in outputs.items():
        original = outputs.get((call_id, "original", tensor), [])
        if backend != "original" and len(original) == len(values):
            for a, b in zip(original, values):
                if is_finite(a) and is_finite(b):
                    errors[backend, tensor].append(abs(a - b))

    result = collect_by_key(
        exports.backend_error_quantiles(spark, data_dir), "backend", "tensor"
    )
    assert set(result) == set(errors)
    for key, values in errors.items():
        row = result[key]
        assert (row["n_values"], row["max_error"]) == (len(values), max(values))
        assert row["mean_error"] == pytest.approx(sum(values) / len(values))
        assert all(
            is_near_quantile(row[f"p{p}"], values, p / 100, 0.005) for p in (50, 90, 99)
        )


def test_dataset_storage_estimate(spark, data_dir):
    files_by_dataset = defaultdict(list)
    for row in read_table_rows(data_dir, "dataset_files"):
        files_by_dataset[row["dataset"]].append(row)

    result = collect_by_key(
        versions.dataset_storage_estimate(spark, data_dir), "dataset"
    )
    assert set(result) == set(files_by_dataset)
    for name, files in files_by_dataset.items():
        _, n_versions, n_files, total_bytes, n_objects = result[name].values()
        assert (n_versions, n_files) == (
            len({f["version_no"] for f in files}),
            len(files),
        )
        assert total_bytes == sum(len(f["content"]) for f in files)
        assert n_objects == pytest.approx(
            len({f["content"] for f in files}), rel=0.05, abs=2
        )
