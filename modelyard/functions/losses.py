"""SQL expressions for loss functions and learning-rate schedules."""

from __future__ import annotations


def smooth_l1_loss(error: str, beta: float = 1.0) -> str:
    """Compute smooth L1 loss: quadratic for absolute errors below ``beta``, otherwise linear."""
    abs_error = f"abs({error})"
    return f"IF({abs_error} < {beta!r}D, {abs_error} * {abs_error} / {2 * beta!r}D, {abs_error} - {beta / 2!r}D)"


def scheduled_learning_rate(
    step: str, peak_lr: str, warmup_steps: str, total_steps: str, schedule: str
) -> str:
    """Warm up linearly to ``peak_lr``, then decay (cosine or linear) to zero at ``total_steps``."""
    progress = f"(({step} - {warmup_steps}) / ({total_steps} - {warmup_steps}))"
    return f"""CASE
        WHEN {step} < {warmup_steps} THEN {peak_lr} * {step} / {warmup_steps}
        WHEN {step} >= {total_steps} THEN 0
        WHEN {schedule} = 'cosine' THEN {peak_lr} * (1 + cos(pi() * {progress})) / 2
        ELSE {peak_lr} * (1 - {progress})
    END"""
