"""DuckDB SQL equivalents of the metric log jobs."""

from modelyard.plans.inputs_sql import USABLE_CHECKPOINTS_CTE

_LATEST_CTE = """latest AS (
    SELECT * FROM metric_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC) = 1)"""

_LOSSES_CTE = f"""{_LATEST_CTE},
losses AS (
    SELECT run_id, epoch, round(sum(value * weight) / sum(weight), 9) AS val_loss FROM latest
    WHERE metric = 'val_loss' AND epoch IS NOT NULL AND isfinite(value) AND weight > 0
    GROUP BY ALL)"""

_RUNNING_BEST_CTE = f"""{_LOSSES_CTE},
marked AS (
    SELECT *,
        min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
        best_before IS NULL OR val_loss < best_before AS improved
    FROM losses)"""

_BEST_EPOCHS_CTE = f"""{_LOSSES_CTE},
bests AS (
    SELECT run_id, count(*)::INT AS n_epochs, first(epoch ORDER BY val_loss, epoch) AS best_epoch,
        min(val_loss) AS best_loss, arg_max(val_loss, epoch) AS last_loss
    FROM losses GROUP BY run_id)"""

STORE_METRIC_LOGS = f"""
WITH {_LATEST_CTE}
SELECT run_id, metric, step, experiment, epoch, value, weight, logged_at
FROM latest LEFT JOIN train_runs USING (run_id)
"""

WIDE_METRIC_LOG = f"""
WITH {_LATEST_CTE}
SELECT run_id, step,
    first(value) FILTER (metric = 'train_loss') AS train_loss,
    first(value) FILTER (metric = 'val_loss') AS val_loss,
    first(value) FILTER (metric = 'lr') AS lr,
    first(value) FILTER (metric = 'grad_norm') AS grad_norm
FROM latest
WHERE metric IN ('train_loss', 'val_loss', 'lr', 'grad_norm')
GROUP BY ALL
"""

EPOCH_METRICS = f"""
WITH {_LATEST_CTE}
SELECT run_id, metric, epoch, count(*) AS n_steps, avg(value) AS mean_value,
    sum(value * weight) FILTER (weight > 0) / sum(weight) FILTER (weight > 0) AS weighted_value
FROM latest
WHERE epoch IS NOT NULL AND isfinite(value)
GROUP BY ALL
"""

RUNNING_MEAN_LOSS = f"""
WITH {_LATEST_CTE}
SELECT run_id, step, epoch, value AS loss,
    avg(value) OVER (PARTITION BY run_id, epoch ORDER BY step) AS running_loss
FROM latest
WHERE metric = 'train_loss' AND epoch IS NOT NULL AND isfinite(value)
"""

BEST_SO_FAR_EPOCHS = f"WITH {_RUNNING_BEST_CTE} SELECT * FROM marked"

EARLY_STOP_POINTS = f"""
WITH {_RUNNING_BEST_CTE},
watched AS (
    SELECT *, NOT bool_or(improved) OVER (PARTITION BY run_id ORDER BY epoch ROWS 2 PRECEDING)
        AS gives_up
    FROM marked),
stopped AS (
    SELECT *, min(epoch) FILTER (gives_up) OVER (PARTITION BY run_id) AS stop_epoch FROM watched)
SELECT run_id, stop_epoch,
    max(epoch) FILTER (improved AND (epoch > stop_epoch) IS NOT TRUE) AS best_epoch,
    min(val_loss) FILTER ((epoch > stop_epoch) IS NOT TRUE) AS best_loss,
    (count(*) FILTER (epoch > stop_epoch))::INT AS epochs_saved
FROM stopped GROUP BY run_id, stop_epoch
"""

TOP_CHECKPOINTS = f"""
WITH {_LOSSES_CTE}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch)::INT AS rank,
    epoch, val_loss,
    printf('epoch=%02d-val_loss=%s.ckpt', epoch, round(val_loss::DECIMAL(38, 9), 4)::VARCHAR)
        AS file_name
FROM losses
QUALIFY rank <= 3
"""

EXPERIMENT_LEADERBOARD = f"""
WITH {_BEST_EPOCHS_CTE}
SELECT run_id, experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY best_loss, run_id)::INT AS rank,
    best_epoch, best_loss, last_loss
FROM bests JOIN train_runs USING (run_id)
WHERE experiment IS NOT NULL
"""

HYPERPARAMETER_COMPARISON = f"""
WITH {_BEST_EPOCHS_CTE}
SELECT learning_rate, dropout, batch_size, lr_schedule,
    count(*) AS n_runs, count(best_loss) AS n_validated,
    avg(best_loss) AS mean_best_loss, min(best_loss) AS min_best_loss,
    first(run_id ORDER BY best_loss, run_id) FILTER (best_loss IS NOT NULL) AS best_run_id
FROM train_runs LEFT JOIN bests USING (run_id)
GROUP BY ALL
"""

LEARNING_RATE_AUDIT = f"""
WITH {_LATEST_CTE},
rates AS (SELECT * FROM latest WHERE metric = 'lr' AND isfinite(value) AND step >= 0),
audited AS (
    SELECT run_id, step,
        (step - warmup_steps) / (training_steps - warmup_steps) AS progress,
        learning_rate * CASE WHEN step < warmup_steps THEN step / warmup_steps
            WHEN step >= training_steps THEN 0
            WHEN lr_schedule = 'cosine' THEN (1 + cos(pi() * progress)) / 2
            ELSE 1 - progress END AS planned,
        abs(value - planned) > learning_rate / 1000 AS is_off
    FROM train_runs LEFT JOIN rates USING (run_id)
    WHERE lr_schedule IN ('cosine', 'linear') AND isfinite(learning_rate) AND learning_rate > 0
        AND warmup_steps >= 0 AND warmup_steps < training_steps)
SELECT run_id, count(step) AS n_steps, count(*) FILTER (is_off) AS n_off,
    min(step) FILTER (is_off) AS first_off_step
FROM audited GROUP BY run_id
"""

DIVERGED_RUNS = f"""
WITH {_LATEST_CTE}, {USABLE_CHECKPOINTS_CTE},
diverged AS (
    SELECT run_id, count(*) AS n_bad_steps, min(step) AS first_bad_step,
        first(epoch ORDER BY step) AS bad_epoch
    FROM latest WHERE metric = 'train_loss' AND NOT isfinite(value) GROUP BY run_id)
SELECT *, (
    SELECT max(epoch) FROM usable_checkpoints c WHERE c.run_id = d.run_id AND epoch < bad_epoch
    ) AS restart_epoch
FROM diverged d
"""

STREAM_LATEST_METRICS = """
SELECT run_id, metric, step, epoch, value, logged_at FROM metric_logs
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC) = 1
"""

STREAM_BEST_CHECKPOINT = (
    f"WITH {_BEST_EPOCHS_CTE} SELECT * EXCLUDE (last_loss) FROM bests"
)
