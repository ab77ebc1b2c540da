"""DuckDB SQL equivalents of the evaluation jobs."""

from modelyard.plans.inputs_sql import (
    SCORES,
    USABLE_CHECKPOINTS_CTE,
    is_finite_list_expr,
)

_VALID_PREDICTIONS_CTE = f"""sound AS (
    SELECT DISTINCT * FROM essay_predictions WHERE {is_finite_list_expr("scores", 6)})"""

_ERRORS_CTE = f"""{_VALID_PREDICTIONS_CTE},
truths AS (
    SELECT essay_id, {SCORES} AS truth FROM essays
    WHERE len([s FOR s IN {SCORES} IF s BETWEEN 1 AND 5]) = 6),
errors AS (
    SELECT run_id, epoch, essay_id, i, scores[i]::DOUBLE - truth[i] AS error
    FROM sound JOIN truths USING (essay_id), range(1, 7) AS measures(i)
    WHERE view_no = 0)"""

SMOOTH_L1_BY_EPOCH = f"""
WITH {_ERRORS_CTE},
losses AS (
    SELECT run_id, epoch,
        avg(CASE WHEN abs(error) < 1 THEN error * error / 2 ELSE abs(error) - 0.5 END) AS loss,
        (row_number() OVER (PARTITION BY run_id, epoch ORDER BY essay_id) - 1) // 8 AS batch_no
    FROM errors GROUP BY run_id, epoch, essay_id),
batches AS (
    SELECT run_id, epoch, count(*) AS n, avg(loss) AS mean FROM losses
    GROUP BY run_id, epoch, batch_no)
SELECT run_id, epoch, sum(n)::BIGINT AS n_essays,
    sum(mean * n) / sum(n) AS loss, avg(mean) AS batch_mean_loss
FROM batches GROUP BY run_id, epoch
"""

MCRMSE_BY_EPOCH = f"""
WITH {_ERRORS_CTE},
measures AS (
    SELECT run_id, epoch, i, count(*) AS n_essays, sqrt(avg(error * error)) AS root FROM errors
    GROUP BY ALL)
SELECT run_id, epoch, n_essays, list(root ORDER BY i) AS rmse, avg(root) AS mcrmse
FROM measures GROUP BY ALL
"""

AVERAGE_AUGMENTED_PREDICTIONS = f"""
WITH {_VALID_PREDICTIONS_CTE},
means AS (
    SELECT run_id, epoch, essay_id, i, count(*)::INT AS n_views, avg(scores[i]::DOUBLE) AS mean
    FROM sound, range(1, 7) AS measures(i) GROUP BY ALL)
SELECT run_id, epoch, essay_id, n_views, list(mean ORDER BY i) AS scores FROM means GROUP BY ALL
"""

CHECKPOINT_ENSEMBLE_GAIN = f"""
WITH {_ERRORS_CTE},
last_epochs AS (
    SELECT run_id, epoch FROM errors GROUP BY run_id, epoch
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) <= 3),
members AS (SELECT *, count(*) OVER (PARTITION BY run_id)::INT AS n_epochs FROM last_epochs),
shared AS (
    SELECT run_id, n_epochs, i, arg_max(error, epoch) AS last_error, avg(error) AS mean_error
    FROM errors JOIN members USING (run_id, epoch)
    GROUP BY run_id, n_epochs, essay_id, i HAVING count(*) = n_epochs),
measures AS (
    SELECT run_id, n_epochs, i, count(*) AS n_essays,
        sqrt(avg(last_error ^ 2)) AS last_rmse, sqrt(avg(mean_error ^ 2)) AS ensemble_rmse
    FROM shared GROUP BY ALL)
SELECT run_id, n_epochs, n_essays,
    avg(last_rmse) AS last_mcrmse, avg(ensemble_rmse) AS ensemble_mcrmse
FROM measures GROUP BY ALL
"""

AVERAGE_CHECKPOINT_WEIGHTS = f"""
WITH {USABLE_CHECKPOINTS_CTE},
last_three AS (
    SELECT * FROM usable_checkpoints
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) <= 3),
means AS (
    SELECT run_id, i, list(epoch ORDER BY epoch) AS epochs, avg(params[i]::DOUBLE) AS mean
    FROM last_three, range(1, 199) AS positions(i) GROUP BY ALL)
SELECT run_id, epochs, list(mean ORDER BY i) AS params FROM means GROUP BY ALL
"""
