"""DuckDB SQL equivalents of the embedding jobs."""

from modelyard.plans.inputs_sql import FINITE_VECTORS_CTE, is_finite_list_expr

NORMALIZE_EMBEDDINGS = f"""
WITH judged AS (
    SELECT vec_id, emb::DOUBLE[] AS v,
        CASE WHEN emb IS NULL THEN 'missing' WHEN len(emb) != 128 THEN 'wrong_length'
            WHEN NOT {is_finite_list_expr("emb", 128)} THEN 'not_finite' ELSE 'ok' END AS status
    FROM intent_vectors),
measured AS (
    SELECT *, CASE WHEN status = 'ok' THEN sqrt(list_sum([x * x FOR x IN v])) END AS norm
    FROM judged)
SELECT vec_id, status, norm,
    CASE WHEN status = 'ok' THEN [(x / greatest(norm, 1e-12))::FLOAT FOR x IN v] END AS unit_emb
FROM measured
"""

CLASS_MEAN_DISTANCES = f"""
WITH {FINITE_VECTORS_CTE},
entries AS (
    SELECT target, i, avg(emb[i]::DOUBLE) AS mean, count(*) AS n
    FROM finite_vectors, range(1, 129) AS positions(i)
    WHERE target IS NOT NULL
    GROUP BY ALL),
means AS (SELECT target, n, list(mean ORDER BY i) AS mean FROM entries GROUP BY ALL)
SELECT a.target AS left_target, b.target AS right_target, a.n AS n_left, b.n AS n_right,
    list_distance(a.mean, b.mean) AS distance
FROM means a, means b
"""
