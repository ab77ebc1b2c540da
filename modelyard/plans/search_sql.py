"""Brute-force DuckDB SQL equivalents of the exact search jobs."""

from modelyard.plans.inputs_sql import VECTOR_SPLIT_CTE

_NEIGHBORS_CTE = f"""{VECTOR_SPLIT_CTE},
neighbors AS (
    SELECT q.vec_id AS query_id, b.vec_id AS neighbor_id, b.target AS predicted,
        round(list_cosine_similarity(q.v, b.v), 9) AS score,
        row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, b.vec_id)::INT AS rank
    FROM vectors q, vectors b
    WHERE q.is_query AND NOT b.is_query
    QUALIFY rank <= 10),
answers AS (
    SELECT vec_id, target, neighbor_id, score, predicted,
        coalesce(predicted = target, false) AS is_correct
    FROM vectors LEFT JOIN neighbors ON vec_id = query_id AND rank = 1
    WHERE is_query)"""

KNN_EXACT_TOP_K = (
    f"WITH {_NEIGHBORS_CTE} SELECT query_id, rank, neighbor_id, score FROM neighbors"
)

STREAM_NN_CLASSIFY = f"WITH {_NEIGHBORS_CTE} SELECT * EXCLUDE (target) FROM answers"

NN_ACCURACY_BY_CLASS = f"""
WITH {_NEIGHBORS_CTE},
confusion AS (
    SELECT target, predicted, count(*) AS n FROM answers WHERE target IS NOT NULL GROUP BY ALL)
SELECT target, sum(n)::BIGINT AS n_queries,
    coalesce(sum(n) FILTER (predicted = target), 0)::BIGINT AS n_correct,
    n_correct / n_queries AS accuracy,
    first(predicted ORDER BY n DESC, predicted) FILTER (predicted != target) AS confused_with
FROM confusion
GROUP BY target
"""

STREAM_INDEX_APPEND = f"""
WITH {VECTOR_SPLIT_CTE},
lengths AS (
    SELECT target, v, sqrt(list_inner_product(v, v)) AS norm FROM vectors WHERE target IS NOT NULL),
entries AS (
    SELECT target, i, avg(v[i] / norm) AS mean FROM lengths, range(1, 129) AS positions(i)
    GROUP BY ALL),
centroids AS (
    SELECT (row_number() OVER (ORDER BY target) - 1)::INT AS list_id, list(mean ORDER BY i) AS c
    FROM entries GROUP BY target HAVING bool_or(mean != 0))
SELECT vec_id, list_id, round(list_cosine_similarity(v, c), 9) AS centroid_cosine
FROM vectors, centroids
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY centroid_cosine DESC, list_id) = 1
"""
