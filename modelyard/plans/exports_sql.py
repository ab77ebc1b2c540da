"""DuckDB SQL equivalents of the jobs that process captured tensors."""

from modelyard.plans.inputs_sql import is_finite_list_expr

_DUMPS_CTE = "dumps AS (SELECT DISTINCT * FROM tensor_dumps)"


def _batches_subquery(tensor: str, values_col: str, width: int) -> str:
    return f"""(
    SELECT call_id, backend, shape[1] AS n, {values_col} AS flat FROM dumps
    WHERE tensor = '{tensor}' AND len(shape) = 2 AND shape[2] = {width}
        AND len({values_col}) = shape[1]::BIGINT * {width})"""


def _backend_pairs_cte(first_tensor: str, second_tensor: str, values_expr: str) -> str:
    return f"""sides AS (
    SELECT call_id, tensor,
        first({values_expr}) FILTER (backend = 'original') AS a,
        first({values_expr}) FILTER (backend = 'exported') AS b
    FROM tensor_dumps
    WHERE tensor IN ('{first_tensor}', '{second_tensor}') AND backend IN ('original', 'exported')
    GROUP BY ALL)"""


CHECK_TENSOR_SIGNATURES = f"""
WITH {_DUMPS_CTE},
declared(tensor, is_tokens, item_shape, item_size, max_batch) AS (VALUES
    ('INPUT_IDS', true, [16], 16, 8),
    ('ATTENTION_MASK', true, [16], 16, 8),
    ('EMBEDDINGS', false, [96], 96, 8),
    ('HIDDEN_STATES', false, [16, 32], 512, 8),
    ('CLASS_PROBS', false, [10], 10, 16)),
expected AS (
    SELECT *,
        CASE WHEN is_tokens THEN ints::DOUBLE[] ELSE floats::DOUBLE[] END AS flat,
        CASE WHEN NOT is_tokens THEN 'FP32' WHEN backend = 'fp16' THEN 'INT32' ELSE 'INT64' END
            AS declared_dtype
    FROM dumps LEFT JOIN declared USING (tensor))
SELECT call_id, backend, tensor,
    CASE WHEN is_tokens IS NULL THEN 'name'
        WHEN dtype IS DISTINCT FROM declared_dtype THEN 'dtype'
        WHEN (shape[2:] = item_shape AND shape[1] BETWEEN 1 AND max_batch) IS NOT TRUE THEN 'shape'
        WHEN len(flat) IS DISTINCT FROM shape[1] * item_size THEN 'length'
        WHEN len([x FOR x IN flat IF isfinite(x)]) < len(flat) THEN 'value' END AS problem
FROM expected
WHERE problem IS NOT NULL
"""

CAST_TOKEN_TENSORS = f"""
WITH {_DUMPS_CTE}
SELECT call_id, backend, tensor,
    CASE WHEN ints IS NULL OR list_count(ints) < len(ints) THEN 'missing'
        WHEN list_min(ints) < -2147483648 OR list_max(ints) > 2147483647 THEN 'overflow'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN try_cast(ints AS INT[]) END AS ints32
FROM dumps
WHERE tensor IN ('INPUT_IDS', 'ATTENTION_MASK') AND dtype = 'INT64'
"""

UNBATCH_MODEL_OUTPUTS = f"""
WITH {_DUMPS_CTE}
SELECT call_id, backend, i::INT AS item_no,
    ids.flat[16 * i + 1 : 16 * i + 16] AS input_ids,
    masks.flat[16 * i + 1 : 16 * i + 16] AS attention_mask,
    outputs.flat[96 * i + 1 : 96 * i + 96] AS embedding
FROM {_batches_subquery("INPUT_IDS", "ints", 16)} AS ids
JOIN {_batches_subquery("ATTENTION_MASK", "ints", 16)} AS masks USING (call_id, backend, n)
JOIN {_batches_subquery("EMBEDDINGS", "floats", 96)} AS outputs USING (call_id, backend, n),
    unnest(range(ids.n)) AS items(i)
"""

COMPARE_BACKEND_OUTPUTS = f"""
WITH {_backend_pairs_cte("EMBEDDINGS", "CLASS_PROBS", "floats::DOUBLE[]")},
measured AS (
    SELECT *,
        [i FOR i IN range(1, len(a) + 1) IF isfinite(a[i]) AND isfinite(b[i])] AS finite,
        len([i FOR i IN finite IF abs(a[i] - b[i]) <= 1e-5 + 1e-5 * abs(b[i])])
            + len([i FOR i IN range(1, len(a) + 1) IF isinf(a[i]) AND a[i] = b[i]]) AS n_match
    FROM sides)
SELECT call_id, tensor,
    CASE WHEN a IS NULL OR b IS NULL THEN 'missing' WHEN len(a) != len(b) THEN 'length'
        WHEN n_match < len(a) THEN 'differs' ELSE 'close' END AS status,
    CASE WHEN len(a) = len(b) THEN (len(a) - n_match)::INT END AS n_mismatch,
    CASE WHEN len(a) = len(b) THEN list_max([abs(a[i] - b[i]) FOR i IN finite]) END AS max_abs_diff
FROM measured
"""

COMPARE_TOKENIZER_OUTPUTS = f"""
WITH {_backend_pairs_cte("INPUT_IDS", "ATTENTION_MASK", "ints")},
compared AS (
    SELECT *, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
        [i FOR i IN range(greatest(len(a), len(b))) IF (a[i + 1] = b[i + 1]) IS NOT TRUE]
        END AS differing
    FROM sides)
SELECT call_id, tensor,
    CASE WHEN differing IS NULL THEN 'missing' WHEN len(differing) > 0 THEN 'differs'
        ELSE 'equal' END AS status,
    len(differing)::INT AS n_diff, differing[1]::INT AS first_diff
FROM compared
"""

TOP_CLASS_AGREEMENT = f"""
WITH {_DUMPS_CTE},
images AS (
    SELECT call_id, backend, i, flat[10 * i + 1 : 10 * i + 10] AS logits
    FROM {_batches_subquery("CLASS_PROBS", "floats", 10)}, unnest(range(n)) AS items(i)),
picks AS (
    SELECT call_id, backend, i, list_position(logits, list_max(logits)) AS pick
    FROM images WHERE {is_finite_list_expr("logits", 10)})
SELECT other.backend, count(*) AS n_images,
    count(*) FILTER (other.pick = original.pick) AS n_agree, n_agree / n_images AS agreement
FROM picks other JOIN picks original USING (call_id, i)
WHERE other.backend != 'original' AND original.backend = 'original'
GROUP BY other.backend
"""
