"""DuckDB SQL equivalents of the dataset jobs."""

from modelyard.plans.inputs_sql import ESSAY_SPLIT_CTE, FINITE_VECTORS_CTE

READ_ESSAY_CSV = "SELECT * REPLACE (nullif(full_text, '') AS full_text) FROM essays"

READ_INTENT_SPLITS = """
WITH objects AS MATERIALIZED (
    SELECT file_id, body FROM intent_files
    WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
splits AS (
    SELECT file_id,
        unnest(json_keys(body)) AS split_name,
        generate_subscripts(json_keys(body), 1) AS split_no,
        unnest(json_extract(body, '$.*')) AS entries
    FROM objects
    WHERE len([kind FOR kind IN json_type(body, '$.*') IF kind != 'ARRAY']) = 0),
entries AS (
    SELECT file_id, split_name, split_no,
        unnest(json_extract(entries, '$[*]')) AS entry,
        generate_subscripts(json_extract(entries, '$[*]'), 1) - 1 AS entry_no
    FROM splits)
SELECT row_number() OVER (ORDER BY file_id, split_no, entry_no) - 1 AS row_id,
    file_id, split_name, entry_no::INT AS entry_no,
    json_extract_string(entry, '$[0]') AS intent, json_extract_string(entry, '$[1]') AS target
FROM entries
WHERE json_type(entry, '$[*]') = ['VARCHAR', 'VARCHAR']
"""

CHECK_ESSAY_SCORES = """
SELECT essay_id, measure, score,
    CASE WHEN score IS NULL OR isnan(score) THEN 'missing'
        WHEN score < 1 OR score > 5 THEN 'out_of_range'
        WHEN score * 2 != floor(score * 2) THEN 'off_grid' END AS problem
FROM essays UNPIVOT INCLUDE NULLS (
    score FOR measure IN (cohesion, syntax, vocabulary, phraseology, grammar, conventions))
WHERE problem IS NOT NULL
"""

SPLIT_TRAIN_VALIDATION = f"""
WITH {ESSAY_SPLIT_CTE}
SELECT essay_id, CASE WHEN is_validation THEN 'validation' ELSE 'train' END AS side FROM graded
"""

COLLATE_EMBEDDING_BATCHES = f"""
WITH {FINITE_VECTORS_CTE}
SELECT batch_no, count(*)::INT AS n_rows,
    list(vec_id ORDER BY vec_id) AS vec_ids,
    list(target ORDER BY vec_id) AS targets,
    flatten(list(emb ORDER BY vec_id)) AS stacked
FROM (SELECT *, (row_number() OVER (ORDER BY vec_id) - 1) // 512 AS batch_no FROM finite_vectors)
GROUP BY batch_no
"""
