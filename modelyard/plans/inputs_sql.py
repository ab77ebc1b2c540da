"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""


def is_finite_list_expr(column: str, width: int | str) -> str:
    return f"(len({column}) = {width} AND len([x FOR x IN {column} IF isfinite(x)]) = {width})"


SCORES = "[cohesion, syntax, vocabulary, phraseology, grammar, conventions]"

FINITE_VECTORS_CTE = f"""finite_vectors AS (
    SELECT * FROM intent_vectors WHERE {is_finite_list_expr("emb", 128)})"""

VECTOR_SPLIT_CTE = f"""{FINITE_VECTORS_CTE},
vectors AS MATERIALIZED (
    SELECT vec_id, emb::DOUBLE[] AS v, target,
        row_number() OVER (ORDER BY md5('42:' || vec_id)) <= (count(*) OVER () + 4) // 5 AS is_query
    FROM finite_vectors
    WHERE len([x FOR x IN emb IF x != 0]) > 0)"""

ESSAY_SPLIT_CTE = f"""graded AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || essay_id), essay_id)
        <= (count(*) OVER () + 4) // 5 AS is_validation
    FROM essays
    WHERE full_text != ''
        AND len([s FOR s IN {SCORES} IF s BETWEEN 1 AND 5 AND s * 2 = floor(s * 2)]) = 6)"""

USABLE_CHECKPOINTS_CTE = f"""usable_checkpoints AS (
    SELECT run_id, c.epoch AS epoch, c.params AS params
    FROM (
        SELECT run_id, unnest(checkpoints) AS c, generate_subscripts(checkpoints, 1) AS saved_no
        FROM train_runs)
    WHERE c.epoch IS NOT NULL AND {is_finite_list_expr("c.params", 198)}
    QUALIFY row_number() OVER (PARTITION BY run_id, c.epoch ORDER BY saved_no DESC) = 1)"""
