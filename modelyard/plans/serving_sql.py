"""DuckDB SQL equivalents of the serving jobs that do not require an encoder."""


def _integer_field_expr(field: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(record, '$.{field}') AS BIGINT) END AS {field}"""


_RECORDS_CTE = f"""bodies AS MATERIALIZED (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM serving_requests WHERE endpoint = 'invocations'),
requests AS (
    SELECT request_id, CASE WHEN json_type(body, '$.dataframe_records') = 'ARRAY'
        THEN json_extract(body, '$.dataframe_records[*]') END AS listed
    FROM bodies),
records AS (
    SELECT request_id, record_no::INT AS record_no, {_integer_field_expr("a")}, {_integer_field_expr("b")}
    FROM (
        SELECT request_id, unnest(listed) AS record, generate_subscripts(listed, 1) - 1 AS record_no
        FROM requests))"""

PARSE_RECORD_REQUESTS = f"""
WITH {_RECORDS_CTE}
SELECT *, CASE WHEN a IS NULL OR b IS NULL THEN 'bad_record' ELSE 'ok' END AS status FROM records
UNION ALL
SELECT request_id, -1, NULL, NULL, 'bad_body' FROM requests WHERE listed IS NULL
"""

SERVE_RECORD_REQUESTS = f"""
WITH {_RECORDS_CTE},
sums AS (
    SELECT request_id, list(try_cast(a::HUGEINT + b AS BIGINT) ORDER BY record_no) AS sums
    FROM records GROUP BY request_id)
SELECT request_id, CASE WHEN listed IS NULL THEN 'error' ELSE 'ok' END AS status,
    CASE WHEN listed IS NOT NULL THEN coalesce(sums, []) END AS predictions
FROM requests LEFT JOIN sums USING (request_id)
"""

SCORE_TABLE_WITH_MODEL = """
SELECT l_orderkey, l_quantity AS a, l_tax AS b, l_quantity + l_tax AS prediction FROM lineitem
"""

STREAM_REQUEST_COUNTS = """
SELECT endpoint, date_trunc('hour', received_at) AS hour_start,
    count(*) AS n_requests, coalesce(sum(len(texts)), 0)::BIGINT AS n_texts
FROM (SELECT DISTINCT * FROM serving_requests WHERE endpoint IS NOT NULL)
GROUP BY ALL
"""
