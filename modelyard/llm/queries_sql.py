"""Reference implementations in plain DuckDB SQL of the corpus jobs that have exact results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE worded AS (
  SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
  FROM worded WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

PAGE_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p
  FROM pages),
addresses AS (SELECT page_id, {_LOWER_SQL.format("p.host")} AS host, p.path AS path FROM parts)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

REPEATED_PASSAGES = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
windows AS (
  SELECT doc_id, unnest(range(1, len(w) - 33)) AS start, unnest(list_transform(
    range(1, len(w) - 33), lambda i: array_to_string(w[i:i + 34], ' '))) AS text
  FROM worded),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY text) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded),
kept AS (
  SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
  FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

HIGHEST_INNER_PRODUCTS = """
WITH points AS (
  SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
  WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scored AS (
  SELECT q.vec_id AS query_id, p.vec_id,
         coalesce(list_sum([z[1] * z[2] FOR z IN list_zip(q.v, p.v)]), 0)::BIGINT AS score
  FROM points q JOIN points p ON q.vec_id % 50 = 0 AND q.vec_id != p.vec_id)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
         [('0x' || sha256('7:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
  FROM documents),
cut AS (
  SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
         greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
         coalesce(array_to_string(lines[1:low], ''), '') AS head,
         coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
         coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
         CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') THEN 'plain'
              WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
