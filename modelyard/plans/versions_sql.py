"""DuckDB SQL equivalents of the dataset versioning jobs."""

_BASE_TABLES_CTE = """files AS (
    SELECT dataset, version_no, path, md5(content) AS object_hash,
        octet_length(content) AS size_bytes,
        version_no = max(version_no) OVER (PARTITION BY dataset) AS is_current,
        dense_rank() OVER (PARTITION BY dataset ORDER BY version_no) AS place
    FROM dataset_files),
versions AS (SELECT DISTINCT dataset, version_no, place FROM files),
objects AS (
    SELECT DISTINCT store_name, object_hash, content,
        coalesce(md5(content) = object_hash, false) AS is_intact
    FROM store_objects),
cache AS (SELECT * FROM objects WHERE store_name = 'cache'),
remote AS (SELECT * FROM objects WHERE store_name = 'remote')"""

TRACK_DATASET_VERSIONS = f"""
WITH {_BASE_TABLES_CTE}
SELECT dataset, version_no, path, size_bytes, object_hash,
    object_hash IN (SELECT object_hash FROM cache) AS was_cached
FROM files
"""

PUSH_DATASET_OBJECTS = f"""
WITH {_BASE_TABLES_CTE},
needed AS (SELECT object_hash, count(*) AS n_files FROM files WHERE is_current GROUP BY ALL)
SELECT object_hash, n_files,
    CASE WHEN remote.store_name IS NOT NULL THEN 'present' WHEN cache.is_intact THEN 'pushed'
        ELSE 'unavailable' END AS outcome,
    CASE WHEN outcome = 'pushed' THEN octet_length(cache.content) ELSE 0 END AS bytes_sent
FROM needed LEFT JOIN cache USING (object_hash) LEFT JOIN remote USING (object_hash)
"""

PULL_AND_CHECKOUT_DATASETS = f"""
WITH {_BASE_TABLES_CTE}
SELECT dataset, path, object_hash,
    CASE WHEN cache.is_intact THEN 'cache' WHEN remote.is_intact THEN 'remote' ELSE 'missing' END
        AS restored_from,
    CASE WHEN cache.is_intact THEN cache.content WHEN remote.is_intact THEN remote.content END
        AS content
FROM files LEFT JOIN cache USING (object_hash) LEFT JOIN remote USING (object_hash)
WHERE is_current
"""

COLLECT_CACHE_GARBAGE = f"""
WITH {_BASE_TABLES_CTE}
SELECT object_hash,
    CASE WHEN object_hash IN (SELECT object_hash FROM files WHERE is_current) THEN 'keep'
        ELSE 'drop' END AS action,
    object_hash IN (SELECT object_hash FROM files WHERE NOT is_current) AS used_by_older,
    octet_length(content) AS size_bytes
FROM cache
"""

DIFF_DATASET_VERSIONS = f"""
WITH {_BASE_TABLES_CTE},
compared AS (
    SELECT * FROM (SELECT dataset, place + 1 AS place, path, object_hash AS old_hash FROM files)
    FULL JOIN (SELECT dataset, place, path, object_hash AS new_hash FROM files)
    USING (dataset, place, path))
SELECT dataset, version_no, path, previous_no,
    CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
        WHEN old_hash = new_hash THEN 'unchanged' ELSE 'modified' END AS status,
    old_hash, new_hash
FROM compared
JOIN versions USING (dataset, place)
JOIN (SELECT dataset, place + 1 AS place, version_no AS previous_no FROM versions)
    USING (dataset, place)
"""

DATASET_NET_CHANGES = f"""
WITH {_BASE_TABLES_CTE},
ends AS (
    SELECT dataset, path, first(object_hash) FILTER (place = 1) AS old_hash,
        first(object_hash) FILTER (is_current) AS new_hash
    FROM files GROUP BY ALL)
SELECT dataset, path,
    CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
        ELSE 'modified' END AS status,
    old_hash, new_hash
FROM ends
WHERE old_hash IS DISTINCT FROM new_hash
"""

COMMIT_MANIFEST_HISTORY = f"""
WITH {_BASE_TABLES_CTE},
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY dataset, path, object_hash ORDER BY place)
        AS island
    FROM files),
stretches AS (
    SELECT dataset, path, object_hash, min(version_no) AS from_version, max(place) + 1 AS place
    FROM islands GROUP BY dataset, path, object_hash, island)
SELECT dataset, path, from_version, version_no AS until_version, object_hash
FROM stretches LEFT JOIN versions USING (dataset, place)
"""

RESTORE_DATASET_MANIFESTS = f"""
WITH {_BASE_TABLES_CTE}
SELECT dataset, version_no, path, object_hash FROM files WHERE place = 1
"""

RECONCILE_STORE_OBJECTS = f"""
WITH {_BASE_TABLES_CTE},
wanted AS (
    SELECT store_name, object_hash, count(*) AS n_files
    FROM files, (SELECT DISTINCT store_name FROM objects) GROUP BY ALL)
SELECT store_name, object_hash,
    CASE WHEN n_files IS NULL THEN 'unreferenced' ELSE 'missing' END AS problem,
    coalesce(n_files, 0) AS n_files
FROM wanted FULL JOIN objects USING (store_name, object_hash)
WHERE wanted.n_files IS NULL OR is_intact IS NULL
"""

RECONCILE_BY_DIGESTS = RECONCILE_STORE_OBJECTS

VERIFY_STORE_OBJECTS = f"""
WITH {_BASE_TABLES_CTE}
SELECT store_name, object_hash, md5(content) AS actual_hash, (
    SELECT min(store_name) FROM objects sound
    WHERE sound.is_intact AND sound.object_hash = damaged.object_hash) AS repair_from
FROM objects damaged
WHERE NOT is_intact
"""

SHARE_DATASET_VERSIONS = f"""
WITH {_BASE_TABLES_CTE},
backup AS (SELECT * FROM objects WHERE store_name = 'backup')
SELECT dataset, version_no, path, object_hash,
    backup.store_name IS NULL AND coalesce(cache.is_intact, false) AS pushed,
    CASE WHEN pushed OR backup.is_intact THEN 'restored'
        WHEN backup.store_name IS NOT NULL THEN 'corrupt' ELSE 'missing' END AS status,
    CASE WHEN status = 'restored' THEN coalesce(backup.content, cache.content) END AS content
FROM files LEFT JOIN backup USING (object_hash) LEFT JOIN cache USING (object_hash)
WHERE place = 1
"""

CHECKOUT_DATASET_VERSIONS = f"""
WITH {_BASE_TABLES_CTE}
SELECT dataset, path, version_no, object_hash,
    CASE WHEN is_intact THEN 'restore' ELSE 'missing' END AS action,
    CASE WHEN is_intact THEN content END AS content
FROM files LEFT JOIN cache USING (object_hash)
WHERE is_current
"""
