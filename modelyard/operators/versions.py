"""Dataset versioning: manifests, diffs, history and content-addressed stores.

A *manifest* lists ``path, size_bytes, object_hash`` for the files of a ``dataset, version_no``.
A store *listing* has ``store_name, object_hash, content``. These operators hash content in the
task that reads it, and shuffle only the hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from modelyard.operators.ordering import with_running_aggregates, top_k, with_row_index
from modelyard.operators.skew import broadcast_if_small, semi_join_on_key, lookup
from modelyard.workspace import materialize

IS_INTACT_EXPR = "md5(content) <=> object_hash"
VERSION_KEY = ("dataset", "version_no")
HISTORY_KEY = ("dataset", "path", "from_version")

_DIFF_STATUS_EXPR = """CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
    WHEN old_hash != new_hash THEN 'modified' ELSE 'unchanged' END AS status"""


def file_manifest(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``size_bytes`` and MD5 ``object_hash``."""
    return files.selectExpr(
        "* EXCEPT (content)",
        "bigint(octet_length(content)) AS size_bytes",
        "md5(content) AS object_hash",
    )


def mark_current(manifests: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for rows in each dataset's latest version."""
    latest_versions = manifests.groupBy("dataset").agg(
        F.max("version_no").alias("highest_no")
    )
    joined = lookup(manifests, latest_versions, ["dataset"])
    return joined.selectExpr(
        *manifests.columns, "version_no = highest_no AS is_current"
    )


def get_nth_versions(files: DataFrame, n: int) -> DataFrame:
    """Return each dataset's n-th ``dataset, version_no``, where 0 is the oldest, -1 the latest."""
    order, rank = ("version_no", n + 1) if n >= 0 else ("version_no DESC", -n)
    ranked = top_k(files.select(*VERSION_KEY).distinct(), ["dataset"], [order], rank)
    return materialize(ranked.filter(f"rank = {rank}").drop("rank"))


def filter_files_by_version(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the files whose ``dataset, version_no`` appears in ``versions``."""
    return files.join(broadcast_if_small(versions), list(VERSION_KEY), "left_semi")


def diff_manifests(
    old: DataFrame, new: DataFrame, key: Sequence[str] = ("path",)
) -> DataFrame:
    """Diff two manifests, setting each file's ``status``: added, removed, modified or unchanged."""
    joined = old.selectExpr(*key, "object_hash AS old_hash").join(
        new.selectExpr(*key, "object_hash AS new_hash"), list(key), "full"
    )
    return joined.selectExpr(*key, _DIFF_STATUS_EXPR, "old_hash", "new_hash")


def diff_versions(manifests: DataFrame) -> DataFrame:
    """Diff every version against its ``previous_no`` in one pass, as ``diff_manifests`` would.

    A dataset's first version has no ``previous_no``, and all of its files are reported as added.
    """
    versions = manifests.select("dataset", "version_no").distinct()
    version_pairs = with_running_aggregates(
        versions, ["dataset"], "version_no", previous_no=("max", "version_no")
    )
    diff_sides = version_pairs.selectExpr(
        "*", "explode(array(previous_no, version_no)) AS side_no"
    )
    files = manifests.selectExpr(
        "dataset", "version_no AS side_no", "path", "object_hash"
    )
    hash_pairs = (
        files.join(diff_sides, ["dataset", "side_no"])
        .groupBy("dataset", "version_no", "path", "previous_no")
        .agg(
            expr("max(IF(side_no = previous_no, object_hash, NULL)) AS old_hash"),
            expr("max(IF(side_no = version_no, object_hash, NULL)) AS new_hash"),
        )
    )
    return hash_pairs.selectExpr(
        "* EXCEPT (old_hash, new_hash)", _DIFF_STATUS_EXPR, "old_hash", "new_hash"
    )


def build_history_upserts(
    manifests: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the rows to upsert into ``history`` to commit these versions.

    The history is an SCD Type 2 table with one row per interval, from ``from_version`` (inclusive)
    to ``until_version`` (exclusive), in which a path has the same ``object_hash``. Versions at or
    below a dataset's last recorded change are already committed and are skipped.
    """
    content_key = ["dataset", "path", "object_hash"]
    intervals = manifests.selectExpr(
        *content_key, "version_no", "version_no AS from_version", "true AS is_new"
    )
    if history is not None:
        # Treat each open history row as a file in its dataset's last recorded version.
        head_versions = history.groupBy("dataset").agg(
            expr("max(coalesce(until_version, from_version)) AS head_no")
        )
        open_intervals = history.filter("until_version IS NULL").selectExpr(
            *content_key, "int(NULL) AS version_no", "from_version", "false AS is_new"
        )
        intervals = materialize(
            lookup(
                intervals.unionByName(open_intervals),
                head_versions,
                ["dataset"],
                "left",
            )
            .filter("(version_no <= head_no) IS NOT TRUE")
            .withColumn("version_no", coalesce("version_no", "head_no"))
        )

    versions = intervals.select("dataset", "version_no").distinct()
    next_versions = with_running_aggregates(
        versions, ["dataset"], "-bigint(version_no)", next_no=("min", "version_no")
    )
    # Merge adjacent intervals with the same content: their end (-1) and start (+1) sum to zero.
    bounds_expr = "array(struct(from_version AS at, 1 AS opens), struct(next_no AS at, -1 AS opens))"
    bounds = materialize(
        intervals.join(next_versions, ["dataset", "version_no"])
        .selectExpr(*content_key, "is_new", f"inline({bounds_expr})")
        .filter("at IS NOT NULL")
        .groupBy(*content_key, "at")
        .agg(expr("sum(opens) AS opens"), expr("bool_or(is_new) AS is_new"))
        .filter("opens != 0")
    )
    merged = with_running_aggregates(
        bounds, content_key, "-bigint(at)", until_version=("min", "at")
    )
    upserts = merged.filter("opens > 0 AND (is_new OR until_version IS NOT NULL)")
    return upserts.selectExpr(
        "dataset", "path", "at AS from_version", "until_version", "object_hash"
    )


def restore_manifests(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Rebuild the ``path, object_hash`` rows of a few ``versions`` per dataset from the history."""
    in_interval = (
        "from_version <= version_no AND (until_version <= version_no) IS NOT TRUE"
    )
    joined = lookup(history, versions.select(*VERSION_KEY).distinct(), ["dataset"])
    return joined.filter(in_interval).select(*VERSION_KEY, "path", "object_hash")


def reconcile_objects(manifests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each store's ``missing`` (referenced but absent) and ``unreferenced`` hashes.

    ``n_files`` counts the manifest rows with the hash. Stores are indexed, and one aggregation
    collects the stores that contain each hash. The hash is missing from the complement of that set.
    """
    store_names = materialize(listings.select("store_name").distinct())
    stores = with_row_index(store_names, ["store_name"], name="store_no")
    stored_objects = lookup(
        listings.select("store_name", "object_hash"), stores, ["store_name"]
    )
    hashes = (
        manifests.selectExpr("object_hash", "bigint(NULL) AS store_no")
        .unionByName(stored_objects.drop("store_name"))
        .groupBy("object_hash")
        .agg(
            expr("count_if(store_no IS NULL) n_files"),
            expr("collect_set(store_no) holders"),
        )
    )
    missing_from = f"array_except(sequence(0L, {store_names.count() - 1}), holders)"
    problems = hashes.selectExpr(
        f"explode(IF(n_files > 0, {missing_from}, holders)) AS store_no",
        "object_hash",
        "IF(n_files > 0, 'missing', 'unreferenced') AS problem",
        "n_files",
    )
    return lookup(problems, stores, ["store_no"]).select(
        "store_name", *problems.columns[1:]
    )


def get_verified_objects(objects: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the rows of ``objects`` that are in ``requested`` and whose content matches its hash.

    Only requested objects are hashed, once each. The result is materialized, so the returned bytes
    are the ones that were verified.
    """
    matched = semi_join_on_key(
        objects, materialize(requested.select("object_hash")), "object_hash"
    )
    checked = materialize(matched.withColumn("is_intact", expr(IS_INTACT_EXPR)))
    return checked.filter("is_intact").drop("is_intact")


def verify_objects(listings: DataFrame) -> DataFrame:
    """Return the corrupt objects, each with its ``actual_hash`` and a store to ``repair_from``."""
    hashed = listings.selectExpr(
        "store_name", "object_hash", "md5(content) AS actual_hash"
    )
    is_intact = "actual_hash <=> object_hash"
    objects = hashed.groupBy("object_hash").agg(
        expr(f"min(IF({is_intact}, store_name, NULL)) AS repair_from"),
        # The collected set is bounded: at most one entry per store.
        expr(
            f"collect_set(IF({is_intact}, NULL, struct(store_name, actual_hash))) AS damaged"
        ),
    )
    corrupt = objects.selectExpr("*", "inline(damaged)")
    return corrupt.select("store_name", "object_hash", "actual_hash", "repair_from")
