"""Dataset version control jobs: track, diff, push, pull and garbage collection.

No job modifies ``store_objects``. Jobs that add objects write to a working copy under ``out``.
``versions`` maps dataset names to version numbers and defaults to each dataset's latest version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from modelyard.operators.inventories import Inventory, reconcile_inventories
from modelyard.operators.skew import semi_join_on_key, lookup
from modelyard.operators.tracking import (
    FILE_STATE_SCHEMA,
    ListedFileSet,
    TableFileSet,
    detect_changes,
    copy_missing_objects,
)
from modelyard.operators.versions import (
    HISTORY_KEY,
    VERSION_KEY,
    diff_manifests,
    diff_versions,
    file_manifest,
    build_history_upserts,
    get_verified_objects,
    restore_manifests,
    mark_current,
    reconcile_objects,
    verify_objects,
)
from modelyard.plans.inputs import read_selected_files, read_selected_manifests
from modelyard.sources.folders import absolute, list_folder
from modelyard.sources.object_store import OverlayStore, Workspace
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import GroupedTable
from modelyard.sources.tables import Inputs, read_parquet, read_table
from modelyard.workspace import materialize

_FILE = ("dataset", "version_no", "path")
_HISTORY = "dataset string, path string, from_version int, until_version int, object_hash string"


def _read_manifests(spark: SparkSession, data: Inputs) -> DataFrame:
    return file_manifest(read_table(spark, data, "dataset_files").drop("modified_at"))


def _store(outputs: Outputs, data: Inputs, name: str) -> OverlayStore:
    store_objects = read_table(outputs.spark, data, "store_objects")
    return OverlayStore(store_objects, name, outputs.folder(f"stores/{name}"))


def track_dataset_versions(
    spark: SparkSession,
    data: Inputs,
    *,
    folder: str | None = None,
    dataset: str = "dataset",
    version_no: int = 1,
    rehash: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Hash every file, write the manifests and add new objects to the cache, deduplicated by hash.

    Tracks the ``dataset_files`` table or, if ``folder`` is set, the files under it (of any size)
    as one version of ``dataset``. When a folder is tracked again, files with unchanged size and
    modification time are not read unless ``rehash`` is set. ``was_cached`` flags files whose
    content was already in the cache's listing.
    """
    outputs = Outputs(spark, out, "track_dataset_versions")
    cache = _store(outputs, data, "cache")
    # Write objects first so that a manifest never references a missing object.
    if folder is None:
        files = TableFileSet(read_table(spark, data, "dataset_files"), _FILE)
        files.store_in(cache)
        manifest = files.manifest
        label = outputs.label(data, "dataset_files", "store_objects")
    else:
        version_cols = {"dataset": lit(dataset), "version_no": lit(version_no)}
        manifest = _track_folder(outputs, folder, cache, rehash).withColumns(
            version_cols
        )
        label = ""

    cached_hashes = cache.listed.selectExpr(
        "object_hash", "true AS was_cached"
    ).distinct()
    tracked_files = lookup(manifest, cached_hashes, ["object_hash"], "left").selectExpr(
        *_FILE, "size_bytes", "object_hash", "was_cached IS NOT NULL AS was_cached"
    )
    manifests = GroupedTable(
        spark, outputs.folder("manifests"), ["dataset", "version_no"]
    )
    return manifests.append(tracked_files, label).read()


def _track_folder(
    outputs: Outputs, folder: str, cache: OverlayStore, rehash: bool
) -> DataFrame:
    """Add the folder's new objects to the cache and return its updated file index."""
    path_hash = hashlib.md5(absolute(folder).encode()).hexdigest()
    index = outputs.table(
        f"indexes/{path_hash}", schema=f"path string, {FILE_STATE_SCHEMA}"
    )
    files = ListedFileSet(list_folder(outputs.spark, folder), ["path"])
    changes = detect_changes(files, index.read(), rehash=rehash)
    changes.read.store_in(cache)
    return index.replace(changes.manifest()).read()


def push_dataset_objects(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    manifests: str | None = None,
    remote: str = "remote",
    out: str | None = None,
) -> DataFrame:
    """Push the selected versions' verified cache objects that are missing from the remote.

    ``manifests`` is a table written by ``track_dataset_versions``, to use instead of
    ``dataset_files``. For large objects, only the chunks missing from the remote are uploaded.
    """
    outputs = Outputs(spark, out, "push_dataset_objects")
    target_manifest = read_selected_manifests(spark, data, versions, manifests)
    return copy_missing_objects(
        target_manifest, _store(outputs, data, "cache"), _store(outputs, data, remote)
    )


def _pull(
    target_manifest: DataFrame,
    cache: OverlayStore,
    source: OverlayStore,
    outputs: Outputs,
) -> DataFrame:
    cached_copies = cache.copies().selectExpr("*", "true AS in_cache")
    all_copies = cached_copies.unionByName(
        source.copies().selectExpr("*", "false AS in_cache")
    )
    # Verified copies of an object are byte-identical, so any_value is safe.
    verified_objects = (
        get_verified_objects(all_copies, target_manifest)
        .groupBy("object_hash")
        .agg(
            expr("bool_or(in_cache) AS in_cache"), expr("any_value(content) AS content")
        )
    )
    origin_expr = "CASE in_cache WHEN true THEN 'cache' WHEN false THEN 'remote' ELSE 'missing' END"
    files = lookup(
        target_manifest, verified_objects, ["object_hash"], "left"
    ).selectExpr(
        "dataset", "path", "object_hash", f"{origin_expr} AS restored_from", "content"
    )
    workspace = outputs.table("workspace").replace(files).read()

    cache.add(workspace.filter("restored_from = 'remote'"))
    missing_files = workspace.filter("restored_from = 'missing'")
    outputs.table("missing").replace(
        missing_files.select("dataset", "path", "object_hash")
    )
    return workspace


def pull_and_checkout_datasets(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    remote: str = "remote",
    out: str | None = None,
) -> DataFrame:
    """Check out versions into a new workspace, fetching objects missing or corrupt in the cache.

    Every object is verified against its hash. Files with no valid copy in either store are written
    to the ``missing`` table.
    """
    outputs = Outputs(spark, out, "pull_and_checkout_datasets")
    target_manifest = materialize(
        file_manifest(read_selected_files(spark, data, versions))
    )
    return _pull(
        target_manifest,
        _store(outputs, data, "cache"),
        _store(outputs, data, remote),
        outputs,
    )


def share_dataset_versions(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    remote: str = "backup",
    out: str | None = None,
) -> DataFrame:
    """Push versions (the earliest by default), then pull them as a recipient with an empty cache.

    A file's ``status`` is ``restored`` on success, or ``corrupt`` or ``missing`` depending on the
    state of its remote object. The recipient's cache and workspace are in ``<out>/recipient``.
    """
    outputs = Outputs(spark, out, "share_dataset_versions")
    recipient_outputs = Outputs(spark, outputs.folder("recipient"))
    remote_store = _store(outputs, data, remote)
    target_manifest = materialize(
        file_manifest(read_selected_files(spark, data, versions, default=0))
    )
    push_results = copy_missing_objects(
        target_manifest, _store(outputs, data, "cache"), remote_store
    )
    empty_df = read_table(spark, data, "store_objects").limit(0)
    recipient_cache = OverlayStore(
        empty_df, "cache", recipient_outputs.folder("stores/cache")
    )
    workspace = _pull(target_manifest, recipient_cache, remote_store, recipient_outputs)

    outcomes = lookup(target_manifest, push_results, ["object_hash"]).select(
        *_FILE, "outcome"
    )
    status_expr = """CASE WHEN restored_from != 'missing' THEN 'restored'
        WHEN outcome = 'present' THEN 'corrupt' ELSE 'missing' END AS status"""
    files = workspace.join(materialize(outcomes), ["dataset", "path"]).selectExpr(
        *_FILE, "object_hash", "outcome = 'pushed' AS pushed", status_expr, "content"
    )
    failed_objects = (
        files.filter("status != 'restored'").select("object_hash", "status").distinct()
    )
    outputs.table("failed_objects").replace(failed_objects)
    return files


def checkout_dataset_versions(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    steps_back: int = 0,
    workspace: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sync a workspace to the selected versions, restoring or deleting only the files that differ.

    Without ``versions``, each dataset is set to ``steps_back`` versions before its latest, if that
    version exists. Other datasets are left unchanged. Each path's ``action`` is ``keep``,
    ``restore``, ``delete``, or ``missing`` if the cache has no valid copy, in which case no file
    is left at that path.
    """
    outputs = Outputs(spark, out, "checkout_dataset_versions")
    target_workspace = Workspace(spark, workspace or outputs.folder("workspace"))
    target_manifest = materialize(
        file_manifest(read_selected_files(spark, data, versions, -1 - steps_back))
    )
    target_versions = materialize(target_manifest.select(*VERSION_KEY).distinct())
    join_keys = ["dataset", "path"]
    current_manifest = file_manifest(
        semi_join_on_key(target_workspace.files(), target_versions, "dataset")
    )
    diff_df = diff_manifests(
        current_manifest, target_manifest, join_keys
    ).withColumnRenamed("new_hash", "object_hash")
    diff_df = materialize(lookup(diff_df, target_versions, ["dataset"]))

    changed_files = diff_df.filter("status != 'unchanged'")
    verified_objects = get_verified_objects(
        _store(outputs, data, "cache").copies(), changed_files
    )
    unique_objects = verified_objects.dropDuplicates(["object_hash"])
    target_workspace.update(
        lookup(changed_files, unique_objects, ["object_hash"], "left")
    )

    action_expr = """CASE WHEN status = 'removed' THEN 'delete' WHEN status = 'unchanged' THEN 'keep'
        WHEN is_cached THEN 'restore' ELSE 'missing' END AS action"""
    cached_hashes = verified_objects.selectExpr(
        "object_hash", "true AS is_cached"
    ).distinct()
    actions = lookup(diff_df, cached_hashes, ["object_hash"], "left").selectExpr(
        *join_keys, "version_no", "object_hash", action_expr
    )
    outputs.table("missing").replace(
        actions.filter("action = 'missing'").drop("action")
    )
    return actions.join(target_workspace.files(), join_keys, "left")


def collect_cache_garbage(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Write a new cache with only the objects that current versions reference.

    Returns the ``keep`` or ``drop`` action for each object. ``used_by_older`` flags objects that
    are required to restore an earlier version.
    """
    outputs = Outputs(spark, out, "collect_cache_garbage")
    cache = read_table(spark, data, "store_objects").filter("store_name = 'cache'")
    references = (
        mark_current(_read_manifests(spark, data))
        .groupBy("object_hash")
        .agg(
            expr("bool_or(is_current) AS current"),
            expr("bool_or(NOT is_current) AS older"),
        )
    )
    sizes = cache.groupBy("object_hash").agg(
        expr("max(octet_length(content)) AS size_bytes")
    )
    actions = materialize(
        sizes.join(references, "object_hash", "left").selectExpr(
            "object_hash",
            "IF(current, 'keep', 'drop') AS action",
            "older IS TRUE AS used_by_older",
            "bigint(size_bytes) AS size_bytes",
        )
    )

    retained_objects = semi_join_on_key(
        cache, actions.filter("action = 'keep'"), "object_hash"
    )
    outputs.table("cache").replace(retained_objects.dropDuplicates(["object_hash"]))
    gc_stats = actions.filter("action = 'drop'").selectExpr(
        "count(*) AS objects_freed",
        "coalesce(sum(size_bytes), 0) AS bytes_freed",
        "count_if(used_by_older) AS objects_lost_to_history",
    )
    outputs.report(**gc_stats.first().asDict())
    return actions


def diff_dataset_versions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Classify files as added, removed, modified or unchanged relative to the previous version."""
    return diff_versions(_read_manifests(spark, data)).filter("previous_no IS NOT NULL")


def dataset_net_changes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the files that differ between each dataset's first and current versions."""
    manifests = _read_manifests(spark, data)
    version_bounds = manifests.groupBy("dataset").agg(
        expr("min(version_no) AS first_no"), expr("max(version_no) AS current_no")
    )
    boundary_df = materialize(
        lookup(manifests, version_bounds, ["dataset"]).filter(
            "version_no IN (first_no, current_no)"
        )
    )
    first_df = boundary_df.filter("version_no = first_no")
    current_df = boundary_df.filter("version_no = current_no")
    return diff_manifests(first_df, current_df, ["dataset", "path"]).filter(
        "status != 'unchanged'"
    )


def commit_manifest_history(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Commit versions to an SCD Type 2 history table from which any manifest can be restored.

    A new table is first backfilled with the earlier versions. The remaining versions are then
    upserted, closing superseded rows and inserting new ones. Committed versions are skipped.
    """
    outputs = Outputs(spark, out, "commit_manifest_history")
    history = outputs.keyed_table("history", HISTORY_KEY, schema=_HISTORY)
    manifests = materialize(mark_current(_read_manifests(spark, data)))
    if not history.exists():
        history.upsert(build_history_upserts(manifests.filter("NOT is_current")))
        manifests = manifests.filter("is_current")
    return history.upsert(build_history_upserts(manifests, history.read())).read()


def restore_dataset_manifests(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    history: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Restore manifests for the selected versions (the earliest by default) from the history table.

    ``history`` is the path to a table written by ``commit_manifest_history``. If it is set, no file
    content is read. Otherwise, a history table is first committed under ``out``.
    """
    selected_files = read_selected_files(spark, data, versions, default=0)
    if history is None:
        return restore_manifests(
            commit_manifest_history(spark, data, out=out), selected_files
        )
    return restore_manifests(read_parquet(spark, history, _HISTORY), selected_files)


def reconcile_store_objects(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the missing and unreferenced objects for each store."""
    return reconcile_objects(
        _read_manifests(spark, data), read_table(spark, data, "store_objects")
    )


def reconcile_by_digests(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Reconcile the stores using persisted hash trees, comparing only the ranges that differ.

    Returns the same rows as ``reconcile_store_objects``. Reruns with the same ``out`` skip reading
    tables whose files are unchanged.
    """
    outputs = Outputs(spark, out, "reconcile_by_digests")
    store_objects = read_table(spark, data, "store_objects")
    listings = {
        "dataset_files": _read_manifests(spark, data).withColumn(
            "holder", lit("manifests")
        ),
        "store_objects": store_objects.withColumnRenamed("store_name", "holder"),
    }
    manifest_inventory, store_inventory = (
        Inventory(spark, outputs.folder(table)).refresh(
            listing, outputs.label(data, table)
        )
        for table, listing in listings.items()
    )
    return reconcile_inventories(manifest_inventory, store_inventory)


def verify_store_objects(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return objects that fail hash verification, each with a store to repair from, if any."""
    return verify_objects(read_table(spark, data, "store_objects"))


def dataset_storage_estimate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare each dataset's total files and bytes across versions with its distinct object count.

    ``n_objects`` is a HyperLogLog estimate, typically accurate to within one percent.
    """
    version_stats = (
        read_table(spark, data, "dataset_files")
        .selectExpr(
            "dataset",
            "version_no",
            "octet_length(content) size",
            "xxhash64(content) hash",
        )
        .groupBy("dataset", "version_no")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(size) AS total_bytes"),
            expr("hll_sketch_agg(hash, 14) AS contents"),
        )
    )
    return version_stats.groupBy("dataset").agg(
        expr("int(count(*)) AS n_versions"),
        expr("sum(n_files) AS n_files"),
        expr("sum(total_bytes) AS total_bytes"),
        expr("hll_sketch_estimate(hll_union_agg(contents)) AS n_objects"),
    )
