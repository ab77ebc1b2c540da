"""Workspace jobs for versioned data: check out versions as files and commit changes.

A workspace is either a ``folder`` with one top-level subfolder per dataset, or a Parquet table
``files`` of ``dataset, path, content, modified_at``. The table should also have ``size_bytes``;
otherwise the contents are read to compute their sizes. The default workspace is the latest version
of each dataset in ``dataset_files``. Commits are stored under ``out``, in the ``manifests`` table
and the object cache ``stores/cache``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from modelyard.operators.checkout import CheckoutFolder
from modelyard.operators.skew import lookup
from modelyard.operators.tracking import (
    FILE_STATE_SCHEMA,
    FileSet,
    ListedFileSet,
    TableFileSet,
    detect_changes,
    copy_missing_objects,
)
from modelyard.plans.inputs import read_selected_files, read_selected_manifests
from modelyard.sources.folders import list_folder
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.outputs import Outputs
from modelyard.sources.tables import Inputs, read_parquet, read_table

_KEY = ("dataset", "path")
_MANIFEST = f"dataset string, path string, {FILE_STATE_SCHEMA}, version_no int"


def _load_workspace(
    spark: SparkSession, data: Inputs, folder: str | None, files: str | None
) -> FileSet:
    if folder is not None:
        patterns = {"dataset": "^([^/]*)/", "path": "(?s)^(?:[^/]*/)?(.*)"}
        key_columns = {
            name: regexp_extract("path", pattern, 1)
            for name, pattern in patterns.items()
        }
        return ListedFileSet(list_folder(spark, folder).withColumns(key_columns), _KEY)
    if files is not None:
        return TableFileSet(read_parquet(spark, files), _KEY)
    dataset_files = read_table(spark, data, "dataset_files")
    return TableFileSet(
        read_selected_files(spark, data, None, files=dataset_files), _KEY
    )


class _WorkspaceDiff:
    """The diff between a workspace and the latest commit under ``outputs``."""

    def __init__(self, outputs: Outputs, workspace: FileSet, rehash: bool):
        self.manifests = outputs.table("manifests", schema=_MANIFEST)
        self.cache = OverlayStore.at(outputs.spark, outputs.folder("stores/cache"))
        last_manifest = self.manifests.read()
        if self.manifests.exists():
            last_manifest = read_parquet(
                outputs.spark, self.manifests.newest().path, _MANIFEST
            )
        self.changes = detect_changes(workspace, last_manifest, rehash=rehash)
        cached_hashes = self.cache.names().withColumn("is_cached", lit(True))
        self.status = lookup(
            self.changes.rows, cached_hashes, ["object_hash"], "left"
        ).selectExpr(
            *(*_KEY, "status", "object_hash"),
            "object_hash IS NOT NULL AND is_cached IS NULL AS is_new_object",
        )


def workspace_status(
    spark: SparkSession,
    data: Inputs,
    *,
    folder: str | None = None,
    files: str | None = None,
    rehash: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Report the changes in a workspace since its last commit, without modifying anything.

    A file with unchanged size and modification time is marked ``skipped`` and is not read, unless
    ``rehash`` is set. ``is_new_object`` is true if the file's content is not in the cache.
    """
    outputs = Outputs(spark, out, "workspace_status")
    return _WorkspaceDiff(
        outputs, _load_workspace(spark, data, folder, files), rehash
    ).status


def commit_workspace_changes(
    spark: SparkSession,
    data: Inputs,
    *,
    folder: str | None = None,
    files: str | None = None,
    rehash: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Commit the changes from ``workspace_status``: cache new objects, then write the manifest.

    The commit number is stored as each file's ``version_no``. No commit is created if the workspace
    is unchanged.
    """
    outputs = Outputs(spark, out, "commit_workspace_changes")
    diff = _WorkspaceDiff(outputs, _load_workspace(spark, data, folder, files), rehash)
    if not diff.changes.rows.filter("differs").isEmpty():
        diff.changes.read.store_in(diff.cache)
        version_no = lit(len(diff.manifests.commits()) + 1)
        diff.manifests.append(
            diff.changes.manifest().withColumn("version_no", version_no)
        )
    return diff.status


def checkout_into_folder(
    spark: SparkSession,
    data: Inputs,
    *,
    versions: Mapping[str, int] | None = None,
    nth_version: int = -1,
    manifests: str | None = None,
    cache: str | None = None,
    remote: str | None = None,
    folder: str | None = None,
    rehash: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Check out dataset versions as plain files, writing only the files that differ.

    Without ``versions``, ``nth_version`` selects each dataset's version by index (0 is the oldest,
    -1 the latest). ``manifests`` and ``cache`` point to the output of a track, commit or push job,
    and override ``dataset_files`` and the cache in ``store_objects``. If ``remote`` is set, objects
    missing from the cache are fetched from it first. The report records which directory tree under
    ``folder`` now holds the files; see ``operators.checkout``.
    """
    outputs = Outputs(spark, out, "checkout_into_folder")
    if cache is None:
        store_objects = read_table(spark, data, "store_objects")
        store = OverlayStore(store_objects, "cache", outputs.folder("stores/cache"))
    else:
        store = OverlayStore.at(spark, cache)
    target = CheckoutFolder(spark, folder or outputs.folder("files"))
    target_manifest = read_selected_manifests(
        spark, data, versions, manifests, nth_version
    )
    if remote is not None:
        copy_missing_objects(target_manifest, OverlayStore.at(spark, remote), store)
    actions = target.switch(target_manifest, store, rehash=rehash)

    failed = actions.filter("action IN ('missing', 'refused')").drop("location")
    failed = outputs.table("failed_files").replace(failed).read()
    outputs.report(
        files=target.current(), **dict(failed.groupBy("action").count().collect())
    )
    return actions
