"""Check out dataset versions as plain files at ``<dataset>/<path>``, readable by any program.

A checkout directory contains numbered snapshot directories (*trees*); the latest committed tree is
the current one. A switch builds the next tree by hard-linking unchanged and untracked files,
restoring changed files from the cache and omitting removed files. Only changed files are written,
the switch is atomic, and readers of the previous version are unaffected. Files are never
overwritten or deleted; cleaning up old trees is left to the user.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit

from modelyard.functions.arrays import bind
from modelyard.operators.skew import semi_join_on_key, lookup
from modelyard.operators.tracking import ListedFileSet
from modelyard.operators.versions import IS_INTACT_EXPR
from modelyard.sources.folders import absolute, list_folder
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.ranges import estimate_task_count
from modelyard.sources.stored import StoredTable
from modelyard.sources.tables import create_small_df
from modelyard.sources.trees import fill_tree
from modelyard.workspace import materialize

MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 4095

_TREE = "tree_{:06d}_{:016x}"
_KEY = ["dataset", "path"]
_FULL_PATH = "concat(dataset, '/', path)"
_NAME = f"{_FULL_PATH} AS name"
_FILE = ["name", "size_bytes", "modified_at"]
_STATS = "size_bytes bigint, modified_at timestamp_ntz"
_FOLDERS_ABOVE = bind(
    "parts",
    "split(name, '/')",
    "transform(slice(parts, 2, size(parts)), (_, i) -> array_join(slice(parts, 1, i + 1), '/'))",
)

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def _propagate_empty(rows: DataFrame) -> DataFrame:
    """Mark empty ``rows`` as empty in the plan, so a join does not shuffle its other side."""
    return rows.limit(0) if rows.isEmpty() else rows


def find_unsafe_paths(
    requested: DataFrame, existing: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the distinct ``name`` values in ``requested`` that cannot be written safely.

    A path is unsafe if it is malformed, escapes the tree, is too long, is duplicated, collides with
    a required directory, or is nested under a file in ``existing``.
    """
    is_bad_part = (
        f"part -> part IN ('', '.', '..') OR octet_length(part) > {MAX_NAME_BYTES}"
    )
    is_malformed = f"""contains(name, char(0)) OR octet_length(name) > {max_bytes}
        OR exists(split(name, '/'), {is_bad_part})"""
    names = requested.select("name")
    existing = _propagate_empty(existing.select("name"))
    ancestors = names.selectExpr("name", f"explode({_FOLDERS_ABOVE}) AS folder")
    folders = names.union(existing).selectExpr(
        f"explode({_FOLDERS_ABOVE}) AS name", "false"
    )
    by_name = names.selectExpr("name", "true AS is_file").union(folders).groupBy("name")
    violations = [
        names.filter(is_malformed),
        by_name.agg(expr("bool_or(is_file) AND count(*) > 1 AS is_shared")).filter(
            "is_shared"
        ),
        lookup(ancestors, existing.toDF("folder"), ["folder"]),
    ]
    return reduce(DataFrame.union, (df.select("name") for df in violations)).distinct()


class CheckoutFolder:
    """A checkout directory.

    The ``record`` table stores the current tree's manifest, with each file's size and mtime.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"dataset string, path string, object_hash string, {_STATS}"
        self.spark = spark
        self.record = StoredTable(spark, f"{path}/_record", schema=schema)
        self.path = absolute(self.record.files.qualify(path)).removeprefix("file:")

    def current(self) -> str | None:
        """Return the directory of the latest completed checkout, or None if there is none."""
        return (
            f"{self.path}/{self.record.newest().label}"
            if self.record.exists()
            else None
        )

    def stale(self) -> list[str]:
        """List superseded and abandoned trees, which are safe to delete once no longer in use."""
        trees = (
            tree.removeprefix("file:")
            for tree in self.record.files.glob(self.path, "tree_*")
        )
        return [tree for tree in trees if tree != self.current()]

    def switch(
        self, manifest: DataFrame, cache: OverlayStore, *, rehash: bool = False
    ) -> DataFrame:
        """Check out a manifest of ``dataset, path, object_hash``, leaving other datasets unchanged.

        Returns one row per old or new path in the manifest's datasets, with its ``object_hash``, an
        ``action``, and the ``location`` and ``size_bytes`` of the resulting file, if any. The
        action is ``delete``, ``keep``, ``restore``, ``missing`` (no intact copy in the cache) or
        ``refused`` (rejected by ``find_unsafe_paths``, or in conflict with an untracked file).
        Files whose size and mtime match the record are assumed unchanged unless ``rehash`` is set.
        """
        requested = materialize(manifest.selectExpr(*_KEY, "object_hash", _NAME))
        recorded = self._recorded(requested)
        existing = self._present(requested, recorded, rehash)
        plan = self._plan(requested, existing)
        tree, files = self._next_tree(plan, existing, cache)

        join_condition = expr(f"name = {_FULL_PATH} AND action != 'refused'")
        planned = plan.select(*_KEY, "object_hash", "action")
        results = materialize(planned.join(files, join_condition, "left"))
        record = _union(results, recorded.filter("NOT is_chosen")).select(
            self.record.read().columns
        )
        self.record.commit(record.write.parquet, is_full=True, label=tree)

        action = "IF(action = 'restore' AND name IS NULL, 'missing', action) AS action"
        location = _location(f"{self.path}/{tree}")
        previous_keys = _propagate_empty(recorded.filter("is_chosen").select(*_KEY))
        deleted = materialize(previous_keys.join(requested, _KEY, "left_anti"))
        actions = results.select(
            *_KEY, "object_hash", expr(action), location, "size_bytes"
        )
        return _union(actions, deleted.withColumn("action", lit("delete")))

    def _recorded(self, requested: DataFrame) -> DataFrame:
        """Read the record, flagging files in the requested datasets with ``is_chosen``."""
        record = self.record.read().selectExpr("*", _NAME)
        tracked, selected = (
            df.select("dataset").distinct() for df in (record, requested)
        )
        unselected = _propagate_empty(
            materialize(tracked.join(selected, "dataset", "left_anti"))
        )
        flagged = lookup(
            record, unselected.withColumn("is_other", lit(True)), ["dataset"], "left"
        )
        is_chosen = "dataset IS NOT NULL AND is_other IS NULL AS is_chosen"
        return materialize(flagged.selectExpr(*record.columns, is_chosen))

    def _present(
        self, requested: DataFrame, recorded: DataFrame, rehash: bool
    ) -> DataFrame:
        """List the current tree's files, with ``present_hash`` set for every requested path."""
        if (tree := self.current()) is None:
            schema = f"name string, {_STATS}, is_chosen boolean, present_hash string"
            return create_small_df(self.spark, [], schema)
        recorded_stats = recorded.filter("size_bytes IS NOT NULL").selectExpr(
            "name",
            "is_chosen",
            "object_hash",
            "size_bytes AS old_size",
            "modified_at AS old_time",
        )
        is_unchanged = (
            f"{not rehash} AND size_bytes = old_size AND modified_at = old_time"
        )
        listing = list_folder(self.spark, tree).withColumnRenamed("path", "name")
        files = materialize(
            listing.join(recorded_stats, "name", "left").selectExpr(
                *_FILE,
                "is_chosen IS TRUE AS is_chosen",
                f"IF({is_unchanged}, object_hash, NULL) AS present_hash",
            )
        )
        unhashed = _propagate_empty(files.filter("present_hash IS NULL"))
        to_hash = unhashed.join(requested, "name", "left_semi").select(
            "*", _location(tree)
        )
        if to_hash.isEmpty():
            return files
        hashed = ListedFileSet(to_hash, ["name"]).manifest.drop("size_bytes")
        joined = files.join(hashed, "name", "left")
        resolved_hash = coalesce("present_hash", "object_hash")
        return materialize(
            joined.withColumn("present_hash", resolved_hash).drop("object_hash")
        )

    def _plan(self, requested: DataFrame, existing: DataFrame) -> DataFrame:
        """Assign each requested file an ``action``: ``refused``, ``keep`` or ``restore``.

        Also adds ``is_chosen``, size and mtime from the existing file at the same path, if any.
        """
        max_bytes = MAX_PATH_BYTES - len(f"{self.path}/{_TREE.format(0, 0)}/".encode())
        unsafe_paths = find_unsafe_paths(
            requested, existing.filter("NOT is_chosen"), max_bytes
        )
        unsafe_paths = _propagate_empty(materialize(unsafe_paths))
        action = """CASE WHEN is_unwritable THEN 'refused'
            WHEN present_hash = object_hash THEN 'keep'
            WHEN NOT is_chosen THEN 'refused' ELSE 'restore' END AS action"""
        return materialize(
            requested.join(
                unsafe_paths.withColumn("is_unwritable", lit(True)), "name", "left"
            )
            .join(existing, "name", "left")
            .selectExpr(*_KEY, "object_hash", action, "is_chosen", *_FILE)
        )

    def _next_tree(
        self, plan: DataFrame, existing: DataFrame, cache: OverlayStore
    ) -> tuple[str, DataFrame]:
        """Return the next tree's name and files, building a new tree only if something changed."""
        unchanged = plan.filter("action = 'keep' AND is_chosen").select(_FILE)
        retained = unchanged.union(existing.filter("NOT is_chosen").select(_FILE))
        targets = plan.filter("action = 'restore'").select("name", "object_hash")
        parts = _parts_to_restore(targets, cache)
        if (
            self.record.exists()
            and retained.count() == existing.count()
            and parts.isEmpty()
        ):
            return self.record.newest().label, existing.select(_FILE)

        # Derive the name from the content so that an interrupted checkout resumes in the same tree.
        content = _union(retained, targets)
        digest = content.selectExpr("coalesce(bit_xor(xxhash64(*)), 0L)").first()[0]
        tree = _TREE.format(len(self.record.commits()) + 1, digest % 2**64)
        links = retained.select("name").repartition(
            estimate_task_count(retained, "0"), "name"
        )
        links = links.select("name", _location(self.current()))
        staging_dir = f"{self.path}/_staging"
        return tree, fill_tree(_union(parts, links), f"{self.path}/{tree}", staging_dir)


def _location(tree: str | None) -> Column:
    """Return a ``location`` column with the full path of each ``name`` under ``tree``."""
    return concat(lit(tree), lit("/"), "name").alias("location")


def _parts_to_restore(targets: DataFrame, cache: OverlayStore) -> DataFrame:
    """Build ``fill_tree`` input: inline content for small objects, sorted pieces for large ones."""
    intact_content = expr(
        f"any_value(IF({IS_INTACT_EXPR}, content, NULL), true) AS content"
    )
    objects = (
        semi_join_on_key(cache.copies(), targets, "object_hash")
        .groupBy("object_hash")
        .agg(intact_content)
    )
    # Null out the hash of corrupt objects. Spark does not know the partitioning of this derived
    # join key, so it can split a skewed hash without the contents being rebalanced first.
    restorable = objects.selectExpr(
        "nvl2(content, object_hash, NULL) AS object_hash", "content"
    )
    parts = lookup(targets, restorable, ["object_hash"], rebalance=False)
    pieces = lookup(targets, cache.chunked.pieces(targets), ["object_hash"])
    if cache.chunked.exists():
        pieces = materialize(pieces)
        partitioned = pieces.repartition(estimate_task_count(pieces, "length"), "name")
        pieces = partitioned.sortWithinPartitions("name", "offset")
    return _union(parts, pieces)
