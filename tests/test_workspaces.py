"""Tests for checking out dataset versions as files and committing workspace changes."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime
from pathlib import Path

import pytest

from modelyard.operators import checkout, skew
from modelyard.operators.checkout import CheckoutFolder
from modelyard.plans.workspaces import (
    checkout_into_folder,
    commit_workspace_changes,
    workspace_status,
)
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import StoredTable
from modelyard.sources.tables import create_small_df
from tests.support import (
    executed_plan,
    collect_by_key,
    track_shuffle_bytes,
    collect_sorted_tuples,
    write_tables,
)

Files = dict[str, bytes]


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def read_folder_files(folder: str | Path) -> Files:
    files = (file for file in Path(folder).rglob("*") if file.is_file())
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def column(df, name: str) -> dict[str, object]:
    return {
        "/".join(key): row[name]
        for key, row in collect_by_key(df, "dataset", "path").items()
    }


class Project:
    """Test project with versions of dataset ``a``, an object cache and a checkout folder.

    The cache has no valid copy of ``b"lost"``.
    """

    def __init__(
        self, spark, root: Path, versions: dict[int, Files], *extra_rows: tuple
    ):
        rows = [
            ("a", version, *file)
            for version, files in versions.items()
            for file in files.items()
        ]
        # The cached object for b"lost" is intentionally corrupt.
        objects = [(md5(c), "cache", c) for c in (b"", b"old", b"new")] * 2
        objects += [(md5(b"lost"), "cache", b"los"), (md5(b"lost"), "remote", b"lost")]
        self.data = write_tables(
            root, dataset_files=[*rows, *extra_rows], store_objects=objects
        )
        self.spark = spark
        self.folder = CheckoutFolder(spark, str(root / "my files"))

    def check_out(self, **options) -> dict[str, str]:
        actions_df = checkout_into_folder(
            self.spark, self.data, folder=self.folder.path, **options
        )
        return column(actions_df, "action")

    @property
    def tree(self) -> Path:
        return Path(self.folder.current())


def test_version_switch_writes_only_changed_files_and_preserves_others(
    spark, tmp_path, out
):
    unchanged = {"same": b"old", "_ü 100%/.empty.gz": b""}
    old = unchanged | {
        "edited": b"old",
        "Case": b"old",
        "lost": b"old",
        "x": b"old",
        "y/z": b"old",
    }
    new = unchanged | {
        "edited": b"new",
        "case": b"old",
        "lost": b"lost",
        "x/1": b"new",
        "y": b"new",
    }
    conflicting = {"mine": b"new", "notes/below": b"new", "draft": b"new"}
    project = Project(
        spark,
        tmp_path,
        {1: old, 2: new | conflicting | {"twin": b"new"}},
        ("b", 1, "f", b"new"),
    )
    assert set(project.check_out(nth_version=0).values()) == {"restore"}

    old_tree = project.tree
    untracked = {"mine": b"1", "notes": b"2", "draft/3": b"3", "twin": b"new"}
    (old_tree / "a/draft").mkdir()
    for path, content in untracked.items():
        (old_tree / "a" / path).write_bytes(content)
    snapshot = read_folder_files(old_tree)
    paths_by_action = {
        "keep": [*unchanged, "twin"],
        "restore": ["edited", "case", "x/1", "y"],
        "delete": ["Case", "x", "y/z"],
        "missing": ["lost"],
        "refused": conflicting,
    }
    expected = {
        f"a/{path}": action
        for action, paths in paths_by_action.items()
        for path in paths
    }
    assert project.check_out(versions={"a": 2}, out=out) == expected

    expected_files = {
        f"a/{path}": c for path, c in (new | untracked).items() if path != "lost"
    }
    assert read_folder_files(project.tree) == expected_files | {"b/f": b"new"}
    assert all(
        (project.tree / path).samefile(old_tree / path)
        for path in ("a/same", "a/mine", "b/f")
    )
    assert read_folder_files(old_tree) == snapshot and project.folder.stale() == [
        str(old_tree)
    ]
    report = {"files": str(project.tree), "missing": 1, "refused": 3}
    assert Outputs(spark, out).last_report() == report

    assert set(project.check_out(versions={"a": 2}).values()) == {
        "keep",
        "missing",
        "refused",
    }
    assert str(project.tree) == report["files"]
    (project.tree / "a/edited").write_bytes(b"scribbled")
    assert project.check_out(versions={"a": 2})["a/edited"] == "restore"
    assert read_folder_files(project.tree) == expected_files | {"b/f": b"new"}


def test_checkout_rejects_invalid_paths_and_prevents_path_traversal(spark, tmp_path):
    invalid_paths = [
        "../../out",
        "/abs",
        "",
        "d//e",
        "d/./e",
        "d/",
        "nul\0",
        "é" * 128,
        "f",
        "b/twice",
    ]
    valid_paths = ["f/g", "é" * 127, "...", "back\\slash", "new\nline", "c:/d"]
    extra_rows = [("a/b", 1, "twice", b"new"), ("..", 1, "up", b"new")]
    project = Project(
        spark,
        tmp_path,
        {1: dict.fromkeys(invalid_paths + valid_paths, b"old")},
        *extra_rows,
    )
    refused = dict.fromkeys(
        [*(f"a/{path}" for path in invalid_paths), "../up"], "refused"
    )
    assert project.check_out() == refused | {
        f"a/{path}": "restore" for path in valid_paths
    }
    written_paths = {
        path
        for path, content in read_folder_files(tmp_path).items()
        if content in (b"old", b"new")
    }
    assert written_paths == {
        f"my files/{project.tree.name}/a/{path}" for path in valid_paths
    }


def test_null_and_duplicate_manifest_rows_each_get_an_action(spark, tmp_path):
    unchanged = [
        ("kept", b"old"),
        ("twice", b"old"),
        ("twice", b"old"),
        (None, b"lost"),
        ("nil", None),
    ]
    rows = [("a", version, *file) for version in (1, 2) for file in unchanged]
    project = Project(spark, tmp_path, {1: {"gone": b"lost"}, 2: {}}, *rows)

    def run_checkout(nth_version: int) -> list[tuple]:
        options = {"folder": project.folder.path, "nth_version": nth_version}
        return collect_sorted_tuples(
            checkout_into_folder(spark, project.data, **options).select(
                "path", "action"
            )
        )

    invalid_row_actions = [
        ("nil", "missing"),
        ("twice", "refused"),
        ("twice", "refused"),
    ]
    assert run_checkout(0) == [
        (None, "missing"),
        ("gone", "missing"),
        ("kept", "restore"),
        *invalid_row_actions,
    ]
    null_path_actions = [(None, "delete"), (None, "missing")]
    assert run_checkout(-1) == [
        *null_path_actions,
        ("gone", "delete"),
        ("kept", "keep"),
        *invalid_row_actions,
    ]
    assert read_folder_files(project.tree) == {"a/kept": b"old"}


def test_version_switch_shuffles_paths_a_bounded_number_of_times(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    paths = [os.urandom(100).hex() for _ in range(1000)]
    files = dict.fromkeys(paths, b"old")
    project = Project(spark, tmp_path, {1: files, 2: files | {paths[0]: b"new"}})
    for nth_version, max_shuffle_factor in ((0, 5), (-1, 12)):
        with track_shuffle_bytes(spark) as get_shuffle_bytes:
            actions = project.check_out(nth_version=nth_version)
        assert get_shuffle_bytes() < max_shuffle_factor * len("".join(paths))
    assert actions == {f"a/{path}": "keep" for path in paths} | {
        f"a/{paths[0]}": "restore"
    }


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_restore_shuffles_contents_at_most_twice_and_splits_skewed_partition(
    spark, out, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    contents = [b"", *(os.urandom(50_000) for _ in range(40))]
    # The cached object for b"lost" is intentionally corrupt.
    objects = [(md5(c), c) for c in contents] + [
        (md5(b"lost"), b"los"),
        (md5(b""), None),
    ]
    objects_df = create_small_df(spark, objects, "object_hash string, content binary")
    cache = OverlayStore(
        objects_df.selectExpr("*", "'cache' AS store_name"), "cache", out
    )
    target_rows = [
        (str(i), md5(c)) for i, c in enumerate([b"lost", *contents, *[b""] * 5000])
    ]
    targets_df = create_small_df(
        spark, [*target_rows, ("nil", None)], "name string, object_hash string"
    )

    with track_shuffle_bytes(spark) as get_shuffle_bytes:
        parts_df = checkout._parts_to_restore(targets_df, cache).select(
            "name", "content"
        )
        assert "skew=true" in executed_plan(parts_df)
    assert get_shuffle_bytes() < 2.5 * sum(map(len, contents))
    assert {
        name: md5(content) for name, content in collect_sorted_tuples(parts_df)
    } == dict(target_rows[1:])


def test_interrupted_checkout_is_atomic_and_resumable(spark, tmp_path, monkeypatch):
    project = Project(
        spark, tmp_path, {1: {"one": b"old"}, 2: {"one": b"new", "two": b"new"}}
    )
    project.check_out(nth_version=0)
    original_fill_tree = checkout.fill_tree

    def fail_after_partial_write(df, *folders: str):
        original_fill_tree(df.filter("name = 'a/one'"), *folders)
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(checkout, "fill_tree", fail_after_partial_write)
        project.check_out()
    assert read_folder_files(project.tree) == {"a/one": b"old"}
    (partial_tree,) = project.folder.stale()
    inode = Path(partial_tree, "a/one").stat().st_ino

    assert project.check_out() == {"a/one": "restore", "a/two": "restore"}
    assert read_folder_files(project.tree) == {"a/one": b"new", "a/two": b"new"}
    assert (project.tree / "a/one").stat().st_ino == inode


def test_folder_commits_are_incremental_and_restorable(spark, tmp_path, out):
    def write_workspace(
        folder: str, files: dict[str, tuple[bytes, int]]
    ) -> dict[str, str]:
        for path, (content, mtime) in files.items():
            (file := tmp_path / folder / path).parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(content)
            os.utime(file, (mtime, mtime))
        return {"folder": str(tmp_path / folder), "out": out}

    old = dict.fromkeys(["a/same", "a/sly", "a/touch", "a/edit", "a/gone"], (b"one", 1))
    new = {"a/same": (b"one", 1), "a/sly": (b"two", 1), "a/touch": (b"one", 2)}
    new |= {"a/edit": (b"", 1), "b/sub/copy": (b"one", 2), "b/empty": (b"", 2)}
    commit_workspace_changes(spark, {}, **write_workspace("old", old))
    workspace = write_workspace("new", new)
    snapshot = read_folder_files(out)
    expected = [
        ("a", "edit", "modified", md5(b""), True),
        ("a", "gone", "removed", None, False),
        ("a", "same", "skipped", md5(b"one"), False),
        ("a", "sly", "skipped", md5(b"one"), False),
        ("a", "touch", "touched", md5(b"one"), False),
        ("b", "empty", "added", md5(b""), True),
        ("b", "sub/copy", "added", md5(b"one"), False),
    ]
    assert collect_sorted_tuples(workspace_status(spark, {}, **workspace)) == expected
    assert read_folder_files(out) == snapshot
    assert (
        collect_sorted_tuples(commit_workspace_changes(spark, {}, **workspace))
        == expected
    )

    snapshot = read_folder_files(out)
    rerun_df = commit_workspace_changes(spark, {}, **workspace)
    assert (
        set(column(rerun_df, "status").values()) == {"skipped"}
        and read_folder_files(out) == snapshot
    )
    rehashed = column(
        commit_workspace_changes(spark, {}, rehash=True, **workspace), "status"
    )
    assert rehashed == dict.fromkeys(new, "touched") | {"a/sly": "modified"}

    cache = collect_by_key(
        Outputs(spark, out).table("stores/cache").read(), "object_hash"
    )
    assert set(cache) == {md5(content) for content in (b"", b"one", b"two")}
    checkout_options = {
        "manifests": f"{out}/manifests",
        "cache": f"{out}/stores/cache",
        "out": f"{out}2",
    }
    for versions, files in (({"a": 1}, old), (None, new)):
        checkout_into_folder(spark, {}, versions=versions, **checkout_options)
        restored = read_folder_files(Outputs(spark, f"{out}2").last_report()["files"])
        assert restored == {path: content for path, (content, _) in files.items()}


def test_table_commit_is_idempotent_after_failure(spark, tmp_path, out, monkeypatch):
    def write_workspace(name: str, rows: list[tuple]) -> dict[str, str]:
        schema = (
            "dataset string, path string, content binary, modified_at timestamp_ntz"
        )
        create_small_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return {"files": f"{tmp_path}/{name}", "out": out}

    workspace = write_workspace(
        "all",
        [("a", "timed", b"x", datetime(2024, 1, 1)), ("a", "untimed", b"x", None)],
    )
    original_append = StoredTable.append

    def fail_on_manifest_append(table: StoredTable, df):
        if table.path.endswith("manifests"):
            raise OSError("cluster lost")
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "append", fail_on_manifest_append)
        commit_workspace_changes(spark, {}, **workspace)
    assert set(
        column(commit_workspace_changes(spark, {}, **workspace), "status").values()
    ) == {"added"}
    rerun_statuses = column(commit_workspace_changes(spark, {}, **workspace), "status")
    assert rerun_statuses == {"a/timed": "skipped", "a/untimed": "touched"}
    outputs = Outputs(spark, out)
    assert collect_sorted_tuples(outputs.table("stores/cache").read()) == [
        (md5(b"x"), b"x")
    ]
    assert len(outputs.table("manifests").commits()) == 1

    empty_workspace = write_workspace("none", [])
    assert set(
        column(
            commit_workspace_changes(spark, {}, **empty_workspace), "status"
        ).values()
    ) == {"removed"}
    assert workspace_status(spark, {}, **empty_workspace).isEmpty()
