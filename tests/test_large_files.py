"""Tests for byte-range reads, content-defined chunking and incremental file tracking."""

from __future__ import annotations

import hashlib
import io
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.operators import chunking, skew
from modelyard.operators.chunking import ChunkingConfig
from modelyard.operators.tracking import ListedFileSet, TableFileSet
from modelyard.plans import versions, workspaces
from modelyard.sources import folders
from modelyard.sources.folders import list_folder
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.ranges import ByteRangeDataSource, read_ranges
from modelyard.sources.tables import create_small_df
from tests.support import (
    collect_by_key,
    records,
    track_shuffle_bytes,
    collect_sorted_tuples,
    track_worker_reads,
)

MB = 1 << 20


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def random_bytes(seed: int, n_bytes: int) -> bytes:
    return random.Random(seed).randbytes(n_bytes)


def split_chunks(content: bytes, chunk_size: int) -> list[bytes]:
    return [
        bytes(chunk) for chunk in ChunkingConfig(chunk_size).split(io.BytesIO(content))
    ]


def reference_chunks(content: bytes, chunk_size: int) -> list[bytes]:
    def is_boundary(window: bytes) -> bool:
        hash_value = 0
        multiplier = int(chunking.HASH_MULTIPLIER)
        for word in (
            int.from_bytes(window[i : i + 8], "little") for i in range(0, 32, 8)
        ):
            hash_value = (hash_value ^ hash_value >> 32 ^ word) * multiplier % 2**64
        return (
            word * multiplier % 2**64 >> 58 == 63
            and hash_value >= 2**64 - 2**64 // (chunk_size // 128)
        )

    chunks, start = [], 0
    for end in range(1, len(content) + 1):
        is_forced_boundary = end in (len(content), start + 4 * chunk_size)
        if is_forced_boundary or (
            end - start >= chunk_size // 2 and is_boundary(content[end - 32 : end])
        ):
            chunks, start = [*chunks, content[start:end]], end
    return chunks


def folder_size_bytes(folder: str) -> int:
    return sum(
        file.stat().st_size for file in Path(folder).rglob("*") if file.is_file()
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 3000)), max_size=4),
    st.integers(128, 600),
)
def test_chunk_boundaries_match_reference(segments, chunk_size):
    content = b"".join(
        bytes(n) if is_zero_filled else random_bytes(n, n)
        for is_zero_filled, n in segments
    )
    assert split_chunks(content, chunk_size) == reference_chunks(content, chunk_size)


def test_insertion_changes_only_nearby_chunks():
    content = random_bytes(0, 4 * MB)
    before = split_chunks(content, 1 << 16)
    after = split_chunks(content[:MB] + b"inserted" + content[MB:], 1 << 16)
    assert 48 <= len(before) <= 80 and len(set(after) - set(before)) <= 2


def test_reads_byte_ranges_via_dataframe_and_sql(spark, tmp_path):
    (file := tmp_path / "a 100%.gz").write_bytes(b"0123456789")
    byte_ranges = [
        (f"file:{file}", 2, 3),
        (str(file), 8, 5),
        (str(file), 12, 1),
        (str(file), 0, 0),
    ]
    byte_ranges += [
        (str(file), None, 1),
        (f"{file}x", 0, 1),
        (str(tmp_path), 0, 1),
        (None, 0, 1),
    ]
    rows = [(i, *row) for i, row in enumerate(byte_ranges)]
    ranges_df = create_small_df(
        spark, rows, "no int, location string, start long, length long"
    )
    expected_reads = [(10, b"234"), (10, b"89"), (10, b""), (10, b"")] + [
        (None, None)
    ] * 4
    expected = [
        (*row, *result) for row, result in zip(rows, expected_reads, strict=True)
    ]
    assert (
        collect_sorted_tuples(read_ranges(ranges_df)) == expected
        and not read_ranges(ranges_df.limit(0)).collect()
    )

    ranges_df.write.parquet(f"{tmp_path}/plan")
    using_clause = (
        f"USING {ByteRangeDataSource.name()} OPTIONS (path '{tmp_path}/plan')"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW planned_ranges {using_clause}")
    assert collect_sorted_tuples(spark.table("planned_ranges")) == expected


def test_lists_deeply_nested_folder_in_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_FOLDERS_PER_DESCENT", 2)
    paths = [".hidden", "_a/b/c/d/e/f", "_a/x/y", "g/h", "i/j: k"]
    for size, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    listing_df = list_folder(spark, f"file://{tmp_path}/").select("path", "size_bytes")
    assert collect_sorted_tuples(listing_df) == [
        (path, size) for size, path in enumerate(paths)
    ]


def test_file_over_2gb_is_tracked_and_not_reread(spark, tiny_dir, tmp_path, out):
    (folder := tmp_path / "data").mkdir()
    with open(folder / "huge.bin", "wb") as file:
        file.write(random_bytes(1, 3 * MB))
        file.seek(2**31)
        file.write(random_bytes(2, 3 * MB))
    with open(folder / "huge.bin", "rb") as file:
        expected = [
            ("huge.bin", 2**31 + 3 * MB, hashlib.file_digest(file, "md5").hexdigest())
        ]

    for read_bounds in ((2**31, 2**31 + 200 * MB), (0, 100 * MB)):
        get_bytes_read = track_worker_reads()
        manifest_df = versions.track_dataset_versions(
            spark, tiny_dir, folder=str(folder), out=out
        )
        assert (
            collect_sorted_tuples(
                manifest_df.select("path", "size_bytes", "object_hash")
            )
            == expected
        )
        assert read_bounds[0] <= get_bytes_read() < read_bounds[1]
    assert 6 * MB < folder_size_bytes(f"{out}/stores/cache") < 20 * MB


def test_large_file_edit_stores_pushes_and_fetches_only_new_chunks(
    spark, tiny_dir, tmp_path, out
):
    (folder := tmp_path / "data").mkdir()
    original = random_bytes(3, 24 * MB)
    contents = {1: original, 2: original[: 9 * MB] + b"inserted" + original[9 * MB :]}
    bytes_sent = {}
    for version_no, content in contents.items():
        for name in ("big", "copy"):
            (folder / name).write_bytes(content)
        versions.track_dataset_versions(
            spark, tiny_dir, folder=str(folder), version_no=version_no, out=out
        )
        pushed_df = versions.push_dataset_objects(
            spark, tiny_dir, manifests=f"{out}/manifests", out=out
        )
        ((*push_summary, bytes_sent[version_no]),) = collect_sorted_tuples(pushed_df)
        assert push_summary == [md5(content), 2, "pushed"]
    assert bytes_sent[1] == 24 * MB and 0 < bytes_sent[2] < 5 * MB
    assert (
        folder_size_bytes(f"{out}/stores/cache/_chunked/packs")
        == bytes_sent[1] + bytes_sent[2]
    )

    store_paths = {"manifests": f"{out}/manifests", "cache": f"{out}/other/cache"}
    store_paths["remote"] = f"{out}/stores/remote"
    for version_no, content in contents.items():
        selected_versions = {"dataset": version_no}
        files = records(
            workspaces.checkout_into_folder(
                spark, {}, versions=selected_versions, **store_paths
            )
        )
        assert [md5(Path(row["location"]).read_bytes()) for row in files] == [
            md5(content)
        ] * 2
    assert (
        folder_size_bytes(f"{out}/other/cache/_chunked/packs")
        == bytes_sent[1] + bytes_sent[2]
    )

    # Deliberately corrupt the pack files.
    for pack in Path(out, "other/cache/_chunked/packs").iterdir():
        pack.write_bytes(pack.read_bytes()[::-1])
    checkout_df = workspaces.checkout_into_folder(
        spark, {}, folder=f"{out}/damaged", **store_paths
    )
    assert (
        collect_sorted_tuples(checkout_df.select("action", "location"))
        == [("missing", None)] * 2
    )
    assert folder_size_bytes(f"{out}/damaged") < MB


def test_reuses_hash_when_size_and_mtime_match_unless_rehash_is_set(
    spark, tiny_dir, tmp_path, out
):
    (folder := tmp_path / "data").mkdir()

    def write_and_track(content: bytes, **options) -> str:
        (folder / "file").write_bytes(content)
        os.utime(folder / "file", (1, 1))
        manifest_df = versions.track_dataset_versions(
            spark, tiny_dir, folder=str(folder), out=out, **options
        )
        return manifest_df.first().object_hash

    assert write_and_track(b"old") == write_and_track(b"new") == md5(b"old")
    assert write_and_track(b"new", rehash=True) == md5(b"new")


@pytest.mark.parametrize("n_bytes", [100, 10_000])
def test_file_modified_after_hashing_is_not_stored(spark, tmp_path, out, n_bytes):
    (folder := tmp_path / "data").mkdir()
    (folder / "file").write_bytes(random_bytes(1, n_bytes))
    files = ListedFileSet(
        list_folder(spark, str(folder)), ["path"], ChunkingConfig(1024)
    )
    assert files.manifest.first().object_hash == md5(random_bytes(1, n_bytes))
    (folder / "file").write_bytes(random_bytes(1, n_bytes)[:-9] + random_bytes(2, 9))
    with pytest.raises(Exception, match="changed while"):
        files.store_in(OverlayStore.at(spark, out))
    assert OverlayStore.at(spark, out).names().isEmpty()


def test_table_file_contents_are_not_shuffled(spark, tmp_path, out, monkeypatch):
    rows = [(str(i), random_bytes(i // 2, 100_000)) for i in range(40)]
    create_small_df(spark, rows, "path string, content binary").write.parquet(
        f"{tmp_path}/files"
    )
    files = TableFileSet(spark.read.parquet(f"{tmp_path}/files"), ["path"])
    cache = OverlayStore.at(spark, out)
    with track_shuffle_bytes(spark) as get_shuffle_bytes:
        files.store_in(cache)
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        filtered_manifest = collect_sorted_tuples(
            files.only(files.rows.filter("path = '7'")).manifest
        )
    assert get_shuffle_bytes() < 50_000 and filtered_manifest == [
        ("7", 100_000, md5(rows[7][1]))
    ]
    content_by_hash = {
        object_hash: row["content"]
        for object_hash, row in collect_by_key(cache.copies(), "object_hash").items()
    }
    assert content_by_hash == {md5(content): content for _, content in rows}
