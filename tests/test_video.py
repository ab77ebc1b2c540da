from __future__ import annotations

import gzip
import hashlib
import zlib
from contextlib import suppress
from pathlib import Path

import pytest
import zstandard

from modelyard.operators import video as operators
from modelyard.operators.video import (
    WHOLE_FPS,
    VideoInfo,
    with_clip_layout,
    extract_frames,
    plan_clips,
    probe_videos,
)
from modelyard.plans import video as jobs
from modelyard.plans import video_sql
from modelyard.plans.video import (
    decode_packed_videos,
    stack_first_clips,
    store_first_clips,
)
from modelyard.plans.workspaces import checkout_into_folder
from modelyard.sources.outputs import Outputs
from modelyard.sources.ranges import read_ranges
from modelyard.sources.tables import create_small_df
from tests.awkward_tables import make_raw_video
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_table_rows,
    collect_sorted_tuples,
    track_worker_reads,
    write_tables,
)

VIDEO_BYTES = make_raw_video(1, 1, 30000, 1001, 300)


def write_video_files(spark, folder: Path, contents: dict[str, bytes | None]):
    for i, content in enumerate(contents.values()):
        if content is not None:
            (folder / str(i)).write_bytes(content)
    rows = [(path, str(folder / str(i))) for i, path in enumerate(contents)]
    return create_small_df(spark, rows, "path string, location string")


@pytest.fixture(params=["content", "location"])
def videos(request, tmp_path):
    """Return a factory for video DataFrames with either inline bytes or file locations."""

    def make_videos_df(spark, **contents: bytes | None):
        if request.param == "location":
            return write_video_files(spark, tmp_path, contents)
        return create_small_df(
            spark, list(contents.items()), "path string, content binary"
        )

    return make_videos_df


@pytest.mark.parametrize(
    ("layout", "clips"),
    [
        ({"max_clips": 1}, [range(10)]),
        ({"max_clips": 1, "stride": WHOLE_FPS}, [range(0, 262, 29)]),
        ({"length": 3, "step": 99, "stride": 100}, [(0, 100, 200), (99, 199, 299)]),
        ({"length": 301}, []),
        ({"step": 0}, []),
    ],
)
def test_extracted_frames_match_planned_clips(spark, videos, layout, clips):
    layout_df = with_clip_layout(probe_videos(videos(spark, a=VIDEO_BYTES)), **layout)
    assert collect_sorted_tuples(plan_clips(layout_df)) == [
        ("a", c, len(f), f[0], f[-1]) for c, f in enumerate(clips)
    ]
    assert collect_sorted_tuples(
        extract_frames(layout_df).select("clip_no", "position", "frame_no", "pixels")
    ) == [
        (
            clip_no,
            position,
            frame_no,
            VIDEO_BYTES[12 + 3 * frame_no : 15 + 3 * frame_no],
        )
        for clip_no, frames in enumerate(clips)
        for position, frame_no in enumerate(frames)
    ]


def test_custom_decoder_failures_are_quarantined(spark, videos, out):
    class ZlibDecoder:
        """Decode a zlib stream of single-pixel frames at 2 fps."""

        def probe(self, file):
            return VideoInfo(1, 1, 2, 1, len(zlib.decompress(file.read())) // 3)

        def frames(self, file, frame_nos):
            pixels = zlib.decompress(file.read()).strip(b"-")
            return (pixels[3 * frame_no : 3 * frame_no + 3] for frame_no in frame_nos)

    # The last three videos are intentionally corrupt or missing.
    videos_df = videos(
        spark,
        good=zlib.compress(b"abcdefghijkl"),
        junk=b"?",
        gone=None,
        cut=zlib.compress(b"-" * 9),
    )
    outputs = Outputs(spark, out)
    frames_df = store_first_clips(videos_df, outputs, ZlibDecoder())
    assert collect_sorted_tuples(frames_df) == [
        ("good", 0, 1, 1, b"abc"),
        ("good", 1, 1, 1, b"def"),
    ]
    errors = {
        p: row["problem"].split(":")[0]
        for p, row in collect_by_key(outputs.quarantined("videos"), "path").items()
    }
    assert errors == {"junk": "unreadable", "gone": "missing", "cut": "undecodable"}


def test_compressed_and_uncompressed_videos_decode_identically(
    spark, sample_dir, tmp_path, out
):
    def decompress(content: bytes | None) -> bytes | None:
        for decompressor in (
            zlib.decompressobj(31),
            zstandard.ZstdDecompressor().decompressobj(),
        ):
            with suppress(zlib.error, zstandard.ZstdError):
                raw = decompressor.decompress(content or b"")
                return (
                    raw if decompressor.eof and not decompressor.unused_data else None
                )
        return None

    # The synthetic inputs include a file with two concatenated streams and a truncated file.
    long_video = make_raw_video(40, 40, 3, 1, 60)
    synthetic = [
        gzip.compress(long_video),
        zstandard.compress(long_video) * 2,
        gzip.compress(long_video)[:-1],
    ]
    compressed_rows = [
        tuple(row.values()) for row in read_table_rows(sample_dir, "compressed_videos")
    ]
    compressed_rows += [(-i, "made", content) for i, content in enumerate(synthetic, 1)]
    raw_rows = [
        (str(video_id), decompress(content)) for video_id, _, content in compressed_rows
    ]
    data_dir = write_tables(
        tmp_path, compressed_videos=compressed_rows, videos=raw_rows
    )
    frames_df = decode_packed_videos(spark, data_dir, out=out)
    by_path_df = frames_df.selectExpr("string(video_id) AS path", "* EXCEPT (video_id)")
    assert_matches_sql(by_path_df, data_dir, video_sql.DECODE_VIDEO_CLIPS)
    assert {-2, -3} <= set(
        collect_by_key(Outputs(spark, out).quarantined("videos"), "video_id")
    )

    paths = {video_id: path for video_id, path, _ in compressed_rows}
    expected = [
        (video_id, paths[video_id], *frame)
        for video_id, *frame in collect_sorted_tuples(frames_df)
    ]
    assert (
        collect_sorted_tuples(jobs.decode_compressed_videos(spark, data_dir))
        == expected
    )


def test_partially_decoded_compressed_video_yields_no_frames(spark, tmp_path):
    class TwoFrameDecoder:
        def probe(self, file):
            return VideoInfo(1, 1, 1, 1, 2)

        def frames(self, file, frame_nos):
            return (file.read(3) for _ in frame_nos)

    data_dir = write_tables(
        tmp_path, compressed_videos=[(1, "p", b"abcdef"), (2, "p", b"abcd")] * 2
    )
    frames_df = jobs.decode_compressed_videos(
        spark, data_dir, decoder=TwoFrameDecoder()
    )
    assert collect_sorted_tuples(frames_df) == [
        (1, "p", 0, 1, 1, b"abc"),
        (1, "p", 1, 1, 1, b"def"),
    ]


def test_reads_video_files_from_locations_table(spark, tmp_path):
    contents = {
        "ok ü%.rgb8": VIDEO_BYTES,
        "empty": b"",
        "short": make_raw_video(1, 1, 30, 1, 29),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [(name, str(tmp_path / name)) for name in [*contents, "gone"] * 2]
    rows.append(("nowhere", None))
    spark.createDataFrame(rows, "path string, location string").write.parquet(
        f"{tmp_path}/list"
    )
    assert collect_sorted_tuples(
        stack_first_clips(spark, {}, locations=f"{tmp_path}/list")
    ) == [
        ("empty", "unreadable", None, None),
        ("gone", "missing", None, None),
        ("nowhere", "missing", None, None),
        ("ok ü%.rgb8", "ok", [1, 10, 1, 1, 3], VIDEO_BYTES[12:42]),
        ("short", "no_clip", None, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "probe_videos",
        "sample_frames_each_second",
        "decode_video_clips",
        "ingest_large_videos",
    ],
)
def test_file_input_matches_table_input(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(operators, "RUN_BYTES", 200)
    contents = {
        row["path"]: row["content"] for row in read_table_rows(awkward_dir, "videos")
    }
    write_video_files(spark, tmp_path, contents).write.parquet(f"{tmp_path}/list")
    result_df = getattr(jobs, name)(spark, {}, locations=f"{tmp_path}/list")
    assert_matches_sql(result_df, awkward_dir, getattr(video_sql, name.upper()))


def test_reads_only_header_and_first_clip_of_large_file(spark, tmp_path, monkeypatch):
    prefix = make_raw_video(10, 10, 6000, 1, 50)
    locations_df = write_video_files(spark, tmp_path, {"huge": prefix})
    locations_df.write.parquet(f"{tmp_path}/list")
    with open(tmp_path / "0", "r+b") as file:
        file.truncate(3 << 30)
    n_frames = ((3 << 30) - 12) // 300 // 6000
    bytes_read = []

    def read_ranges_spy(plan_df):
        ranges_df = read_ranges(plan_df)
        bytes_read.append(ranges_df.selectExpr("sum(octet_length(bytes))").first()[0])
        return ranges_df

    monkeypatch.setattr(operators, "read_ranges", read_ranges_spy)
    get_worker_bytes_read = track_worker_reads()
    clips = collect_sorted_tuples(
        stack_first_clips(spark, {}, locations=f"{tmp_path}/list")
    )
    assert clips == [
        (
            "huge",
            "ok",
            [1, n_frames, 10, 10, 3],
            prefix[12:].ljust(n_frames * 300, b"\0"),
        )
    ]
    assert bytes_read == [12, n_frames * 300]
    # The OS I/O counter also includes module imports by newly started workers.
    assert get_worker_bytes_read() < 200 << 20


def test_ingested_files_are_deduplicated_in_cache_and_restorable(spark, tmp_path, out):
    long_video = make_raw_video(100, 100, 1, 1, 300)
    contents = {
        "a/long": long_video,
        "b/copy": long_video,
        "notes": b"no video",
        "empty": b"",
        "gone": None,
    }
    write_video_files(spark, tmp_path, contents).write.parquet(f"{tmp_path}/list")
    for _ in range(2):
        result_df = jobs.ingest_large_videos(
            spark, {}, locations=f"{tmp_path}/list", out=out
        )
    assert (
        collect_by_key(result_df, "path")["b/copy"]["clip_hash"]
        == hashlib.md5(long_video[12:]).hexdigest()
    )
    expected_errors = [
        ("empty", "unreadable"),
        ("gone", "missing"),
        ("notes", "unreadable"),
    ]
    assert (
        collect_sorted_tuples(Outputs(spark, out).quarantined("videos"))
        == expected_errors
    )
    packs = Path(out, "stores/cache/_chunked/packs").iterdir()
    assert sum(pack.stat().st_size for pack in packs) == len(long_video)

    files_df = checkout_into_folder(
        spark, {}, manifests=f"{out}/manifest", cache=f"{out}/stores/cache"
    )
    restored = {row.path: Path(row.location).read_bytes() for row in files_df.collect()}
    assert restored | {"gone": None} == contents
