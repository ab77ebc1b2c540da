"""Video probing, clip planning and frame extraction.

A video row has a ``path`` and either inline ``content`` or the ``location`` of a file. Files can
be any size, because only the header and the planned frames are read.

Without a decoder, the raw format is assumed: the magic bytes ``RGB8``, then width, height and the
frame rate's numerator and denominator as big-endian 16-bit integers, then the frames. Frame rates
are kept as exact fractions, since 30000/1001 frames per second rounds differently as a float.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import BinaryIO, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, md5
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from modelyard.functions.arrays import bind
from modelyard.functions.arrow import batch_udf, map_batches, with_struct_fields
from modelyard.operators.skew import deal_out
from modelyard.sources.folders import open_file
from modelyard.sources.ranges import read_ranges
from modelyard.workspace import materialize

RAW_HEADER = struct.Struct(">4s4H")
WHOLE_SECONDS = "bigint(n_frames) * fps_den DIV fps_num"
WHOLE_FPS = "fps_num DIV fps_den"

RUN_BYTES = 4 << 20

_FRAME_BYTES = "3L * width * height"
_BYTES_PER_BATCH = 16 << 20
_FRAMES_PER_BATCH = 10_000
_FRAME = pa.schema(
    [
        *(
            (name, pa.int32())
            for name in ("clip_no", "position", "frame_no", "height", "width")
        ),
        ("pixels", pa.binary()),
        ("problem", pa.string()),
    ]
)


class VideoInfo(NamedTuple):
    width: int
    height: int
    fps_num: int
    fps_den: int
    n_frames: int


class VideoDecoder(Protocol):
    """A picklable decoder that reads a video from a seekable binary file.

    Decoder exceptions are reported per video and do not fail the job.
    """

    def probe(self, file: BinaryIO) -> VideoInfo: ...

    def frames(self, file: BinaryIO, frame_nos: Sequence[int]) -> Iterable[bytes]:
        """Return the RGB bytes of each frame in ``frame_nos``, which is sorted ascending."""


def _source_column(videos: DataFrame) -> str:
    return "content" if "content" in videos.columns else "location"


def _open_video(source: bytes | str | None) -> BinaryIO | None:
    return io.BytesIO(source) if isinstance(source, bytes) else open_file(source)


def _fetch(ranges: DataFrame) -> DataFrame:
    """Add ``file_size`` and the video ``bytes`` in each row's ``start, length`` range."""
    if _source_column(ranges) == "location":
        return read_ranges(ranges)
    bytes_expr = "substr(content, int(start + 1), int(length)) AS bytes"
    return ranges.selectExpr(
        "*", "bigint(octet_length(content)) AS file_size", bytes_expr
    )


def probe_videos(videos: DataFrame, decoder: VideoDecoder | None = None) -> DataFrame:
    """Add ``size_bytes``, ``status`` (ok, missing or unreadable) and, if ok, the ``VideoInfo``."""
    info = (
        _probe_raw_videos(videos)
        if decoder is None
        else _probe_with_decoder(videos, decoder)
    )
    valid = "least(info.width, info.height, info.fps_num, info.fps_den) > 0 AND info.n_frames >= 0"
    probed = info.selectExpr(
        *videos.columns,
        "file_size AS size_bytes",
        f"CASE WHEN file_size IS NULL THEN 'missing' WHEN {valid} THEN 'ok' ELSE 'unreadable' END"
        " AS status",
        *(f"IF({valid}, info.{name}, NULL) AS {name}" for name in VideoInfo._fields),
    )
    return materialize(probed) if _source_column(videos) == "location" else probed


def _probe_raw_videos(videos: DataFrame) -> DataFrame:
    prefixes = _fetch(
        videos.selectExpr("*", "0L AS start", f"{RAW_HEADER.size}L AS length")
    )
    has_header = (
        f"file_size >= {RAW_HEADER.size} AND substr(bytes, 1, 4) = binary('RGB8')"
    )
    headers = prefixes.selectExpr(
        "*", f"IF({has_header}, hex(substr(bytes, 5, 8)), NULL) AS header"
    )
    width, height, fps_num, fps_den = (
        f"int(conv(substr(header, {1 + 4 * i}, 4), 16, 10))" for i in range(4)
    )
    n_frames = f"(file_size - {RAW_HEADER.size}) DIV nullif(3L * {width} * {height}, 0)"
    return headers.selectExpr(
        "*",
        f"""struct({width} AS width, {height} AS height, {fps_num} AS fps_num,
            {fps_den} AS fps_den, {n_frames} AS n_frames) AS info""",
    )


def _probe_with_decoder(videos: DataFrame, decoder: VideoDecoder) -> DataFrame:
    info_type = pa.struct(
        dict.fromkeys(VideoInfo._fields, pa.int32()) | {"n_frames": pa.int64()}
    )
    result_type = pa.struct({"file_size": pa.int64(), "info": info_type})

    def probe_video(source: pa.Scalar) -> pa.Scalar:
        size = 0
        try:
            if (file := _open_video(source.as_py())) is None:
                return pa.scalar(None, result_type)
            with file:
                size = file.seek(0, io.SEEK_END)
                file.seek(0)
                return pa.scalar((size, tuple(decoder.probe(file))), result_type)
        except Exception:
            return pa.scalar((size, None), result_type)

    def probe_batch(sources: pa.Array) -> pa.Array:
        return pa.array([probe_video(source) for source in sources], result_type)

    return_type = from_arrow_schema(pa.schema(result_type))
    partitioned = (
        deal_out(videos, "location") if _source_column(videos) == "location" else videos
    )
    return with_struct_fields(
        partitioned, batch_udf(probe_batch, return_type)(_source_column(videos))
    )


def with_clip_layout(
    probed: DataFrame,
    length: str | int = WHOLE_SECONDS,
    step: str | int = WHOLE_FPS,
    stride: str | int = 1,
    max_clips: int | None = None,
) -> DataFrame:
    """Add ``clip_length, clip_step, stride, n_clips``, given as numbers or SQL expressions.

    Clip c contains frames ``c * step + i * stride`` for ``0 <= i < length``. Only clips that fit
    entirely within the video are counted. By default a clip starts every second, and its frame
    count equals the video's duration in whole seconds.
    """
    layout = probed.selectExpr(
        "*",
        f"bigint({length}) AS clip_length",
        f"bigint({step}) AS clip_step",
        f"bigint({stride}) AS stride",
    )
    max_start = "n_frames - 1 - (clip_length - 1) * stride"
    has_clips = f"least(clip_length, clip_step, stride) > 0 AND {max_start} >= 0"
    n_clips = f"IF({has_clips}, ({max_start}) DIV clip_step + 1, 0)"
    if max_clips is not None:
        n_clips = f"least({n_clips}, {max_clips})"
    return layout.withColumn("n_clips", expr(f"int({n_clips})"))


def plan_clips(layout: DataFrame) -> DataFrame:
    """Explode ``with_clip_layout`` output into one row per clip, with its first and last frame."""
    clips = layout.where("n_clips > 0").selectExpr(
        "*", "explode(sequence(0, n_clips - 1)) AS clip_no"
    )
    return clips.selectExpr(
        "path",
        "clip_no",
        "int(clip_length) AS clip_length",
        "int(clip_no * clip_step) AS first_frame",
        "int(clip_no * clip_step + (clip_length - 1) * stride) AS last_frame",
    )


def extract_frames(
    layout: DataFrame,
    decoder: VideoDecoder | None = None,
    key: Sequence[str] = ("path",),
) -> DataFrame:
    """Decode the clips defined by ``with_clip_layout``, without shuffling pixel data.

    Returns the ``key`` and ``clip_no, position, frame_no, height, width, pixels``. An unreadable
    video produces a row with ``problem`` set instead, following any frames decoded before the
    failure.
    """
    if decoder is not None:
        return _decode_frames(layout, decoder, key)
    frame = f"substr(run, int(1 + i * {_FRAME_BYTES}), int({_FRAME_BYTES}))"
    frames = bind(
        "run", "pixels", f"transform(sequence(0, run_length - 1), i -> {frame})"
    )
    return (
        read_frame_runs(layout, key)
        .selectExpr("* EXCEPT (pixels)", f"posexplode_outer({frames}) AS (i, pixels)")
        .selectExpr(
            *(
                *key,
                "clip_no",
                "int(position + i) AS position",
                "int(frame_no + i) AS frame_no",
            ),
            *("height", "width", "pixels", "problem"),
        )
    )


def read_frame_runs(layout: DataFrame, key: Sequence[str] = ("path",)) -> DataFrame:
    """Read the raw video clips defined by ``with_clip_layout`` as *runs* of consecutive frames.

    A run has the ``extract_frames`` columns of its first frame, its ``run_length``, its clip's
    ``clip_length``, and the ``pixels`` of all its frames. Runs are capped at ``RUN_BYTES``, with a
    minimum of one frame, so that a long clip is split across many tasks.
    """
    max_frames = f"IF(stride = 1, greatest({RUN_BYTES} DIV ({_FRAME_BYTES}), 1), 1)"
    clip_nos = "IF(n_clips > 0, sequence(0, n_clips - 1), NULL)"
    last_position = "IF(n_clips > 0, clip_length - 1, NULL)"
    ranges = (
        layout.selectExpr("*", f"explode_outer({clip_nos}) AS clip_no")
        .where("clip_no IS NOT NULL OR status != 'ok'")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, {last_position}, {max_frames})) AS position",
        )
        .selectExpr(
            *(
                *key,
                _source_column(layout),
                "status",
                "clip_no",
                "clip_length",
                "height",
                "width",
            ),
            *("position", "clip_no * clip_step + position * stride AS frame_no"),
            f"IF(status = 'ok', int(least({max_frames}, clip_length - position)), NULL) AS run_length",
        )
        .withColumn("start", expr(f"{RAW_HEADER.size} + frame_no * {_FRAME_BYTES}"))
        .withColumn("length", expr(f"run_length * {_FRAME_BYTES}"))
    )
    is_complete = "octet_length(bytes) = length"
    return _fetch(ranges).selectExpr(
        *(*key, "clip_no", "clip_length", "position", "frame_no", "height", "width"),
        f"IF({is_complete}, run_length, NULL) AS run_length",
        f"IF({is_complete}, bytes, NULL) AS pixels",
        f"IF({is_complete}, NULL, IF(status = 'ok', 'changed', status)) AS problem",
    )


def with_first_clip_bytes(layout: DataFrame) -> DataFrame:
    """Add ``bytes`` with all frames of the first clip. Requires raw videos and a stride of 1."""
    length = f"IF(n_clips > 0, clip_length * {_FRAME_BYTES}, NULL) AS length"
    return _fetch(layout.selectExpr("*", f"{RAW_HEADER.size}L AS start", length))


def hash_clips(runs: DataFrame) -> DataFrame:
    """Compute ``clip_hash``, the MD5 of all pixels, for each ``path, clip_no`` in stored runs.

    Only multi-run clips are shuffled, and they are hashed incrementally, one run at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (path, clip_no), clip_runs in groupby(rows, lambda row: row[:2]):
            digest = hashlib.md5()
            for *_, pixels in clip_runs:
                digest.update(pixels.as_buffer())
            row = {
                "path": [path],
                "clip_no": [clip_no],
                "clip_hash": [digest.hexdigest()],
            }
            yield pa.record_batch(row)

    single_run = runs.where("run_length = clip_length").select(
        "path", "clip_no", md5("pixels")
    )
    multi_run = runs.where("run_length < clip_length").repartition("path", "clip_no")
    ordered = multi_run.sortWithinPartitions("path", "clip_no", "position")
    schema = "path string, clip_no int, clip_hash string"
    hashed = ordered.select("path", "clip_no", "pixels").mapInArrow(
        hash_partition, schema
    )
    return hashed.union(single_run)


def _decode_frames(
    layout: DataFrame, decoder: VideoDecoder, key: Sequence[str]
) -> DataFrame:
    videos = layout.selectExpr(
        f"""struct({", ".join(key)}, status, height, width,
            n_clips, clip_length, clip_step, stride) AS video""",
        f"IF(n_clips > 0, {_source_column(layout)}, NULL) AS source",
    )
    schema = pa.schema([*to_arrow_schema(layout.select(*key).schema), *_FRAME])

    def iter_frames(video: dict, file: BinaryIO) -> Iterator[dict]:
        frame_size = video["height"] * video["width"] * 3
        for clip_no in range(video["n_clips"]):
            start = clip_no * video["clip_step"]
            frame_nos = range(
                start, start + video["clip_length"] * video["stride"], video["stride"]
            )
            file.seek(0)
            decoded = zip(frame_nos, decoder.frames(file, frame_nos), strict=True)
            for position, (frame_no, pixels) in enumerate(decoded):
                if len(pixels) != frame_size:
                    raise ValueError(
                        f"frame {frame_no} has {len(pixels)} bytes, not {frame_size}"
                    )
                yield dict(
                    video,
                    clip_no=clip_no,
                    position=position,
                    frame_no=frame_no,
                    pixels=pixels,
                )

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for video, source in zip(
            batch["video"].to_pylist(), batch["source"], strict=True
        ):
            key_values = {column: video[column] for column in key}
            if video["status"] != "ok":
                yield key_values | {"problem": video["status"]}
            if not video["n_clips"]:
                continue
            try:
                with _open_video(source.as_py()) as file:
                    yield from iter_frames(video, file)
            except Exception as error:
                yield key_values | {"problem": f"undecodable: {error!r}"}

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in iter_rows(batch):
            rows.append(row)
            n_bytes += len(row.get("pixels", b""))
            if n_bytes >= _BYTES_PER_BATCH or len(rows) >= _FRAMES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(videos, decode_batch, from_arrow_schema(schema))
