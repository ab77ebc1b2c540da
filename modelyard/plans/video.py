"""Video jobs: metadata, clips, sampled frames and labels.

Videos are read from the ``videos`` table or, if ``locations`` is set, from the files listed in a
Parquet table of ``path, location``. Duplicate paths are allowed and are read and decoded only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from modelyard.functions.arrays import argmax
from modelyard.models.packed_video import PackedVideoDecoder
from modelyard.operators import video
from modelyard.operators.inference import classify_frames
from modelyard.operators.skew import (
    broadcast_if_small,
    deduplicate_scan,
    repartition_small_scan,
)
from modelyard.operators.tracking import ListedFileSet, TableFileSet
from modelyard.operators.vectors import average_vectors
from modelyard.plans.inputs import read_distinct_videos, read_videos
from modelyard.sources.object_store import OverlayStore
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_image_classifier
from modelyard.sources.stored import FileFormat
from modelyard.sources.tables import Inputs, read_table

_FRAME = ("frame_no", "height", "width", "pixels")

# Rows are large, so the Parquet writer must check the page size after every row.
_LARGE_ROWS = FileFormat(
    "parquet", write_options={"parquet.page.size.row.check.min": "1"}
)


def _store_frames(
    frames: DataFrame, outputs: Outputs, table: str = "frames", **table_options
) -> DataFrame:
    """Write the output of one decoding pass, quarantine failed videos and return the valid rows."""
    stored = outputs.table(table, **table_options).replace(frames).read()
    outputs.quarantine(
        stored.filter("problem IS NOT NULL").select("path", "problem"), "videos"
    )
    return stored.filter("problem IS NULL").drop("problem")


def _extract_frame_per_second(
    videos: DataFrame, decoder: video.VideoDecoder | None
) -> DataFrame:
    probed = video.probe_videos(videos, decoder)
    layout = video.with_clip_layout(probed, stride=video.WHOLE_FPS, max_clips=1)
    return video.extract_frames(layout, decoder)


def store_first_clips(
    videos: DataFrame, outputs: Outputs, decoder: video.VideoDecoder | None = None
) -> DataFrame:
    """Decode the first clip of each distinct ``path, content`` row into the ``frames`` table."""
    layout = video.with_clip_layout(video.probe_videos(videos, decoder), max_clips=1)
    frames = video.extract_frames(layout, decoder).select("path", *_FRAME, "problem")
    return _store_frames(frames, outputs)


def probe_videos(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    decoder: video.VideoDecoder | None = None,
) -> DataFrame:
    """Read each video's resolution, frame count and frame rate; flag missing or unreadable ones."""
    probed = video.probe_videos(read_videos(spark, data, locations), decoder).drop(
        "content"
    )
    return probed.distinct().selectExpr(
        "path",
        "status",
        "width",
        "height",
        "try_cast(n_frames AS int) AS n_frames",
        "fps_num / fps_den AS fps",
        "bigint(n_frames) * fps_den / fps_num AS duration_s",
    )


def plan_video_clips(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    decoder: video.VideoDecoder | None = None,
) -> DataFrame:
    """Compute each video's clip ranges, one starting every second, without decoding frames."""
    probed = video.probe_videos(read_videos(spark, data, locations), decoder).drop(
        "content"
    )
    return video.plan_clips(video.with_clip_layout(probed.dropDuplicates(["path"])))


def decode_video_clips(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    decoder: video.VideoDecoder | None = None,
    out: str | None = None,
) -> DataFrame:
    """Store every video's first clip as RGB frames. Compressed videos need a ``decoder``."""
    outputs = Outputs(spark, out, "decode_video_clips")
    return store_first_clips(
        read_distinct_videos(spark, data, locations), outputs, decoder
    )


def decode_compressed_videos(
    spark: SparkSession,
    data: Inputs,
    *,
    decoder: video.VideoDecoder | None = None,
    out: str | None = None,
) -> DataFrame:
    """Decode and store the first clip of every file in ``compressed_videos`` using ``decoder``.

    The default decoder handles gzip and Zstandard. A video that fails to decode is quarantined
    and all of its frames are excluded from the result.
    """
    outputs = Outputs(spark, out, "decode_compressed_videos")
    decoder = decoder or PackedVideoDecoder()
    videos = deduplicate_scan(read_table(spark, data, "compressed_videos"), "video_id")
    layout = video.with_clip_layout(
        video.probe_videos(repartition_small_scan(videos), decoder), max_clips=1
    )
    frames = video.extract_frames(layout, decoder, key=["video_id", "path"])
    stored = outputs.table("frames").replace(frames.drop("clip_no", "position")).read()
    outputs.quarantine(stored.filter("problem IS NOT NULL").drop(*_FRAME), "videos")
    failed_ids = broadcast_if_small(outputs.quarantined("videos").select("video_id"))
    return stored.join(failed_ids, "video_id", "left_anti").drop("problem")


def decode_packed_videos(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Store the first clip of each gzip or Zstandard file in ``compressed_videos``, keyed by ID."""
    return decode_compressed_videos(spark, data, out=out).drop("path")


def ingest_large_videos(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    cache: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Put video files of any size under version control, and store the first clip of each.

    All files, valid videos or not, are deduplicated by content and stored in ``cache``. The
    ``manifest`` table lists them as version 1 of the ``videos`` dataset, so
    ``checkout_into_folder`` can restore them. The ``clips`` table holds runs of consecutive frames.
    Missing and unreadable videos are quarantined.
    """
    outputs = Outputs(spark, out, "ingest_large_videos")
    probed = video.probe_videos(read_distinct_videos(spark, data, locations))
    files = (
        ListedFileSet(probed, ["path"]) if locations else TableFileSet(probed, ["path"])
    )
    files.store_in(OverlayStore.at(spark, cache or outputs.folder("stores/cache")))
    versioned = files.manifest.selectExpr("'videos' AS dataset", "1 AS version_no", "*")
    manifest = (
        outputs.table("manifest")
        .replace(versioned)
        .read()
        .drop("dataset", "version_no")
    )

    layout = video.with_clip_layout(probed, max_clips=1)
    clips = _store_frames(
        video.read_frame_runs(layout), outputs, "clips", file_format=_LARGE_ROWS
    )
    clip_length = "IF(status = 'ok', n_clips * clip_length, NULL) AS clip_length"
    metadata = manifest.join(layout.selectExpr("path", "n_frames", clip_length), "path")
    return metadata.join(video.hash_clips(clips).drop("clip_no"), "path", "left")


def stack_first_clips(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Store every raw video's first clip as a single byte tensor, with a status for each path.

    ``status`` is ``ok``, ``missing``, ``unreadable`` or ``no_clip`` (the video is too short or its
    frame rate is too low). ``shape`` is ``[1, frames, height, width, 3]``.
    """
    outputs = Outputs(spark, out, "stack_first_clips")
    probed = video.probe_videos(read_distinct_videos(spark, data, locations))
    clips = video.with_first_clip_bytes(
        video.with_clip_layout(probed, max_clips=1)
    ).selectExpr(
        "path",
        "IF(status = 'ok' AND n_clips = 0, 'no_clip', status) AS status",
        "IF(n_clips > 0, array(1, int(clip_length), height, width, 3), NULL) AS shape",
        "bytes AS clip",
    )
    clips = outputs.table("clips").replace(clips).read()
    outputs.report(**dict(clips.groupBy("status").count().collect()))
    return clips


def sample_frames_each_second(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    decoder: video.VideoDecoder | None = None,
    out: str | None = None,
) -> DataFrame:
    """Extract about one RGB frame per second from every video."""
    frames = _extract_frame_per_second(
        read_distinct_videos(spark, data, locations), decoder
    )
    frames = frames.selectExpr("path", "position AS sample_no", *_FRAME, "problem")
    return _store_frames(frames, Outputs(spark, out, "sample_frames_each_second"))


def classify_videos(
    spark: SparkSession,
    data: Inputs,
    *,
    locations: str | None = None,
    decoder: video.VideoDecoder | None = None,
    out: str | None = None,
) -> DataFrame:
    """Classify each video by averaging the image model's logits over one frame per second."""
    classifier = load_image_classifier(spark, data)
    videos = read_distinct_videos(spark, data, locations)
    frames = _extract_frame_per_second(
        videos if locations else repartition_small_scan(videos), decoder
    )
    scored = classify_frames(frames, classifier).select(
        "path", "frame_no", "logits", "problem"
    )
    scored = _store_frames(
        scored, Outputs(spark, out, "classify_videos"), "frame_scores"
    )
    mean_logits = average_vectors(scored, ["path"], "logits", len(classifier.classes))
    predicted = get(lit(list(classifier.classes)), expr(argmax("mean")))
    return mean_logits.withColumn("predicted", predicted).selectExpr(
        "path", "int(n_rows) AS n_samples", "mean AS mean_logits", "predicted"
    )
