"""DuckDB SQL equivalents of the video jobs."""

_VIDEOS = """headers AS MATERIALIZED (
    SELECT DISTINCT path, content,
        CASE WHEN octet_length(content) >= 12 AND content[1:4] = 'RGB8'::BLOB
            THEN [('0x' || hex(content[i : i + 1]))::BIGINT FOR i IN [5, 7, 9, 11]] END AS header
    FROM videos),
readable AS (
    SELECT path, content, header[1]::INT AS width, header[2]::INT AS height,
        header[3] AS fps_num, header[4] AS fps_den,
        3 * header[1] * header[2] AS frame_bytes,
        (octet_length(content) - 12) // nullif(frame_bytes, 0) AS n_frames,
        n_frames * fps_den // nullif(fps_num, 0) AS seconds,
        fps_num // nullif(fps_den, 0) AS whole_fps
    FROM headers WHERE list_min(header) > 0)"""

_PIXELS = (
    "content[13 + frame_no * frame_bytes : 12 + (frame_no + 1) * frame_bytes] AS pixels"
)

PROBE_VIDEOS = f"""
WITH {_VIDEOS}
SELECT path,
    CASE WHEN headers.content IS NULL THEN 'missing' WHEN width IS NULL THEN 'unreadable'
        ELSE 'ok' END AS status,
    width, height, n_frames::INT AS n_frames, fps_num / fps_den AS fps, n_frames / fps AS duration_s
FROM headers LEFT JOIN readable USING (path)
"""

PLAN_VIDEO_CLIPS = f"""
WITH {_VIDEOS}
SELECT path, c::INT AS clip_no, seconds::INT AS clip_length, (c * whole_fps)::INT AS first_frame,
    (c * whole_fps + seconds - 1)::INT AS last_frame
FROM readable, unnest(range(n_frames)) AS clips(c)
WHERE seconds > 0 AND whole_fps > 0 AND c * whole_fps + seconds <= n_frames
"""

DECODE_VIDEO_CLIPS = f"""
WITH {_VIDEOS}
SELECT path, i::INT AS frame_no, height, width, {_PIXELS}
FROM readable, unnest(range(seconds)) AS frames(i)
WHERE whole_fps > 0
"""

SAMPLE_FRAMES_EACH_SECOND = f"""
WITH {_VIDEOS}
SELECT path, i::INT AS sample_no, (i * whole_fps)::INT AS frame_no, height, width, {_PIXELS}
FROM readable, unnest(range(seconds)) AS samples(i)
WHERE whole_fps > 0
"""

STACK_FIRST_CLIPS = f"""
WITH {_VIDEOS}
SELECT path,
    CASE WHEN headers.content IS NULL THEN 'missing' WHEN width IS NULL THEN 'unreadable'
        WHEN whole_fps = 0 OR seconds = 0 THEN 'no_clip' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN [1, seconds::INT, height, width, 3] END AS shape,
    CASE WHEN status = 'ok' THEN headers.content[13 : 12 + seconds * frame_bytes] END AS clip
FROM headers LEFT JOIN readable USING (path)
"""

INGEST_LARGE_VIDEOS = f"""
WITH {_VIDEOS}
SELECT path, octet_length(headers.content) AS size_bytes, md5(headers.content) AS object_hash,
    n_frames, CASE WHEN whole_fps = 0 THEN 0 ELSE seconds END AS clip_length,
    CASE WHEN clip_length > 0 THEN md5(headers.content[13 : 12 + seconds * frame_bytes]) END
        AS clip_hash
FROM headers LEFT JOIN readable USING (path) WHERE headers.content IS NOT NULL
"""
