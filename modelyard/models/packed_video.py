"""Decoder for raw video files compressed as a single gzip or Zstandard stream."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from modelyard.operators.video import RAW_HEADER, VideoInfo

_ZSTANDARD_MAGIC = b"\x28\xb5\x2f\xfd"
_CHUNK_BYTES = 1 << 14


def _iter_decompressed_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Incrementally decompress exactly one gzip member or Zstandard frame."""
    compressed = file.read(_CHUNK_BYTES)
    if compressed.startswith(_ZSTANDARD_MAGIC):
        import zstandard

        decompressor = zstandard.ZstdDecompressor().decompressobj()
    else:
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    while compressed:
        yield decompressor.decompress(compressed)
        compressed = file.read(_CHUNK_BYTES)
    if not decompressor.eof or decompressor.unused_data:
        raise ValueError("the file is not exactly one compressed stream")


class PackedVideoDecoder:
    """Buffers one chunk and one frame at a time. Zstandard input requires ``zstandard``."""

    def probe(self, file: BinaryIO) -> VideoInfo:
        """Return video metadata.

        Decompresses the whole file, which verifies its checksum and needs no declared size.
        """
        header, n_bytes = b"", 0
        for chunk in _iter_decompressed_chunks(file):
            header += chunk[: RAW_HEADER.size - len(header)]
            n_bytes += len(chunk)
        magic, width, height, fps_num, fps_den = RAW_HEADER.unpack(header)
        if magic != b"RGB8" or not width * height:
            raise ValueError("the file does not hold a raw video")
        n_frames = (n_bytes - RAW_HEADER.size) // (width * height * 3)
        return VideoInfo(width, height, fps_num, fps_den, n_frames)

    def frames(self, file: BinaryIO, frame_indices: Sequence[int]) -> Iterator[bytes]:
        chunks, buffer, buffer_offset = _iter_decompressed_chunks(file), bytearray(), 0

        def read_range(start: int, size: int) -> bytes:
            nonlocal buffer_offset
            while True:
                n_dropped = min(start - buffer_offset, len(buffer))
                del buffer[:n_dropped]
                buffer_offset += n_dropped
                if len(buffer) >= size:
                    return bytes(buffer[:size])
                buffer.extend(next(chunks))

        _, width, height, _, _ = RAW_HEADER.unpack(read_range(0, RAW_HEADER.size))
        frame_size = width * height * 3
        return (
            read_range(RAW_HEADER.size + i * frame_size, frame_size)
            for i in frame_indices
        )
