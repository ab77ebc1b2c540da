"""Exact streaming deduplication by request id, with state that scales with the gaps between ids.

Ids are grouped into *blocks* of consecutive values, with one state store entry per block. As in
Roaring bitmaps (Lemire et al., 2016), an entry is run-length encoded as a list of run boundaries,
or stored as a bitmap if that is smaller. A full block therefore takes two bytes, and no block takes
more than one bit per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from modelyard.workspace import ship_package

BLOCK_BITS = 12
BLOCK_IDS = 1 << BLOCK_BITS

_BITMAP_BYTES = BLOCK_IDS // 8


def encode_block(is_seen: np.ndarray) -> bytes:
    boundaries = np.flatnonzero(np.diff(is_seen, prepend=False)).astype("<u2")
    return (
        boundaries if boundaries.nbytes < _BITMAP_BYTES else np.packbits(is_seen)
    ).tobytes()


def decode_block(encoded: bytes) -> np.ndarray:
    if len(encoded) == _BITMAP_BYTES:
        return np.unpackbits(np.frombuffer(encoded, np.uint8)).astype(bool)
    is_boundary = np.zeros(BLOCK_IDS, bool)
    is_boundary[np.frombuffer(encoded, "<u2")] = True
    return np.logical_xor.accumulate(is_boundary)


def _filter_unseen(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    is_seen = decode_block(state.get[0] if state.exists else b"")
    for pdf in frames:
        offsets, first_indices = np.unique(
            pdf["request_id"] % BLOCK_IDS, return_index=True
        )
        yield pdf.iloc[first_indices[~is_seen[offsets]]].drop(columns="_block")
        is_seen[offsets] = True
    state.update((encode_block(is_seen),))


def filter_unseen_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by its integer ``request_id``, using state that never expires."""
    ship_package(requests_df.sparkSession)
    # Pass strings to Python as binary so that invalid UTF-8 round-trips unchanged.
    binary_casts = {
        name: col(name).cast("binary")
        for name, dtype in requests_df.dtypes
        if dtype == "string"
    }
    binary_df = requests_df.withColumns(binary_casts)
    blocks = binary_df.withColumn(
        "_block", shiftright("request_id", BLOCK_BITS)
    ).groupBy("_block")
    unseen_df = blocks.applyInPandasWithState(
        _filter_unseen,
        binary_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return unseen_df.withColumns(
        {name: col(name).cast("string") for name in binary_casts}
    )
