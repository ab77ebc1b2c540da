"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle to its end.

Batches are processed with Arrow compute kernels. Texts are split into lists of *units*, such as
lines, and flattened with their parent indices. A unit's position determines its segment: prefix,
middle or suffix. Each segment's units are selected, regrouped by text and concatenated. All random
values are hashes of the seed and document id, so no shuffle is needed and task retries are safe.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    substring_index,
    unhex,
    when,
)

from modelyard.functions.arrow import batch_udf, list_lengths, to_lists, to_struct
from modelyard.llm import documents
from modelyard.llm.text_arrays import in_slices, to_binaries, flatten_binaries

PREFIX, MIDDLE, SUFFIX = range(3)

FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
"""Segment order for each format except ``plain``, which leaves the text unchanged."""

_RESULT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting texts and marking their segments."""

    seed: int = 7
    percent: int = 100
    """Percentage of texts to transform (the FIM rate)."""

    spm_percent: int = 50
    """Percentage of transformed texts that use suffix-prefix-middle order."""

    unit_end: str = "\n"
    """The delimiter that ends a unit and is included in it. If empty, units are code points."""

    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    """Sentinel strings inserted before the prefix, middle and suffix."""

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("shares are percentages from 0 to 100")
        has_nested_marker = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                f"markers that can overlap cannot be found again: {self.markers}"
            )


def _split_units(texts: pa.Array, delimiter: str) -> pa.ListArray:
    """Split each text into a list of non-empty units."""
    if not delimiter:
        utf8 = flatten_binaries(texts)[0]
        char_offsets = np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))
        return to_lists(
            pc.utf8_length(texts), to_binaries(utf8, char_offsets).cast(pa.string())
        )
    parts = pc.split_pattern(texts, delimiter)
    is_last = np.zeros(len(parts.values), bool)
    is_last[np.asarray(parts.offsets)[1:] - 1] = True
    units = pc.binary_join_element_wise(
        parts.values, pc.if_else(is_last, "", delimiter), ""
    )
    return _group_units_by_text(
        units, pc.list_parent_indices(parts), pc.not_equal(units, ""), len(texts)
    )


def _group_units_by_text(
    units: pa.Array, parent_indices: pa.Array, mask: pa.Array, n_texts: int
) -> pa.ListArray:
    """Group the units selected by ``mask`` into one list per text."""
    return to_lists(
        np.bincount(parent_indices.filter(mask), minlength=n_texts), units.filter(mask)
    )


def _cut(unit_lists: pa.ListArray, split_points: np.ndarray) -> list[pa.Array]:
    """Split each list at its two ``split_points`` into prefix, middle and suffix strings."""
    units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        np.arange(len(units)), unit_lists.offsets.take(parent_indices)
    )
    after_split_masks = (
        pc.greater_equal(positions, pc.take(split, parent_indices))
        for split in split_points.T
    )
    segment_ids = pc.add(*(mask.cast(pa.int8()) for mask in after_split_masks))
    return [
        pc.binary_join(
            _group_units_by_text(
                units,
                parent_indices,
                pc.equal(segment_ids, segment_id),
                len(unit_lists),
            ),
            "",
        )
        for segment_id in (PREFIX, MIDDLE, SUFFIX)
    ]


def _apply_fim_batch(
    texts: pa.Array, digests: pa.Array, config: InfillingConfig
) -> pa.Array:
    texts = texts.cast(pa.string())
    random_ints = flatten_binaries(digests, ">u4")[0].reshape(-1, 8).astype(np.int64)
    unit_lists = _split_units(texts, config.unit_end)
    n_units = list_lengths(unit_lists)
    segments = _cut(unit_lists, np.sort(random_ints[:, :2] % (n_units[:, None] + 1)))

    has_marker = reduce(
        pc.or_, (pc.match_substring(texts, marker) for marker in config.markers)
    )
    is_plain = pc.or_(
        has_marker, (n_units == 0) | (random_ints[:, 2] % 100 >= config.percent)
    )
    is_spm = pa.array(random_ints[:, 3] % 100 < config.spm_percent)
    output_parts = [
        pc.if_else(is_spm, parts[spm_segment_id], parts[psm_segment_id])
        for spm_segment_id, psm_segment_id in zip(
            FIM_FORMATS["spm"], FIM_FORMATS["psm"], strict=True
        )
        for parts in (config.markers, segments)
    ]

    def count_chars(segment_id: int) -> pa.Array:
        return pc.if_else(
            is_plain, None, pc.utf8_length(segments[segment_id]).cast(pa.int64())
        )

    return to_struct(
        n_units=n_units,
        form=pc.if_else(is_plain, "plain", pc.if_else(is_spm, "spm", "psm")),
        prefix_chars=count_chars(PREFIX),
        middle_chars=count_chars(MIDDLE),
        output=pc.if_else(
            is_plain, texts, pc.binary_join_element_wise(*output_parts, "")
        ),
    )


def apply_fim(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    The first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` determine the two split
    points, whether the text is transformed, and its format. Equal split points give an empty
    middle. A text that is null, empty or contains a marker stays ``plain``, with null lengths.
    Texts are never truncated, and invalid UTF-8 becomes U+FFFD. Rows with the same id get the same
    random values, and a null id hashes ``<seed>:`` alone. See ``documents`` for how other columns
    and empty tables are handled.
    """

    def transform_batch(texts: pa.Array, digests: pa.Array) -> pa.Array:
        return _apply_fim_batch(texts, digests, config)

    digest = unhex(sha2(concat_ws("", lit(f"{config.seed}:"), "doc_id"), 256))
    fim_udf = batch_udf(in_slices(transform_batch), _RESULT_SCHEMA)
    return documents.with_result_columns(
        docs, fim_udf(make_valid_utf8(documents.text()), digest)
    )


def restore(df: DataFrame, config: InfillingConfig = InfillingConfig()) -> DataFrame:
    """Add ``restored``, the original text reconstructed from ``output`` and ``form``.

    The result is null if either column is null or the format is unknown.
    """

    def reassemble(order: tuple[int, ...]) -> Column:
        segments = {
            segment_id: substring_index("output", config.markers[segment_id], -1)
            for segment_id in order
        }
        for segment_id, next_segment_id in zip(order, order[1:]):
            segments[segment_id] = substring_index(
                segments[segment_id], config.markers[next_segment_id], 1
            )
        return concat(segments[PREFIX], segments[MIDDLE], segments[SUFFIX])

    restored = when(col("form") == "plain", col("output"))
    for fim_format, order in FIM_FORMATS.items():
        restored = restored.when(col("form") == fim_format, reassemble(order))
    return df.withColumn("restored", restored)
