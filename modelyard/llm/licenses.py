"""Detect licence notices anywhere in a text, using only built-in Spark functions.

Texts and templates are normalized to lower-case word shingles, so matching ignores case,
punctuation and line breaks. Long templates are split into *passages*. Overlapping text windows are
hashed to MinHash band keys and joined to a broadcast index to get candidate passages. Each
candidate is verified by checking that the surrounding text contains enough of its shingles.
Passages with aligned offsets are grouped into one template *match*. Among overlapping matches the
highest score wins, so a licence's full text outranks its other versions and the names it cites.

All steps through verification run in the scan stage, so the text is never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from modelyard.llm import documents
from modelyard.llm.documents import KEY_COLUMNS
from modelyard.llm.license_templates import (
    TEMPLATE_KINDS,
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from modelyard.sources.tables import create_small_df
from modelyard.workspace import materialize

MAX_TEMPLATE_CHARS = 1 << 20
"""Maximum combined length of all templates, which bounds the size of the broadcast index."""

PASSAGE_SHINGLES = 24
MIN_COVERAGE = 0.5
"""Minimum fraction of a template's shingles in a match. Allows for a missing appendix."""

_BITMAP_WORDS = 1 << 14
_PASSAGE_KEY = ("template_no", "first")

# Grant phrases are matched against the words preceding a licence name plus the name's first word.
_CUE_WORDS = 10
_GRANT_PATTERN = (
    r"\b(licensed|released|distributed|published|provided|offered|available|modify it|document)"
    r"( \w+){0,4} under\b|\bunder the terms\b|\b(subject to|governed by|covered by)\b"
    r"|\blicense( (?!the$|an$|or$)\w+)?$"
)


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: ``window`` shingles per window, ``stride`` apart, ``rows`` hashes per band."""

    shingle_words: int = 2
    window: int = 4
    stride: int = 2
    rows: int = 2
    max_miss: float = 1e-6

    @property
    def piece(self) -> int:
        """Length of the longest shingle run guaranteed to fit in one window at any offset."""
        return self.window - self.stride + 1

    def n_bands(self, piece_shingles: int) -> int:
        """Return the bands needed to miss a piece in a window with probability <= ``max_miss``."""
        collision_prob = (piece_shingles / self.window) ** self.rows
        return (
            math.ceil(math.log(self.max_miss, 1 - collision_prob))
            if collision_prob < 1
            else 1
        )


def _tokenize_words(text: Column) -> Column:
    """Normalize and split text into words.

    ``GPLv3`` becomes ``gpl version 3``. ``2.1`` stays one token so that it does not match ``2``.
    """
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    normalized = regexp_replace(
        normalized, r"v(?:(?=\d)|(?<=\bv)\.? ?(?=\d))", " version "
    )
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++(?:(?<=\d)\.\d++)?"), 0)


def _with_shingles(df: DataFrame, text: Column, size: int) -> DataFrame:
    def build_shingle_struct(words: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            return xxhash64(word, *(get(words, i + j) for j in range(1, size)))

        n_shingles = greatest(F.size(words) - size + 1, lit(0))
        shingles = transform(F.slice(words, 1, n_shingles), hash_shingle)
        return struct(words.alias("words"), shingles.alias("shingles"))

    return df.select(
        "*", inline(transform(array(_tokenize_words(text)), build_shingle_struct))
    ).drop("text")


def _with_band_keys(
    windows: DataFrame, size: int, rows_per_band: int, n_bands: int
) -> DataFrame:
    """Return one row per band, with a key for the ``size`` shingles beginning at ``start``.

    Bands are exploded into rows rather than stored in an array so that the hashing uses codegen.
    """
    shingles = [get("shingles", col("start") + i) for i in range(size)]
    padded_cols = {
        f"member_{i}": coalesce(shingle, shingles[0])
        for i, shingle in enumerate(shingles)
    }

    def compute_minhash(row: int) -> Column:
        salt = col("band") * rows_per_band + row
        hashes = [xxhash64(col(col_name).bitwiseXOR(salt)) for col_name in padded_cols]
        return least(*hashes) if size > 1 else hashes[0]

    bands = explode(sequence(lit(0), lit(n_bands - 1)))
    banded = windows.withColumns(padded_cols).withColumn("band", bands)
    return banded.withColumn(
        "band_key", xxhash64(*map(compute_minhash, range(rows_per_band)))
    )


def _build_template_passages(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    banding: BandingConfig,
    min_containment: float,
) -> DataFrame:
    """Return one row per passage. ``first`` is its offset in the template's ``n_shingles``."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    if any(
        template.terms not in LICENSE_CATEGORIES or template.kind not in TEMPLATE_KINDS
        for template in templates
    ):
        raise ValueError(
            f"a template's terms must be one of {LICENSE_CATEGORIES}, and its kind one of {TEMPLATE_KINDS}"
        )
    rows = [
        (template_no, *astuple(template))
        for template_no, template in enumerate(templates)
    ]
    schema = "template_no int, license string, terms string, text string, kind string"
    templates_df = _with_shingles(
        create_small_df(spark, rows, schema), col("text"), banding.shingle_words
    )
    if not templates_df.filter("size(shingles) = 0").isEmpty():
        raise ValueError(f"a template needs at least {banding.shingle_words} words")
    max_missing_expr = (
        f"IF(kind = 'text', int(size(wanted) * {1 - min_containment + 1e-9}D), 0)"
    )
    passages = (
        templates_df.selectExpr("*", "size(shingles) AS n_shingles")
        .selectExpr(
            "*",
            f"IF(kind = 'text', greatest(n_shingles DIV {PASSAGE_SHINGLES}, 1), 1) AS n",
        )
        .selectExpr("*", "explode(sequence(0, n - 1)) AS no")
        .selectExpr(
            "*",
            "int(no * n_shingles DIV n) first",
            "int((no + 1) * n_shingles DIV n) stop",
        )
        .withColumn("shingles", expr("slice(shingles, first + 1, stop - first)"))
        .withColumn("words", expr("slice(words, first + 1, stop - first + 1)"))
        .withColumn("wanted", array_distinct("shingles"))
        .selectExpr(
            "*", "sum(size(wanted)) OVER (PARTITION BY template_no) AS n_wanted"
        )
    )
    return materialize(passages.withColumn("may_lack", expr(max_missing_expr)))


def _pieces(passages: DataFrame, size: int) -> DataFrame:
    """Select disjoint pieces of each passage such that any match contains at least one intact.

    By the pigeonhole principle, this needs one more piece than the number of shingles allowed to be
    missing, plus one per duplicate shingle in the passage. Pieces with the longest words are
    preferred because they are least likely to occur in ordinary prose.
    """
    rank_window = "PARTITION BY template_no, first ORDER BY n_letters DESC, offset"
    return (
        passages.selectExpr(
            "*", "may_lack + 1 + size(shingles) - size(wanted) AS n_pieces"
        )
        .selectExpr(
            "*",
            "greatest(size(shingles) DIV n_pieces, least(size(shingles), 2)) AS room",
        )
        .selectExpr("*", f"int(least({size}, room)) AS length")
        .selectExpr(
            "*", "explode(sequence(0, size(shingles) - length, length)) AS offset"
        )
        .selectExpr(
            *(*_PASSAGE_KEY, "offset", "length", "n_pieces", "0 AS start"),
            "slice(shingles, offset + 1, length) AS shingles",
            "length(array_join(slice(words, offset + 1, length + 1), '')) AS n_letters",
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")
        .filter("rank <= n_pieces")
        .selectExpr("*", "shingles[0] AS head", "shingles[length - 1] AS tail")
    )


def _may_collide(pieces: DataFrame, window_size: int) -> Column:
    """Build a prefilter that rejects most windows sharing no shingle (so no band) with any piece.

    The filter uses a bitmap because, unlike the index, it fits in the CPU cache.
    """

    def get_slot_and_bit(shingle_expr: str) -> tuple[Column, Column]:
        slot = f"int(shiftright({shingle_expr}, 6) & {_BITMAP_WORDS - 1})"
        return expr(slot), expr(f"shiftleft(1L, int({shingle_expr} & 63))")

    slot, bit = get_slot_and_bit("shingle")
    shingles = pieces.selectExpr("explode(shingles) AS shingle")
    bits_by_slot = dict(shingles.groupBy(slot).agg(bit_or(bit)).collect())
    bitmap_json = json.dumps([bits_by_slot.get(i, 0) for i in range(_BITMAP_WORDS)])
    bitmap = from_json(lit(bitmap_json), "array<bigint>")
    probes = (
        get_slot_and_bit(f"get(shingles, start + {i})") for i in range(window_size)
    )
    return reduce(or_, (get(bitmap, slot).bitwiseAND(bit) != 0 for slot, bit in probes))


def _match_passages(
    docs: DataFrame, passages: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Return the matched shingle count ``n_found`` per document, passage and start ``word``."""
    pieces = materialize(_pieces(passages, banding.piece))
    n_bands = banding.n_bands(
        pieces.selectExpr("min(size(array_distinct(shingles)))").first()[0]
    )
    index = _with_band_keys(pieces, banding.piece, banding.rows, n_bands)
    bands_by_size = lit([banding.n_bands(n) for n in range(1, banding.piece + 1)])
    index = index.filter(
        col("band") < element_at(bands_by_size, F.size(array_distinct("shingles")))
    )
    index = index.select("band_key", *_PASSAGE_KEY, "offset", "length", "head", "tail")
    passage_details = passages.selectExpr(
        *_PASSAGE_KEY, "kind", "wanted", "may_lack", "shingles AS wording"
    )

    windows = _with_shingles(
        documents.select_keyed_texts(docs), col("text"), banding.shingle_words
    )
    starts_expr = f"explode(sequence(0, greatest(size(shingles) - 1, 0), {banding.stride})) AS start"
    windows = windows.selectExpr("*", starts_expr).filter(
        _may_collide(pieces, banding.window)
    )
    alignment_cases = (
        f"""WHEN get(shingles, start + {shift}) = head
            AND get(shingles, start + {shift} + length - 1) = tail THEN start + {shift} - offset"""
        for shift in range(banding.stride)
    )
    n_words = f"size(wording) + {banding.shingle_words - 1}"
    cue_words = f"slice(words, greatest(word - {_CUE_WORDS}, 0) + 1, least(word, {_CUE_WORDS}) + 1)"
    is_granted = f"""kind != 'name' OR size(words) = {n_words}
        OR get(words, word + {n_words}) <=> 'licensed'
        OR array_join({cue_words}, ' ') RLIKE r'{_GRANT_PATTERN}'"""
    # Extend the compared span slightly at both ends to allow for inserted or deleted words.
    return (
        _with_band_keys(windows, banding.window, banding.rows, n_bands)
        .join(broadcast(index), "band_key")
        .selectExpr("*", f"CASE {' '.join(alignment_cases)} END AS word")
        .filter("word IS NOT NULL")
        .join(broadcast(passage_details), list(_PASSAGE_KEY))
        .selectExpr("*", "greatest(word - may_lack, 0) AS origin")
        .selectExpr(
            "*",
            "slice(shingles, origin + 1, word + size(wording) + may_lack - origin) near",
        )
        .selectExpr("*", "size(array_intersect(near, wanted)) AS n_found")
        .filter("IF(kind = 'text', size(wanted) - n_found <= may_lack, near = wording)")
        .groupBy(*KEY_COLUMNS, *_PASSAGE_KEY, "word")
        .agg(
            F.max("n_found").alias("n_found"),
            expr(f"bool_or({is_granted}) AS is_granted"),
        )
    )


def find_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return each template match with its ``containment`` and word span [``word``, ``stop``).

    ``score`` is the number of template shingles found minus the number missing.
    """
    if not 0 < min_containment <= 1 or not 1 <= banding.stride <= banding.window:
        raise ValueError(
            "need a containment above 0 and up to 1, and a stride within the window"
        )
    passages = _build_template_passages(
        docs.sparkSession, templates, banding, min_containment
    )
    template_cols = ("template_no", "license", "terms", "n_wanted")
    passage_spans = broadcast(
        passages.select(*template_cols, "first", "stop", "n_shingles")
    )
    alignment_window = (
        "OVER (PARTITION BY doc, variant, template_no ORDER BY word - first)"
    )
    return (
        _match_passages(docs, passages, banding)
        .join(passage_spans, list(_PASSAGE_KEY))
        .selectExpr(
            "*", f"word - first - lag(word - first) {alignment_window} AS drift"
        )
        .selectExpr(
            "*", f"count_if(4 * drift > n_shingles) {alignment_window} AS match_no"
        )
        .groupBy(*KEY_COLUMNS, *template_cols, "match_no", "first")
        .agg(
            expr(
                "max(struct(n_found, word, word + stop - first AS stop, is_granted)) AS best"
            )
        )
        .groupBy(*KEY_COLUMNS, *template_cols, "match_no")
        .agg(
            expr("sum(best.n_found) / n_wanted AS containment"),
            expr("2 * sum(best.n_found) - n_wanted AS score"),
            expr("greatest(min(best.word), 0) AS word"),
            expr(f"max(best.stop) + {banding.shingle_words - 1} AS stop"),
            expr("bool_or(best.is_granted) AS is_granted"),
        )
        .filter(col("containment") >= min(MIN_COVERAGE, min_containment))
        .drop("template_no", "n_wanted", "match_no")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Add each document's granted ``licenses``, their strictest ``terms``, and its ``mentions``.

    Both lists are sorted. ``notices`` holds the position and containment of each grant. A passage
    matches when a span of text contains at least ``min_containment`` of its shingles. If the span
    is the passage with some words substituted, inserted or deleted, the false negative probability
    is at most ``banding.max_miss``. "All rights reserved" is reported only when the document grants
    no licence.

    Texts with no match, including null and empty texts, get empty lists and null terms. Tied
    matches are all retained. See ``documents`` for the handling of duplicate rows, null ids, extra
    columns and empty tables.
    """
    match = struct(
        "license", "word", "stop", "terms", "containment", "score", "is_granted"
    )
    is_outranked = """b.score > a.score
        AND 2 * (least(a.stop, b.stop) - greatest(a.word, b.word)) > a.stop - a.word"""
    terms_by_strictness = f"array({', '.join(map(repr, LICENSE_CATEGORIES))})"
    results = (
        find_matches(docs, templates, min_containment, banding)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(match)).alias("matches"))
        .selectExpr(
            *KEY_COLUMNS,
            f"filter(matches, a -> NOT exists(matches, b -> {is_outranked})) AS best",
        )
        .selectExpr(
            "*",
            f"filter(best, m -> m.is_granted AND m.license != '{ALL_RIGHTS_RESERVED}') AS grants",
        )
        .selectExpr(
            "*",
            "IF(size(grants) > 0, grants, filter(best, m -> m.is_granted)) AS notices",
        )
        .selectExpr(
            *(*KEY_COLUMNS, "notices", "array_distinct(notices.license) AS licenses"),
            f"array_except(best.license, array_append(notices.license, '{ALL_RIGHTS_RESERVED}')) AS mentions",
            f"try_element_at(array_intersect({terms_by_strictness}, notices.terms), -1) AS terms",
        )
    )
    joined, result_col = documents.join_document_results(docs, results)
    array_cols = {
        c: coalesce(joined[result_col][c], array())
        for c in ("licenses", "mentions", "notices")
    }
    return joined.withColumns(array_cols | {"terms": joined[result_col]["terms"]}).drop(
        result_col
    )
