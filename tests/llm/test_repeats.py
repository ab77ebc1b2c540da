"""Test byte-level and word-level exact substring deduplication against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import queries, queries_sql, spans
from modelyard.llm.automaton import RepeatAutomaton
from modelyard.llm.segments import find_candidate_segments
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.llm.suffix_dedup import remove_earlier_repeats
from modelyard.llm.suffix_levels import SuffixLevels
from modelyard.llm.text_arrays import split_words
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.llm.corpora import Texts, random_text, table, words_of
from tests.support import (
    assert_matches_sql,
    executed_plan,
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

PASSAGE = random_text(1, 60)
TEXTS = corpora.with_edge_case_texts(
    [
        *(
            f"{random_text(i, 5 * i)} {PASSAGE}\n{random_text(-i - 100, 9)}"
            for i in range(2, 12)
        ),
        *[random_text(20, 80)] * 4,
        random_text(20, 80).replace(" ", " \n\t"),
        f"{random_text(21, 30)} and again {random_text(21, 30)}",
        *(random_text(30 + i, 300, vocabulary=2) for i in range(3)),
        f"{random_text(40, 20_000)} {PASSAGE}",
        "é" * 90,
        "\x00" * 50 + "x" + "\x00" * 49,
        "ends with the first half",
        "of a sentence that no other text holds",
        "ends with the first halfof a sentence that",
    ]
)


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def bytes_seen_before(texts: Texts, size: int) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        masks[doc_id] = [False] * len(content)
        for i in range(len(content) - size + 1):
            if content[i : i + size] in seen:
                masks[doc_id][i : i + size] = [True] * size
            seen.add(content[i : i + size])
    return masks


def words_seen_twice(texts: Texts, size: int) -> dict[int, list[bool]]:
    words = {doc_id: tuple(words_of(text)) for doc_id, text in texts.items()}
    counts = Counter(
        w[i : i + size] for w in words.values() for i in range(len(w) - size + 1)
    )
    masks = {doc_id: [False] * len(w) for doc_id, w in words.items()}
    for doc_id, w in words.items():
        for i in range(len(w) - size + 1):
            if counts[w[i : i + size]] > 1:
                masks[doc_id][i : i + size] = [True] * size
    return masks


def remaining_units(units, mask: list[bool]) -> list:
    return [
        unit for unit, is_removed in zip(units, mask, strict=True) if not is_removed
    ]


@pytest.mark.parametrize(
    ("size", "division"),
    [
        (100, {}),
        (30, {"shard_bytes": 2000, "batch_suffixes": 7, "hot_segments": 3}),
        (1, {}),
    ],
)
def test_earlier_repeats_match_brute_force(spark, size, division):
    result = collect_by_key(
        remove_earlier_repeats(table(spark, TEXTS), size, **division), "doc_id"
    )
    assert result.keys() == TEXTS.keys()
    for doc_id, mask in bytes_seen_before(TEXTS, size).items():
        assert result[doc_id]["spans"] == mask_to_spans(mask)
        assert result[doc_id]["n_removed"] == sum(mask)
        assert result[doc_id]["kept"] == bytes(
            remaining_units((TEXTS[doc_id] or "").encode(), mask)
        )


@pytest.mark.parametrize(
    ("size", "division"),
    [
        (35, {}),
        (35, {"max_broadcast_bytes": 0}),
        (8, {"shard_words": 500, "hot_segments": 3}),
        (8, {"shard_words": 500, "hot_segments": 3, "max_broadcast_bytes": 0}),
        (1, {"max_broadcast_bytes": 0}),
    ],
)
def test_repeated_passages_match_brute_force(spark, size, division):
    result = collect_by_key(
        remove_repeated_passages(table(spark, TEXTS), size, **division), "doc_id"
    )
    assert result.keys() == TEXTS.keys()
    for doc_id, mask in words_seen_twice(TEXTS, size).items():
        assert result[doc_id]["spans"] == mask_to_spans(mask)
        assert words_of(result[doc_id]["kept"]) == remaining_units(
            words_of(TEXTS[doc_id]), mask
        )
        assert any(mask) or result[doc_id]["kept"] == (TEXTS[doc_id] or "")


OPERATORS = [
    pytest.param(remove_earlier_repeats, {}, id="bytes"),
    pytest.param(remove_repeated_passages, {}, id="words by broadcast"),
    pytest.param(
        remove_repeated_passages, {"max_broadcast_bytes": 0}, id="words in shards"
    ),
]


@pytest.mark.parametrize(("operator", "division"), OPERATORS)
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(
    spark, operator, division
):
    unique = random_text(2, 50)
    shared = random_text(3, 50)
    rows = [
        *[(1, unique)] * 5,
        (2, shared),
        (None, shared),
        (2, random_text(4, 50)),
        (None, None),
    ]
    result = records(
        operator(corpora.with_conflicting_columns(table(spark, rows)), **division)
    )
    corpora.assert_columns_preserved(result, "kept", "spans")
    modified = {(row["doc_id"], row["text"]) for row in result if row["n_removed"]}
    first_occurrence = {(2, shared)} if operator is remove_repeated_passages else set()
    assert len(result) == len(rows) and modified == {(None, shared), *first_occurrence}


@pytest.mark.parametrize(("operator", "division"), OPERATORS)
def test_empty_table(spark, operator, division):
    assert operator(table(spark, []), **division).collect() == []


def test_small_reference_is_broadcast_without_a_join(spark):
    assert "Join" not in executed_plan(remove_repeated_passages(table(spark, TEXTS)))


def test_unique_text_is_not_shuffled_even_around_a_hot_phrase(spark):
    unique_docs = table(spark, {i: random_text(i, 200) for i in range(50)})
    assert find_candidate_segments(unique_docs, spans.WORDS, 12, 1000).n_units == 0

    skewed = {
        i: f"{random_text(i, 6)} {random_text(999, 11)} {random_text(i + 500, 6)}"
        for i in range(400)
    }
    segments = find_candidate_segments(
        table(spark, skewed), spans.WORDS, 12, 1000, hot_segments=50
    )
    assert segments.rows.count() < 20


def make_templated_pages(n_pages: int) -> Texts:
    """Generate pages from one 300-word template, with every 20th word unique to the page."""
    words = random_text(0, 300, vocabulary=1000).split()
    return {
        page: " ".join(
            word if i % 20 else f"u{page}x{i}" for i, word in enumerate(words)
        )
        for page in range(n_pages)
    }


@pytest.mark.parametrize(
    ("unit", "size", "operator", "brute_force"),
    [
        (spans.BYTES, 100, remove_earlier_repeats, bytes_seen_before),
        (spans.WORDS, 35, remove_repeated_passages, words_seen_twice),
    ],
)
def test_shuffle_size_is_bounded_for_many_templated_pages(
    spark, unit, size, operator, brute_force
):
    texts = make_templated_pages(4400)
    texts[4400] = texts[7][200:900]
    candidates = find_candidate_segments(table(spark, texts), unit, size, 1 << 17).rows
    n_bytes = candidates.selectExpr("sum(octet_length(content))").first()[0]
    assert n_bytes < 4 * sum(map(len, texts.values()))
    expected = {
        doc_id: mask_to_spans(mask) for doc_id, mask in brute_force(texts, size).items()
    }
    result = collect_by_key(
        operator(table(spark, texts), size).select("doc_id", "spans"), "doc_id"
    )
    assert {doc_id: row["spans"] for doc_id, row in result.items()} == expected


@pytest.mark.parametrize(("operator", "division"), OPERATORS)
def test_identical_rows_across_batches_do_not_match_each_other(
    spark, configure, operator, division
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "2000"})
    result = operator(table(spark, [(1, PASSAGE)] * 40), hot_segments=3, **division)
    assert collect_sorted_tuples(result.select("n_removed")) == [(0,)] * 40


def test_candidate_segments_are_independent_of_input_order(spark, configure):
    def collect_candidates(rows: list[tuple]) -> list[tuple]:
        docs = create_small_df(spark, rows, "doc_id long, text string").coalesce(1)
        return collect_sorted_tuples(
            find_candidate_segments(docs, spans.WORDS, 12, 1000).rows
        )

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "2000"})
    rows = [(i, random_text(i % 3, 60)) for i in range(30)]
    assert collect_candidates(rows) == collect_candidates(rows[1::2] + rows[::2])


@settings(deadline=None)
@given(st.text("ab\x00", max_size=80), st.integers(1, 6), st.integers(1, 5))
def test_suffix_levels_merge_like_a_binary_counter_and_stay_sorted(
    text, depth, batch_size
):
    content = text.encode()
    index = SuffixLevels(np.frombuffer(content, np.uint8), depth)
    duplicates = []
    prefixes = [content[i : i + depth] for i in range(len(content) - depth + 1)]
    for n_batches, start in enumerate(range(0, len(prefixes), batch_size), 1):
        duplicates += index.add(
            np.arange(start, min(start + batch_size, len(prefixes)))
        ).tolist()
        assert sum(1 << height for height in index.levels) == n_batches
        for level in index.levels.values():
            assert [prefixes[i] for i in level] == sorted({prefixes[i] for i in level})
    assert sorted(duplicates) == [
        i for i, prefix in enumerate(prefixes) if prefix in prefixes[:i]
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abc", max_size=20), st.booleans()), max_size=5),
    st.lists(st.text("abcd", max_size=150), max_size=3),
    st.integers(1, 5),
)
def test_automaton_matches_repeated_ngrams(passages, texts, length):
    def chars_to_words(strings):
        return split_words(
            pa.array([" ".join(string) for string in strings], pa.string())
        )

    duplicate_mask = np.array([is_duplicate for _, is_duplicate in passages], bool)
    automaton = RepeatAutomaton.build(
        *chars_to_words(passage for passage, _ in passages), duplicate_mask
    )
    counts = Counter(
        passage[i : i + length]
        for passage, is_duplicate in passages
        for i in [*range(len(passage) - length + 1)] * (1 + is_duplicate)
    )
    expected = [
        counts[text[: i + 1][-length:]] > 1 for text in texts for i in range(len(text))
    ]
    assert automaton.long_matches(*chars_to_words(texts), length).tolist() == expected


def test_earlier_repeats_job(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    result = collect_by_key(queries.earlier_repeats(spark, tiny_dir), "doc_id")
    for doc_id, mask in bytes_seen_before(texts, 100).items():
        digest = hashlib.sha256(
            bytes(remaining_units(texts[doc_id].encode(), mask))
        ).hexdigest()
        expected = [doc_id, len(mask), sum(mask), len(mask_to_spans(mask)), digest]
        assert list(result[doc_id].values()) == expected


def test_repeated_passages_job(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.REPEATED_PASSAGES)

    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_by_key(result, "doc_id")
    for doc_id, mask in words_seen_twice(texts, 35).items():
        digest = hashlib.sha256(
            " ".join(remaining_units(words_of(texts[doc_id]), mask)).encode()
        )
        assert [*rows[doc_id].values()] == [
            doc_id,
            len(mask),
            sum(mask),
            digest.hexdigest(),
        ]
