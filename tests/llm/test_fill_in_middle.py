"""Tests for fill-in-the-middle (FIM) examples against a pure-Python reference."""

from __future__ import annotations

import hashlib
import re

import pytest

from modelyard.llm import queries, queries_sql
from modelyard.llm.fill_in_middle import InfillingConfig, apply_fim, restore
from tests.llm import corpora
from tests.llm.corpora import random_text, table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    records,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
PARTIAL_MARKER_TEXTS = ["<P", "<\nP>\n<S\n>", "S>\n<\nM>\n<M"]
ROWS = [
    *corpora.with_edge_case_texts(
        ["\n", "\n\n\n", "a\n", "a <S> b\nc", "<M>", *PARTIAL_MARKER_TEXTS * 4]
    ).items(),
    *((100 + i, random_text(i, 40).replace("1 ", "é\n")) for i in range(40)),
    *[
        (None, "no\nid\nhere"),
        (500, "t\nw\ni\nce"),
        (500, "t\nw\ni\nce"),
        (500, "o\nth\ner"),
    ],
    *[(2**63 - 1, "a\nb\nc\n"), (-(2**63), "a\nb\nc\n")],
]


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    text, delimiter = text or "", re.escape(config.unit_end)
    units = (
        re.findall(f"[^{delimiter}]*{delimiter}|[^{delimiter}]+", text)
        if delimiter
        else list(text)
    )
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if (
        not text
        or any(marker in text for marker in config.markers)
        or h3 % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    segments = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = map(str.__add__, config.markers, segments)
    is_spm = h4 % 100 < config.spm_percent
    form, context = ("spm", suffix + prefix) if is_spm else ("psm", prefix + suffix)
    return len(units), form, len(segments[0]), len(segments[1]), context + middle


def assert_matches_reference(
    spark, rows: list[tuple], config: InfillingConfig
) -> set[str]:
    examples = restore(apply_fim(table(spark, rows), config), config)
    expected = [
        (i, text or "", *reference_fill_in_middle(i, text, config)) for i, text in rows
    ]
    assert_same_rows(
        collect_sorted_tuples(examples.select("doc_id", "restored", *RESULT_COLUMNS)),
        expected,
    )
    return {row[3] for row in expected}


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(seed=1, percent=60, spm_percent=30, unit_end=" "),
        InfillingConfig(unit_end=""),
        InfillingConfig(markers=("[pre]", "[mid]", "[suf]")),
    ],
    ids=["lines", "words", "characters", "other markers"],
)
def test_examples_match_reference_and_round_trip(spark, how):
    assert assert_matches_reference(spark, ROWS, how) == {"plain", "psm", "spm"}


def test_multi_megabyte_text_is_split_without_truncation(spark):
    long_text = random_text(0, 800_000).replace("7 ", "😀\n")
    assert_matches_reference(
        spark, [(1, "a\nb"), (2, long_text), (3, "x" * 3_000_000)], InfillingConfig()
    )


def test_handles_conflicting_columns_invalid_utf8_and_empty_input(spark):
    conflicting_df = corpora.with_conflicting_columns(table(spark, ROWS)).selectExpr(
        "*", "1 AS form", "2 AS OUTPUT"
    )
    rows = records(restore(apply_fim(conflicting_df)))
    corpora.assert_columns_preserved(rows)
    assert all(row["restored"] == (row["text"] or "") for row in rows)

    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'610AFF0A62') AS text")
    assert restore(apply_fim(invalid_utf8_df)).first().restored == "a\n�\nb"
    empty_df = restore(apply_fim(table(spark, [])))
    assert (
        empty_df.columns == ["doc_id", "text", *RESULT_COLUMNS, "restored"]
        and not empty_df.collect()
    )


@pytest.mark.parametrize(
    "markers", [("ab", "bc", "x"), ("aa", "b", "c"), ("a", "a", "c"), ("", "b", "c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(markers=markers)


def test_plan_has_no_shuffle_and_one_python_udf_pass(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = executed_plan(restore(apply_fim(docs)).filter("form != 'plain'"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_job_matches_sql(spark, sample_dir):
    examples = queries.infilling_examples(spark, sample_dir)
    assert_matches_sql(examples, sample_dir, queries_sql.INFILLING_EXAMPLES)
