"""Tests that compare byte-range split reads with Python's parsers on the whole file."""

from __future__ import annotations

import csv
import gzip
import json
import random

import pytest

from modelyard.sources import splits
from modelyard.sources.corpus import read_split_json
from modelyard.sources.csv_files import read_scored_csv
from modelyard.sources.splits import SplittableFiles, RecordSyntax
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.test_json import corrupt_json, members

SCHEMA = "id bigint, text string, score double"
EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\\\\",
    "[",
    "]",
    "{",
    "}",
    " ",
    "é😀",
    "ab",
    "#",
]


def make_edge_case_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(1, 12)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("split_bytes", [7, 1000, 1 << 30])
@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)]
)
def test_csv_records_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, line_end, quoting
):
    texts = [*make_edge_case_texts(200), None, "1,looks like,2.5\n" * 1200, " plain "]
    rows = [(i, text, [1.5, None, float("nan")][i % 3]) for i, text in enumerate(texts)]
    for name, part in (("large", rows[2:]), ("small", rows[1:2]), ("packed", rows[:1])):
        opener, suffix = (gzip.open, ".gz") if name == "packed" else (open, "")
        with opener(tmp_path / f"{name} 1%.csv{suffix}", "wt", newline="") as file:
            csv_rows = [
                (i, text, "NaN" if score != score else score) for i, text, score in part
            ]
            writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
            writer.writerows([("id", "text", "score"), *csv_rows])
    assert_same_rows(
        collect_sorted_tuples(
            read_scored_csv(spark, str(tmp_path), SCHEMA, split_bytes)
        ),
        rows,
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("id,text,grade\n1,a,2\n", "header"),
        ("id,text,score\n1,a,2\nx,b,3\n", "MALFORMED"),
    ],
)
def test_split_csv_raises_on_wrong_header_or_malformed_record(
    spark, tmp_path, content, error
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=error):
        read_scored_csv(spark, str(tmp_path), SCHEMA, split_bytes=5).collect()


@pytest.mark.parametrize("split_bytes", [5, 64, 1 << 30])
def test_corpus_entries_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    texts = make_edge_case_texts(120)
    pairs = [list(pair) for pair in zip(texts, reversed(texts))]
    edge_cases = [
        None,
        [1, [2, 3]],
        {"a": 1, "b": 2},
        ["\\" * 9000 + '"', "x"],
        ["only"],
    ]
    corpus = {
        "train": pairs + edge_cases + pairs[:3],
        "empty": [],
        '"],': pairs[:1],
        "val": pairs[:40],
    }
    documents = [json.dumps(corpus, indent=1), json.dumps(corpus, ensure_ascii=False)]
    # The following documents are intentionally corrupted.
    small_corpus = {"val": [], "train": [*pairs[:4], 7], "x": pairs[4:6]}
    documents += corrupt_json(json.dumps(small_corpus, ensure_ascii=False), 120)
    documents += [
        '{"a": [["b", "c"],]}',
        '{"a": [,["b", "c"]]}',
        '{"a": {"b": 1, "c": 2}}',
        "[[1, 2]]",
    ]

    expected = []
    for file_no, document in enumerate(documents):
        (tmp_path / str(file_no)).write_text(document)
        parsed, row_nos = members(document), iter(range(10**6))
        if parsed is None or not all(
            isinstance(entries, list) for entries in parsed.values()
        ):
            expected.append((file_no, None, None, None, "unreadable_file", None, None))
            continue
        for split_name, entries in parsed.items():
            for entry_no, entry in enumerate(entries):
                fields = (None, "bad_entry", None, None)
                if isinstance(entry, list) and list(map(type, entry)) == [str, str]:
                    fields = (next(row_nos), None, *entry)
                expected.append((file_no, split_name, entry_no, *fields))

    entries = read_split_json(spark, str(tmp_path), split_bytes).selectExpr(
        *(
            "int(substring_index(path, '/', -1))",
            "split_name",
            "entry_no",
            "row_no",
            "problem",
        ),
        *(f"IF(problem IS NULL, {column}, NULL)" for column in ("intent", "target")),
    )
    assert_same_rows(collect_sorted_tuples(entries), expected)


def test_large_file_uses_all_cores_and_is_readable_without_range_reads(
    spark, tmp_path, monkeypatch
):
    text = "line\n" * 200
    (tmp_path / "a.csv").write_text("id,text,score\n" + f'1,"{text}",2\n' * 8000)
    splits_df = SplittableFiles(spark, str(tmp_path)).pieces(RecordSyntax(b"\n"))
    n_tasks = splits_df.selectExpr("spark_partition_id()").distinct().count()
    assert n_tasks >= min(spark.sparkContext.defaultParallelism, 32)

    monkeypatch.setattr(splits, "_is_reachable", lambda location: False)
    assert (
        read_scored_csv(spark, str(tmp_path), SCHEMA).filter("score = 2").count()
        == 8000
    )
