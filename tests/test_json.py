"""Fuzz tests comparing the JSON operators with Python's parser on randomly corrupted input."""

from __future__ import annotations

import json
import random

import pyarrow as pa

from modelyard.operators.corpus import parse_splits
from modelyard.operators.requests import with_records
from tests.support import collect_by_key, collect_sorted_tuples


def corrupt_json(body: str, n: int = 4000) -> list[str]:
    rng, bodies = random.Random(0), []
    for _ in range(n):
        start = rng.randrange(len(body) + 1)
        inserted = rng.choice([*'[]{},:"\\ \t0.e-', "", "", "null", '""', "[]", "{}"])
        bodies.append(
            body[:start] + inserted + body[start + rng.choice([0, 1, 1, 2, 3, 10]) :]
        )
    return bodies


def members(body: str) -> dict | None:
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_splits_matches_python_parser(spark):
    bodies = corrupt_json(
        '{"val": [], "train": [["a", "b"], ["\\u00e9\\n", "c"], 7], "x": [["d", "e"]]}'
    )
    expected = [
        (file_id, name, entry_no, *entry)
        for file_id, splits in enumerate(map(members, bodies))
        if splits and all(isinstance(entries, list) for entries in splits.values())
        for name, entries in splits.items()
        for entry_no, entry in enumerate(entries)
        if isinstance(entry, list) and list(map(type, entry)) == [str, str]
    ]
    files = pa.table({"file_id": range(len(bodies)), "path": bodies, "body": bodies})
    pairs_df = parse_splits(spark.createDataFrame(files)).filter("problem IS NULL")
    columns = ("file_id", "split_name", "entry_no", "intent", "target")
    assert collect_sorted_tuples(pairs_df.select(*columns)) == sorted(expected)


def test_with_records_matches_python_parser(spark):
    bodies = corrupt_json(
        '{"dataframe_records": [{"a": 100, "note": "x"}, {"a": -5}, 3], "id": 1}'
    )

    def parse_expected_records(body: str) -> list | None:
        raw_records = (members(body) or {}).get("dataframe_records")
        if not isinstance(raw_records, list):
            return None
        values = [
            record.get("a") if isinstance(record, dict) else None
            for record in raw_records
        ]
        return [{"a": value if type(value) is int else None} for value in values]

    requests_df = spark.createDataFrame(pa.table({"body": sorted(set(bodies))}))
    for body, row in collect_by_key(
        with_records(requests_df, {"a": "bigint"}), "body"
    ).items():
        assert row["records"] == parse_expected_records(body), body
