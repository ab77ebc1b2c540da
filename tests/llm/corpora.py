"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.sources.tables import create_small_df

Texts = dict[int, str | None]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "nul\x00 bytes\x00\x00 stay\x00",
    "no\xa0break\u2003wide\x85next\x1cseparator",
    "Ünï 中文字 😀😀 e\u0301 ΑΣ İı",
    "it's we'll they've I'd 'tis ''s 'S  \n\n x's 12ab ٣٤ ½",
    "\n\nline\nline\r\n \n \nline\n",
    "a" * 3000,
    "ab " * 700,
]


def with_edge_case_texts(texts: list[str]) -> Texts:
    return {3 * i - 7: text for i, text in enumerate(EDGE_CASE_TEXTS + texts)}


def table(spark: SparkSession, rows: Texts | list[tuple]) -> DataFrame:
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


CONFLICTING_COLUMNS = (
    *(
        "doc",
        "variant",
        "_doc",
        "_VARIANT",
        "_found",
        "_results",
        "a.b",
        "words",
        "start",
    ),
    *(
        "shard",
        "node",
        "size",
        "kept",
        "spans",
        "n_words",
        "ids",
        "terms",
        "rule",
        "leaves",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' temporary and output columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    } == {"mine"}
