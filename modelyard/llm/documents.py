"""The document schema shared by the operators, and helpers for attaching results to input rows.

A documents table has an integer ``doc_id`` and a string ``text``. In every operator:

- Null text is treated as empty. Texts are never truncated.
- Rows with the same id and text are one document, and each row receives its result. Rows that
  share only the id are distinct documents, ordered by text checksum. Only n-gram counts, token
  pair counts and stored token streams treat each row independently.
- Null ids sort last.
- Other columns pass through, except that a result column overwrites a column of the same name.
- An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    translate,
    when,
)

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

KEY_COLUMNS = ("doc", "variant")
"""The non-null key columns that identify a document in intermediate tables."""

NULL_ID = (1 << 63) - 1
"""Sentinel for a null id in ``doc``. The sign of ``variant`` distinguishes it from a real id."""


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def words(column: Column) -> Column:
    return regexp_extract_all(column, lit(WORD), 0)


def count_words(column: Column) -> Column:
    return regexp_count(column, lit(WORD)).cast("long")


def lower_ascii(column: Column) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def key_columns() -> list[Column]:
    doc = coalesce(col("doc_id").cast("long"), lit(NULL_ID))
    checksum = crc32(text().cast("binary"))
    variant = (
        when(doc < NULL_ID, checksum - (1 << 31))
        .when(isnull("doc_id"), shiftright(checksum, 1))
        .otherwise(shiftright(checksum, 1) - (1 << 31))
    )
    return [doc.alias("doc"), variant.cast("int").alias("variant")]


def doc_id_from_key(key: Column) -> Column:
    """Recover the original ``doc_id`` from a struct of the key columns."""
    return when((key["doc"] < NULL_ID) | (key["variant"] < 0), key["doc"])


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the key, text and ``extra_columns``, dropping the rest to avoid name collisions."""
    return docs.select(*key_columns(), text().alias("text"), *extra_columns)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text()).alias("text")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_result_columns(df: DataFrame, results: Column) -> DataFrame:
    """Add each field of the ``results`` struct as a column, overwriting any of the same name."""
    struct_col = unique_column_name(df, "results")
    # Spark does not push filters through a generator, so they cannot re-evaluate the struct.
    exploded_df = df.withColumn(struct_col, explode(array(results)))
    fields = exploded_df.schema[struct_col].dataType.names
    return exploded_df.withColumns(
        {field: exploded_df[struct_col][field] for field in fields}
    ).drop(struct_col)


def join_document_results(
    docs: DataFrame, results_df: DataFrame, *, once: bool = False
) -> tuple[DataFrame, str]:
    """Left join ``docs`` to ``results_df``, which must have at most one row per document key.

    Returns the joined DataFrame and the name of the new struct column, which is null for unmatched
    rows. ``once`` deduplicates the output to one row per document.
    """
    result_col = unique_column_name(docs, "found")
    join_keys = [unique_column_name(docs, key) for key in KEY_COLUMNS]
    values = struct(
        *(column for column in results_df.columns if column not in KEY_COLUMNS)
    )
    right = results_df.select(*KEY_COLUMNS, values).toDF(*join_keys, result_col)
    left = docs.withColumns(dict(zip(join_keys, key_columns(), strict=True)))
    if once:
        tiebreaker = struct(
            *(f"`{c.replace('`', '``')}`" for c in docs.columns if c != "text")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(tiebreaker.cast("string"))
        )
        left = (
            left.withColumn(result_col, row_number)
            .filter(col(result_col) == 1)
            .drop(result_col)
        )
    return left.join(right, join_keys, "left").drop(*join_keys), result_col
