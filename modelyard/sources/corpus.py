"""Readers and writers for text corpora and embedding tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.corpus import parse_pieces, parse_splits
from modelyard.sources.splits import SplittableFiles, RecordSyntax
from modelyard.sources.stored import StoredTable
from modelyard.sources.tables import read_parquet

_ENTRY_BOUNDARY_SYNTAX = RecordSyntax(
    b",", 2, opening=b"[{", closing=b"]}", has_backslash_escapes=True
)


def read_split_json(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the entries of all JSON corpus files under ``path``, in the ``parse_splits`` schema.

    Files larger than ``split_bytes`` are split and parsed in parallel.
    """
    file_columns = ("xxhash64(file_path) AS file_id", "file_path AS path")
    large_files = SplittableFiles(spark, path, split_bytes, recursiveFileLookup="true")
    small_files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(large_files.is_other())
    documents = small_files.select("_metadata.file_path", "value").selectExpr(
        *file_columns, "value AS body"
    )
    if not large_files.exist:
        return parse_splits(documents)
    file_splits = large_files.pieces(_ENTRY_BOUNDARY_SYNTAX).selectExpr(
        *file_columns, "start", "is_last", "text"
    )
    return parse_splits(documents).unionByName(parse_pieces(file_splits))


def synthetic_corpus(spark: SparkSession, n: int, label: str = "synt") -> DataFrame:
    """Generate a single-class corpus whose texts are the numbers 0 to ``n - 1``."""
    return spark.sql(
        "SELECT CAST(id AS STRING) AS intent, :label AS target FROM range(:n)",
        args={"label": label, "n": n},
    )


def write_embeddings(df: DataFrame, path: str, label: str = "") -> DataFrame:
    """Write an embedding table and return a DataFrame that reads it back.

    If the table at ``path`` was already written with the same ``label``, ``df`` is not recomputed.
    """
    return StoredTable(df.sparkSession, path).replace(df, label).read()


def read_embeddings(
    spark: SparkSession,
    path: str,
    column: str = "emb",
    key: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Read one vector column of an embedding table as ``id, vector, intent, target``.

    ``path`` is plain Parquet or a table from ``write_embeddings``. The columns of a composite key
    are concatenated with colons.
    """
    return select_embedding_columns(read_parquet(spark, path), column, key)


def select_embedding_columns(
    df: DataFrame, column: str, key: Sequence[str]
) -> DataFrame:
    id_expr = key[0] if len(key) == 1 else f"concat_ws(':', {', '.join(key)})"
    return df.selectExpr(f"{id_expr} AS id", f"{column} AS vector", "intent", "target")
