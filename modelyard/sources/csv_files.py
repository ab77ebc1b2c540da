"""Lossless reading and writing of text and numbers as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    lower,
    posexplode,
    raise_error,
    regexp_extract_all,
    translate,
    when,
)
from pyspark.sql.types import StructType

from modelyard.operators.skew import repartition_small_scan
from modelyard.sources.splits import SplittableFiles, RecordSyntax
from modelyard.sources.stored import FileFormat, StoredTable

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))++'
_FIELD_OPTIONS = {"escape": '"'}
_DIALECT_OPTIONS = _FIELD_OPTIONS | {"header": "true", "encoding": "UTF-8"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false"}

NUMBERS_CSV = FileFormat("csv", _DIALECT_OPTIONS | _STRICT_OPTIONS, _DIALECT_OPTIONS)
"""One record per line, so Spark can split a large file across tasks."""

TEXT_CSV = FileFormat(
    "csv",
    # An explicit lineSep stops the parser from normalizing line endings inside a field.
    _DIALECT_OPTIONS
    | _KEEP_WHITESPACE_OPTIONS
    | _STRICT_OPTIONS
    | {"multiLine": "true", "lineSep": "\n"},
    _DIALECT_OPTIONS
    | _KEEP_WHITESPACE_OPTIONS
    | {"quoteAll": "true", "maxRecordsPerFile": "50000"},
)
"""Allows multi-line fields. Spark cannot split such files, so the writer caps records per file."""


def read_scored_csv(
    spark: SparkSession, path: str, schema: str, split_bytes: int | None = None
) -> DataFrame:
    """Read CSV files of multi-line texts and scores, failing on a bad header or malformed record.

    The line ending (LF or CRLF) is detected from the first header. Empty strings are read as null.
    Files larger than ``split_bytes`` are read in parallel, which requires RFC 4180 quoting.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    df = spark.read.options(**TEXT_CSV.read_options).csv(
        path, schema=schema, lineSep=line_sep
    )
    large_files = SplittableFiles(spark, path, split_bytes)
    if not large_files.exist:
        return df
    parsed = _parse_splits(
        large_files.pieces(RecordSyntax(b"\n")), StructType.fromDDL(schema)
    )
    return df.filter(large_files.is_other()).select(parsed.columns).union(parsed)


def _parse_splits(splits: DataFrame, schema: StructType) -> DataFrame:
    text = coalesce("text", raise_error("a quote is never closed"))
    exploded = posexplode(regexp_extract_all(text, lit(_RECORD_PATTERN), 0))
    records = splits.select("start", exploded.alias("no", "record"))
    is_header_mismatch = (
        lower(translate("record", '"\ufeff', "")) != ",".join(schema.names).lower()
    )
    is_data = when((col("start") > 0) | (col("no") > 0), True)
    is_data = is_data.when(
        is_header_mismatch, raise_error("the CSV header does not match the schema")
    )
    row = from_csv(
        "record",
        schema.toDDL(),
        _FIELD_OPTIONS | _KEEP_WHITESPACE_OPTIONS | {"mode": "FAILFAST"},
    )
    # Using a generator (inline) stops Spark from re-parsing the record for every field.
    return records.filter(is_data).select(inline(array(row)))


def write_scored_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as multiple CSV files and return a DataFrame that reads them back."""
    table = StoredTable(df.sparkSession, path, file_format=TEXT_CSV)
    return table.replace(repartition_small_scan(df, min_tasks=4)).read()
