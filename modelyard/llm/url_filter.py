"""Filter pages by URL against allowlists and blocklists with many millions of rules.

Spark packs the rules into ``digest_array`` files, which each node fetches once and memory-maps.
Classification is then map-only: pages are not shuffled, so even a host with a third of all pages
causes no skew, and only the lookup keys and their digests leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.arrow import batch_udf, to_struct
from modelyard.llm import digest_array, documents
from modelyard.llm.digest_array import NOT_FOUND, DigestArray
from modelyard.llm.staging import stage_table
from modelyard.llm.text_arrays import byte_lengths
from modelyard.sources.files import Files
from modelyard.workspace import ship_package, new_work_folder

VERDICTS = ("allow", "block")

MAX_INDEX_BYTES = 16 << 30
"""Maximum size of the index files on each node's disk. A larger rule list raises an error."""

FILE_BYTES = 32 << 20

_ENTRY_BYTES = 17


@dataclass(frozen=True)
class RuleIndex:
    """Index files partitioned by ``digest % n_parts``, plus metadata for building lookup keys."""

    n_parts: int
    files: dict[int, str]
    path_lengths: tuple[int, ...]
    max_key_length: int

    def lookup(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        parts = digests.view(np.int64) % self.n_parts
        values = np.full(len(keys), NOT_FOUND, np.uint8)
        for part in self.files.keys() & set(parts.tolist()):
            mask = parts == part
            part_index = DigestArray(SparkFiles.get(self.files[part]))
            values[mask] = part_index.lookup(digests[mask], keys.filter(mask))
        return values


def build_rule_index(rules: DataFrame, file_bytes: int = FILE_BYTES) -> RuleIndex:
    """Build an index from ``host, path, verdict`` rules and distribute it to the executors.

    A null path is treated as empty and matches every URL on its host. Duplicate rules are merged,
    with block taking precedence. A missing host or a verdict other than allow or block is an error.
    """
    spark = rules.sparkSession
    ship_package(spark)
    host = documents.lower_ascii(col("host"))
    path = coalesce(col("path").cast("string"), lit(""))
    verdict_code = array_position(lit(list(VERDICTS)), col("verdict"))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z") & (verdict_code > 0)
    )
    entries = (
        rules.select(
            concat(host, path).alias("key"),
            when(is_valid, verdict_code).otherwise(len(VERDICTS) + 1).alias("value"),
            length(path).alias("path_length"),
        )
        .groupBy("key")
        .agg(F.max("value").alias("value"), F.max("path_length").alias("path_length"))
    )
    entries = stage_table(entries, "url-rules")
    n_bytes, max_verdict_code, path_lengths, max_key_length = entries.selectExpr(
        f"coalesce(sum({_ENTRY_BYTES} + octet_length(key)), 0)",
        "coalesce(max(value), 0)",
        "sort_array(collect_set(path_length))",
        "coalesce(max(octet_length(key)), 0)",
    ).first()
    if max_verdict_code > len(VERDICTS):
        raise ValueError(
            f"a rule needs a host, a path that starts with / and one of {VERDICTS}"
        )
    if n_bytes > MAX_INDEX_BYTES:
        raise ValueError(f"the rules take {n_bytes} bytes, more than {MAX_INDEX_BYTES}")
    n_parts = n_bytes // file_bytes + 1
    return RuleIndex(
        n_parts,
        _distribute_index_files(entries, n_parts),
        tuple(path_lengths),
        max_key_length,
    )


def _distribute_index_files(entries: DataFrame, n_parts: int) -> dict[int, str]:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            rows = pa.concat_batches(non_empty_batches)
            digests = np.asarray(rows["digest"]).view(np.uint64)
            content = digest_array.pack(digests, rows["key"], np.asarray(rows["value"]))
            yield pa.record_batch({"part": rows["part"][:1], "content": [content]})

    spark = entries.sparkSession
    folder = new_work_folder(spark, "url-index")
    parts = (
        entries.selectExpr(
            "*", "xxhash64(key) AS digest", f"int(pmod(digest, {n_parts})) AS part"
        )
        .repartitionById(n_parts, "part")
        .mapInArrow(pack_partition, "part int, content binary")
    )
    # Each file holds one value, which the text writer stores as raw bytes plus a trailing newline.
    parts.selectExpr("part", "string(content)").write.partitionBy("part").text(
        folder, "none"
    )
    files = {}
    for path in Files(spark).glob(folder, "part=*/part-*"):
        spark.sparkContext.addFile(path)
        *_, part_dir, file_name = path.split("/")
        files[int(part_dir.removeprefix("part="))] = file_name
    return files


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    url_str, pattern = coalesce(url.cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    host, path = (regexp_extract(url_str, pattern, group) for group in (1, 2))
    return documents.lower_ascii(host), path


def _keys(index: RuleIndex) -> Column:
    """Build the candidate rule keys for ``host`` and ``path``, longest host first."""

    def list_host_suffixes(host: Column) -> Column:
        n_labels = size(split(host, r"\."))
        return transform(sequence(-n_labels, lit(-1)), lambda n: _host_suffix(host, n))

    lengths = lit(list(index.path_lengths)).cast("array<int>")
    path_prefixes = transform(
        F.filter(lengths, lambda n: n <= length("path")), lambda n: left("path", n)
    )
    host_suffixes = documents.let(
        right("host", lit(index.max_key_length + 1)), list_host_suffixes
    )
    return flatten(
        transform(
            host_suffixes, lambda h: transform(path_prefixes, lambda p: concat(h, p))
        )
    )


def _host_suffix(host: Column, negated_count: Column) -> Column:
    return call_function("substring_index", host, lit("."), negated_count)


def _find_longest_matches(index: RuleIndex, probes: pa.ListArray) -> pa.Array:
    """Return the longest match among each row's ``key, digest`` probes. Ties go to the first."""
    keys, digests = probes.flatten().flatten()
    values = index.lookup(
        np.asarray(digests).view(np.uint64), keys.cast(pa.large_binary())
    )
    hits = np.flatnonzero(values != NOT_FOUND)
    hits = hits[np.argsort(-byte_lengths(keys)[hits], stable=True)]
    matched_rows, first_hits = np.unique(
        np.asarray(probes.value_parent_indices())[hits], return_index=True
    )
    best_hits = np.full(len(probes), -1)
    best_hits[matched_rows] = hits[first_hits]
    match_indices = pa.array(best_hits, mask=best_hits < 0)
    verdicts = pa.array([None, *VERDICTS]).take(pa.array(values).take(match_indices))
    return to_struct(rule=keys.take(match_indices), verdict=verdicts)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule in bytes wins, with ties broken by the longer host. If no rule matches, as for a
    null or malformed URL, the rule is null and the verdict is ``default``. Rows are classified
    independently, with no deduplication or length limit. Other columns pass through unless an
    output column of the same name overwrites them. Empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")

    def match_rules(probes: pa.Array) -> pa.Array:
        return _find_longest_matches(index, probes)

    host, path = split_url(col("url"))
    probes = transform(_keys(index), lambda key: struct(key, xxhash64(key)))
    probes_col = documents.unique_column_name(pages, "probes")
    df = pages.withColumns({"host": host, "path": path})
    # A Python UDF cannot consume a lambda's result directly, so route it through a generator.
    df = df.withColumn(probes_col, explode(array(probes)))
    matches = batch_udf(match_rules, "rule string, verdict string")(probes_col)
    df = documents.with_result_columns(df, matches).drop(probes_col)
    return df.withColumn("verdict", coalesce("verdict", lit(default)))
