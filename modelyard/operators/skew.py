"""Join and partitioning helpers for skewed keys, files and requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from modelyard.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
_SPLIT_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    rebalance: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits a hot
    key across tasks. Skew handling applies only if the join has its own shuffle on both sides and
    no downstream step relies on that partitioning. The table is therefore rebalanced to discard
    its partitioning, and the join uses temporary copies of the keys. Rebalancing costs a shuffle,
    so disable ``rebalance`` unless Spark knows the table to be partitioned by the join keys.
    """
    key_aliases = {column: f"_key_{column}" for column in on}
    left = rows.selectExpr(
        "*", *(f"{column} AS {alias}" for column, alias in key_aliases.items())
    )
    right = table.withColumnsRenamed(key_aliases)
    right = right.hint("rebalance") if rebalance else right
    return left.join(right, list(key_aliases.values()), how).drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys`` if it is small. Estimating its size costs an extra read.

    AQE would shuffle the large side of a join before finding out that the key table is small.
    Checking the size up front avoids that shuffle.
    """
    row_bytes_expr = " + ".join(
        f"16 + coalesce(octet_length(string({c})), 0)" for c in keys.columns
    )
    n_bytes = keys.selectExpr(f"sum({row_bytes_expr})").collect()[0][0] or 0
    return broadcast(keys) if n_bytes <= MAX_BROADCAST_BYTES else keys


def semi_join_on_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter the large table ``rows`` to those whose ``key`` is in ``keys_df``, which is read twice."""
    return rows.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")


def deduplicate_scan(scan: DataFrame, key: str) -> DataFrame:
    """Deduplicate a Parquet scan by ``key`` without shuffling its large columns.

    Only the key column and file metadata are read to find duplicate keys and pick a row for each.
    """
    with_row_id = scan.selectExpr(
        "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS _place"
    )
    key_stats = with_row_id.groupBy(key).agg(
        F.min("_place").alias("_first"), count("*").alias("_n")
    )
    duplicate_keys = broadcast_if_small(
        materialize(key_stats.filter("_n > 1").drop("_n"))
    )
    deduplicated = with_row_id.join(duplicate_keys, key, "left").filter(
        "coalesce(_first, _place) = _place"
    )
    return deduplicated.select(*scan.columns)


def deal_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` before a step whose cost or output far exceeds its input size.

    The partition count is fixed, because AQE would coalesce based on the small input alone.
    """
    spark = df.sparkSession
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _estimate_source_bytes(df) >> 20,
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *key
    )


def repartition_small_scan(
    scan: DataFrame, *, keep: bool = False, min_tasks: int = 1
) -> DataFrame:
    """Repartition a small scan across the cores before expensive per-row work.

    A scan's parallelism is limited by its number of row groups, however many cores are idle.
    ``keep`` materializes the result for jobs that make several passes. A scan that is large enough
    to use all cores is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimate_source_bytes(scan)
    n_partitions = max(min_tasks, min(cores, n_bytes // _MIN_TASK_BYTES))
    df = (
        scan.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < cores * _SPLIT_BYTES
        else scan
    )
    return materialize(df) if keep else df


def is_scan_balanced(scan: DataFrame) -> bool:
    """Return whether a scan has a split per core and no partition over twice the mean rows per core.

    Rows are counted because a large row group leaves other splits empty. Counting reads no columns.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if _estimate_source_bytes(scan) < cores * _MIN_SPLIT_BYTES:
        return False
    partition_counts = (
        scan.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.selectExpr(
        f"(max(count) * {cores} <= 2 * sum(count)) IS TRUE"
    ).first()[0]


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``'s first source from plan statistics, without running a job."""
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return int(str(source.stats().sizeInBytes()))
