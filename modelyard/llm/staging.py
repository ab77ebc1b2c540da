"""Helpers for staging intermediate tables between the passes of an operator."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from modelyard.operators.skew import MAX_BROADCAST_BYTES
from modelyard.workspace import new_work_folder


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back to truncate its lineage.

    Unlike a checkpoint, the table is compressed and supports column pruning in later passes.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def row_position(df: DataFrame) -> Column:
    """Return a ``(file, row)`` struct that sorts scanned rows in the order they were written.

    Rows without file metadata fall back to their current partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_name, row_index = metadata["file_name"], metadata["row_index"]
    except AnalysisException:
        file_name, row_index = lit(""), monotonically_increasing_id()
    part_number = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("int")
    return struct(part_number.alias("file"), row_index.alias("row"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width keys if it is small enough. Triggers a count.

    Adaptive query execution would only switch to a broadcast join after shuffling the large side.
    """
    row_bytes = 48 + 8 * len(keys.columns)
    return broadcast(keys) if keys.count() * row_bytes <= MAX_BROADCAST_BYTES else keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
