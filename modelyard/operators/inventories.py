"""Compare large, nearly identical sets of object names using Merkle trees (Merkle, 1987).

An *inventory* stores the distinct names of one or more holders. Each name is hashed into one
*range* per *level*, and each level has sixteen times as many ranges as its parent level. Every
range has a digest of its names. A comparison descends only into ranges whose digests differ, so
shuffle size scales with the number of differences. An inventory is built once and reused until its
source changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from modelyard.operators.skew import broadcast_if_small
from modelyard.sources.stored import StoredTable
from modelyard.workspace import materialize

HASH_BITS_PER_LEVEL = 4
HASHES_PER_LEAF = 16
"""The leaf level is the first whose ranges hold at most this many names on average."""


def _hash_range_expr(level: int) -> str:
    return f"shiftrightunsigned(xxhash64(object_hash), {64 - HASH_BITS_PER_LEVEL * level}) AS range"


class Inventory:
    """A persisted Merkle tree. ``names`` stores the row ``count`` per ``holder, object_hash``."""

    def __init__(self, spark: SparkSession, path: str):
        self.names = StoredTable(spark, f"{path}/names")
        self.digests = StoredTable(spark, f"{path}/digests", cluster_by="level")

    def refresh(self, listing: DataFrame, label: str = "") -> Inventory:
        """Rebuild from ``holder, object_hash`` rows, unless already built for this ``label``."""
        if self.digests.holds(label) and self.names.holds(label):
            return self
        names = self.names.replace(
            listing.groupBy("holder", "object_hash").count(), label
        ).read()
        max_names = names.groupBy("holder").count().agg(F.max("count")).first()[0] or 0
        depth = max(
            -(-(max_names // HASHES_PER_LEAF).bit_length() // HASH_BITS_PER_LEVEL), 1
        )
        hash_exprs = (
            "xxhash64(1, object_hash) AS high",
            "xxhash64(2, object_hash) AS low",
        )
        xor_aggs = expr("bit_xor(high) AS high"), expr("bit_xor(low) AS low")
        digests = (
            names.selectExpr("holder", _hash_range_expr(depth), *hash_exprs)
            .groupBy("holder", "range")
            .agg(*xor_aggs)
            .selectExpr("*", f"explode(sequence(1, {depth})) AS level")
            .withColumn(
                "range",
                expr(f"shiftright(range, {HASH_BITS_PER_LEVEL} * ({depth} - level))"),
            )
            .groupBy("holder", "level", "range")
            .agg(*xor_aggs)
        )
        self.digests.replace(digests, label)
        return self

    def depth(self) -> int:
        return self.digests.read().agg(F.max("level")).first()[0] or 1

    def digests_at(self, level: int) -> DataFrame:
        return self.digests.read_cluster(level).selectExpr(
            "holder", "range", "struct(high, low) value"
        )

    def names_at(self, level: int) -> DataFrame:
        return self.names.read().selectExpr(
            "holder", _hash_range_expr(level), "object_hash", "count AS value"
        )


def _full_join_in_ranges(
    required: DataFrame, stored: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Filter both sides to the given ``holder, range`` pairs first, then full outer join them."""
    range_filter = broadcast_if_small(ranges)
    left = (
        required.drop("holder")
        .join(range_filter, "range")
        .withColumnRenamed("value", "needed")
    )
    right = stored.join(range_filter, ["holder", "range"]).withColumnRenamed(
        "value", "held"
    )
    return left.join(right, stored.drop("value").columns, "full")


def reconcile_inventories(required: Inventory, stores: Inventory) -> DataFrame:
    """Compare one holder's ``required`` names with all ``stores``, like ``reconcile_objects``."""
    depth = min(required.depth(), stores.depth())
    mismatched = stores.digests_at(1).selectExpr("holder", "0L AS range").distinct()
    children = f"sequence(range << {HASH_BITS_PER_LEVEL}, (range + 1 << {HASH_BITS_PER_LEVEL}) - 1)"
    for level in range(1, depth + 1):
        ranges = mismatched.selectExpr("holder", f"explode({children}) AS range")
        joined = _full_join_in_ranges(
            required.digests_at(level), stores.digests_at(level), ranges
        )
        mismatched = materialize(
            joined.filter("NOT needed <=> held").select("holder", "range")
        )

    joined = _full_join_in_ranges(
        required.names_at(depth), stores.names_at(depth), mismatched
    )
    return joined.filter("needed IS NULL OR held IS NULL").selectExpr(
        "holder AS store_name",
        "object_hash",
        "IF(held IS NULL, 'missing', 'unreferenced') AS problem",
        "coalesce(needed, 0L) AS n_files",
    )
