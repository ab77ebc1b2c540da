"""Ranking and running aggregates that scale to groups of any size.

A standard window sorts each group in a single task. These operators split a group into bounded
chunks, process the chunks in parallel and exchange only per-chunk totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, struct

from modelyard.operators.skew import lookup
from modelyard.workspace import materialize

BLOCK_BITS = 16
"""``with_running_aggregates`` sorts at most 2**BLOCK_BITS consecutive sequence values together."""

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a task writes at most ``k`` rows per group.
    """
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order_by)}"
    return df.withColumn(rank_col, expr(f"row_number() OVER ({window})")).filter(
        f"{rank_col} <= {k}"
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row index per group. ``order_by`` columns must have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. If ``size`` is given, a column of that name holds the group's row count.
    """
    sort_keys = [*by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    sorted_df = materialize(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_slot, {_ROW_BITS}))"
    counts = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    offset = f"array({', '.join(f'{n}L' for n in offsets)})[{partition_id}]"
    indexed = sorted_df.withColumn(
        name, expr(f"{offset} + _slot % {1 << _ROW_BITS}")
    ).drop("_slot")

    if by:
        indexed = indexed.withColumn("_group", struct(*by))
        groups = indexed.groupBy("_group").agg(
            F.min(name).alias("_first"), count("*").alias("_n")
        )
        indexed = lookup(indexed, groups, ["_group"]).withColumn(
            name, expr(f"{name} - _first")
        )
    else:
        indexed = indexed.withColumn("_n", expr(f"{offsets[-1]}L"))
    return indexed.selectExpr(*df.columns, name, *([f"_n AS {size}"] if size else []))


def with_running_aggregates(
    df: DataFrame, by: Sequence[str], sequence_col: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, ordered by ``sequence_col``.

    ``sequence_col`` is an integer that is unique within its group, such as a step, epoch or
    version. Each keyword adds a column from ``(function, expression)``, where the function is
    ``sum``, ``min`` or ``max``. The current row is excluded, so a group's first row gets null.

    The sequence is split into blocks. The aggregate of all earlier blocks is prepended to each
    block as one extra row, so a window over that block alone gives the full result.
    """
    if any(
        function not in ("sum", "min", "max") for function, _ in aggregates.values()
    ):
        raise ValueError("only sum, min and max can be carried from block to block")

    def build_window_exprs(partition_by: str, order_by: str) -> list[str]:
        window = f"""PARTITION BY {partition_by} ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
        return [
            f"{f}({name}) OVER ({window}) AS {name}"
            for name, (f, _) in aggregates.items()
        ]

    group_keys = ", ".join(by)
    rows = df.selectExpr(
        "*",
        f"bigint({sequence_col}) AS _counter",
        f"shiftright(bigint({sequence_col}), {BLOCK_BITS}) AS _block",
        *(f"{value} AS {name}" for name, (_, value) in aggregates.items()),
    )
    block_totals = rows.groupBy(*by, "_block").agg(
        *(expr(f"{f}({name}) AS {name}") for name, (f, _) in aggregates.items())
    )
    prefix_totals = block_totals.selectExpr(
        *by, "_block", *build_window_exprs(group_keys, "_block")
    )
    return (
        rows.unionByName(prefix_totals, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_counter",
            *build_window_exprs(f"{group_keys}, _block", "_counter NULLS FIRST"),
        )
        .filter("_counter IS NOT NULL")
        .drop("_counter")
    )
