"""Parse corpus files: JSON objects that map split names to lists of ``[text, class]`` pairs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, when

from modelyard.functions.arrays import bind
from modelyard.functions.json import as_list, as_string, parse_json_object
from modelyard.operators.skew import broadcast_if_small
from modelyard.workspace import materialize


def parse_splits(files: DataFrame) -> DataFrame:
    """Parse ``file_id, path, body`` into one row per entry, or a single row for an unreadable file.

    Adds ``split_name``, ``entry_no`` (the index within the split), ``intent``, ``target`` and
    ``problem``, which is null for valid pairs. ``row_no`` indexes a file's valid pairs in file
    order. All indices are computed within the file's row, so no shuffle is needed.
    """
    splits_expr = bind(
        "lists",
        parse_json_object("body", "array<variant>"),
        "IF(exists(map_values(lists), list -> list IS NULL), NULL, map_entries(lists))",
    )
    entry_expr = bind(
        "members",
        as_list("entry"),
        f"""named_struct(
            'split_name', split.key,
            'entry_no', entry_no,
            'intent', IF(size(members) = 2, {as_string("get(members, 0)")}, NULL),
            'target', {as_string("get(members, 1)")})""",
    )
    parse_split = f"split -> transform(split.value, (entry, entry_no) -> {entry_expr})"
    is_valid = "e.intent IS NOT NULL AND e.target IS NOT NULL"
    valid_first = bind(
        "entries",
        f"flatten(transform({splits_expr}, {parse_split}))",
        f"concat(filter(entries, e -> {is_valid}), filter(entries, e -> NOT ({is_valid})))",
    )
    key = files.drop("body").columns
    rows = files.selectExpr(
        *key, f"posexplode(coalesce({valid_first}, array(NULL))) AS (place, e)"
    )
    problem_expr = (
        f"IF(e IS NULL, 'unreadable_file', IF({is_valid}, NULL, 'bad_entry'))"
    )
    return rows.selectExpr(
        *key,
        f"IF({is_valid}, place, NULL) AS row_no",
        "e.*",
        f"{problem_expr} AS problem",
    )


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Like ``parse_splits``, for files split at commas between entries; see ``SplittableFiles``.

    Each piece is wrapped into a standalone JSON document, with a sentinel pair at each boundary.
    The document is valid if and only if that part of the original file is. The closing sentinel's
    indices give the piece's entry and pair counts, and window functions over those recover each
    piece's split name and offsets.
    """
    sentinel = uuid.uuid4().hex
    prefix = when(
        col("start") > 0, f'{{"{sentinel}":[["{sentinel}","opening"],'
    ).otherwise("")
    suffix = when(~col("is_last"), f',["{sentinel}","closing"]]}}').otherwise("")
    documents = pieces.select(
        "file_id", "path", "start", concat(prefix, "text", suffix).alias("body")
    )
    entries = materialize(parse_splits(documents))

    window = "PARTITION BY file_id ORDER BY start"
    is_closing = f"intent = '{sentinel}' AND target = 'closing'"
    piece_offsets = (
        entries.filter(f"intent = '{sentinel}'")
        .groupBy("file_id", "start")
        .agg(
            expr(
                f"max(IF({is_closing}, struct(split_name, entry_no, row_no), NULL)) AS last"
            )
        )
        .selectExpr(
            *("file_id", "start", f"nullif(last.split_name, '{sentinel}') AS opened"),
            "last.entry_no - int(opened IS NULL) AS n_entries",
            "last.row_no - int(start > 0) AS n_pairs",
        )
        .selectExpr("*", f"count(opened) OVER ({window}) AS split_no")
        .selectExpr(
            *("file_id", "start", f"last(opened, true) OVER ({window}) AS open_split"),
            "sum(n_entries) OVER (PARTITION BY file_id, split_no ORDER BY start) AS n_entries",
            f"sum(n_pairs) OVER ({window}) AS n_pairs",
        )
        .selectExpr(
            *("file_id", "start"),
            *(
                f"lag({c}) OVER ({window}) AS {c}"
                for c in ("open_split", "n_entries", "n_pairs")
            ),
        )
    )
    unreadable = materialize(
        entries.filter("problem = 'unreadable_file'").drop("start").distinct()
    )
    is_continuation = f"split_name = '{sentinel}'"
    readable = (
        entries.filter(f"NOT intent <=> '{sentinel}'")
        .join(broadcast_if_small(unreadable.select("file_id")), "file_id", "left_anti")
        .join(
            broadcast_if_small(materialize(piece_offsets)), ["file_id", "start"], "left"
        )
        .withColumn("row_no", expr("int(row_no + coalesce(n_pairs - 1, 0))"))
        .withColumn(
            "entry_no", expr(f"int(entry_no + IF({is_continuation}, n_entries - 1, 0))")
        )
        .withColumn(
            "split_name", expr(f"IF({is_continuation}, open_split, split_name)")
        )
    )
    return readable.select(unreadable.columns).union(unreadable)
