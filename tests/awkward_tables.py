"""Input tables with edge-case rows. All texts, requests and corrupt files here are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
MAX_LONG = 2**63 - 1
START = datetime(2024, 3, 10, 1, 59, 59)

TEXTS = [
    "",
    "   ",
    "\t\r\n",
    '"',
    '""',
    'say "hi", \\ then \\" leave',
    "ends with a backslash\\",
    "first\r\nsecond\rthird\nfourth\r",
    "\nleading line",
    "#comment",
    "null",
    "NaN",
    "﻿marked",
    "no break and\x0bvertical\x0cfeed",
    "nul\x00inside",
    "[PAD] [CLS] ##a a##b",
    "a" * 100 + " " + "a" * 101,
    "я" * 100,
    "emoji 🙂 é é",
    " padded  ",
    "ke na " * 700,
]


def _essays() -> list[tuple]:
    graded = [
        (-1 - i, text, 1.0, 5.0, 2.5, 3.0, 3.5, 4.0)
        for i, text in enumerate(TEXTS + TEXTS)
    ]
    return [
        *graded,
        (MAX_LONG, "huge id", 3.0, 3.0, 3.0, 3.0, 3.0, 3.0),
        (-100, None, None, None, None, None, None, None),
        (-101, "odd scores", NAN, INF, -INF, 0.5, 5.5, 3.25),
        (
            -102,
            "close scores",
            1.0000000000000002,
            4.999999999999999,
            -0.0,
            1e-300,
            1e300,
            3.0,
        ),
        (-103, "off the grid", 1.25, 2.0, 3.0, 4.0, 5.0, 1.0),
    ]


def _intent_files() -> list[tuple]:
    bodies = [
        None,
        "",
        "null",
        "{}",
        "[]",
        '"text"',
        '{"z": [["last", "c"]], "a": [["first", "c"]], "": [["", ""]], "a.b": [["dot", "c"]]}',
        '{"train": [["ok", "c"]], "val": null}',
        '{"train": [["ok", "c"]], "val": "[]"}',
        '{"train": [["ok", "c"]], "val": {"x": []}}',
        '{"version": 2, "train": [["ok", "c"]]}',
        '{"note": "", "train": [["ok", "c"]], "done": true}',
        '{"train": [["ok", "c"], [bare, "c"]], "val": []}',
        '{"train": [["ok", "c"]]} trailing',
        '{"train": [["ok", "c"]]}]',
        '{"train": [["ok", "c"]]}, {"val": []}',
        '{"train": [["ok", "c"]]}{"val": []}',
        '[{"train": [["ok", "c"]]}]',
        "{'train': [['single', 'quotes']]}",
        '{"train": [["cut", "off"], ["he',
        ' \n{"t": [null, [], ["one"], [1, "c"], ["n", 2], [true, "c"], ["a", null],'
        ' "ab", 7, {"a": "b"}, [["x"], "c"], ["a", "b", "c"],'
        ' "[\\"x\\", \\"y\\"]", ["kept", "c"], ["kept", "c"]]}\t ',
        json.dumps({"odd": [[text, "odd"] for text in TEXTS]}),
        json.dumps({"odd": [[text, "other"] for text in TEXTS]}, ensure_ascii=False),
    ]
    ids = [(-1) ** i * (i + 1) * 10**15 for i in range(len(bodies))]
    return [(i, f"odd/{i}.json", body) for i, body in zip(ids, bodies, strict=True)]


def _intent_vectors() -> list[tuple]:
    rng = random.Random(1)
    base_vector = [rng.gauss(0, 0.1) for _ in range(128)]
    vectors = [
        None,
        [],
        [0.0] * 128,
        [-0.0] * 128,
        base_vector[:127],
        [*base_vector, 0.1],
        *([invalid, *base_vector[1:]] for invalid in (None, NAN, INF, -INF)),
        [x * 1e30 for x in base_vector[::-1]],
        [x * 1e-30 for x in base_vector[1:] + base_vector[:1]],
        [65519.0, 65520.0, 6e-8, 2e-8, 1 + 2**-11, 1 + 3 * 2**-11, *base_vector[6:]],
        [-x for x in base_vector],
        *([x * 2.0**power for x in base_vector] for power in range(-3, 4)),
        *[base_vector] * 50,
    ]
    targets = ["hot", None, "Hot", "", "é", "\U0001f642", "￮"]
    texts = [*TEXTS, None]
    return [
        (-(i**7) - 1, vector, texts[i % len(texts)], targets[i % len(targets)])
        for i, vector in enumerate(vectors)
    ]


def _serving_requests() -> list[tuple]:
    records = [
        f'{{"a": {MAX_LONG}, "b": 1}}',
        f'{{"a": {MAX_LONG}, "b": -1}}',
        f'{{"a": {-MAX_LONG - 1}, "b": 0}}',
        f'{{"a": {-MAX_LONG - 1}, "b": -1}}',
        f'{{"a": {MAX_LONG + 1}, "b": -5}}',
        '{"a": 1.0, "b": 1}',
        '{"a": 1e2, "b": 1}',
        '{"a": "1", "b": 1}',
        '{"a": true, "b": [1]}',
        '{"A": 1, "b": 2}',
        '{"b": 2, "x": {"a": 9}, "a": -0}',
        '"{\\"a\\": 1, \\"b\\": 2}"',
        "[1, 2]",
        "null",
        "{}",
    ]
    bodies = [
        None,
        "",
        "{}",
        '{"dataframe_records": []}',
        '{"dataframe_records": null}',
        '{"dataframe_records": "[]"}',
        '{"dataframe_records": {"a": 1, "b": 2}}',
        '{"Dataframe_Records": []}',
        '[{"dataframe_records": []}]',
        '{"dataframe_records": [{"a": 1, "b": 2}]} x',
        '{"dataframe_records": [null]}',
        f'{{"id": 1, "dataframe_records": [{", ".join(records)}]}}',
    ]
    text_batches = [
        None,
        [],
        [b""],
        [b"ok", None],
        *(
            [b"ok", invalid_utf8]
            for invalid_utf8 in (
                b"\xff",
                b"\xc0\xaf",
                b"\xed\xa0\x80",
                b"\xf4\x90\x80\x80",
                b"\xd0",
            )
        ),
        [text.encode() for text in TEXTS + TEXTS[:3]],
        [f"ke {i}".encode() for i in range(300)],
    ]
    payloads = [("invocations", body, None) for body in bodies]
    payloads += [
        (name, None, texts) for name in ("embed", "tokenize") for texts in text_batches
    ]
    payloads += [(name, "{}", [b"x"]) for name in (None, "", "Embed")]
    rows = [
        (-1 - i, START + timedelta(minutes=7 * i), *p) for i, p in enumerate(payloads)
    ]
    return [
        *rows,
        *rows[::2],
        (-999, datetime(1969, 12, 31, 23, 30), "embed", None, [b"old"]),
    ]


def _tensor_dumps() -> list[tuple]:
    ids = [2, 9, 3] + [0] * 13
    mask = [1, 1, 1] + [0] * 13
    items = [
        (ids, mask),
        ([None, *ids[1:]], mask),
        ([*ids[:-1], -1], mask),
        ([*ids[:-1], 10**6], mask),
        (ids, [0] * 16),
        (ids, [2, *mask[1:]]),
        (ids, [None, *mask[1:]]),
        (ids, mask[::-1]),
    ]
    all_ids, all_masks = (
        [x for item in items for x in item[index]] for index in (0, 1)
    )
    original_embeddings = [INF, -INF, NAN, None, 1.0, 1.0, INF, 3e38, *[0.5] * 760]
    exported_embeddings = [
        INF,
        INF,
        NAN,
        None,
        1.000015,
        1.00003,
        1.0,
        -3e38,
        *[0.5] * 760,
    ]
    hidden_states = [0.25] * 32 + [NAN] * 480 + [None] + [0.5] * 511 + [INF] * 512
    rows = [
        (-1, "original", "INPUT_IDS", "INT64", [8, 16], all_ids, None),
        (-1, "original", "ATTENTION_MASK", None, [8, 16], all_masks, [1.0]),
        (-1, "original", "EMBEDDINGS", "FP32", [8, 96], None, original_embeddings),
        (-1, "exported", "EMBEDDINGS", "FP32", [8, 96], None, exported_embeddings),
        (-1, "exported", "INPUT_IDS", "INT64", [8, 16], all_ids[:-3], None),
        (-1, "exported", "ATTENTION_MASK", "INT64", [8, 16], None, None),
        (-1, "original", "HIDDEN_STATES", "FP32", [3, 16, 32], None, hidden_states),
        (-2, "original", "INPUT_IDS", "INT64", [1, 16], [2**31, *ids[1:]], None),
        (-2, "original", "ATTENTION_MASK", "INT64", [2, 16], mask * 2, None),
        (
            -2,
            "exported",
            "INPUT_IDS",
            "INT64",
            [1, 16],
            [-(2**31), 2**31 - 1, *ids[2:]],
            None,
        ),
        (-2, "fp16", "INPUT_IDS", "INT64", [2**31 - 1, 16], ids, None),
        (-2, "fp16", "ATTENTION_MASK", "INT32", [None, 16], mask, None),
        (-2, "fp16", "EMBEDDINGS", "FP32", [], None, []),
        (-2, "fp16", "HIDDEN_STATES", "FP32", [1, 16], None, [0.0] * 512),
        (-2, "fp16", "CLASS_PROBS", "FP32", None, None, None),
        (-2, "original", "EMBEDDINGS", "FP32", [-1, 96], None, None),
        (-2, "original", "Embeddings", "FP32", [1, 96], None, [0.0] * 96),
        (
            -3,
            "original",
            "CLASS_PROBS",
            "FP32",
            [3, 10],
            None,
            [1.0] * 10 + [NAN] * 10 + [-0.0, 0.0] * 5,
        ),
        (-3, "int8", "CLASS_PROBS", "FP32", [17, 10], None, [1.0] * 170),
        (-3, "exported", "CLASS_PROBS", "FP32", [1, 10], None, [0.0] * 9 + [1.0]),
    ]
    for backend in ("original", "exported"):
        rows += [
            (-4, backend, name, "INT64", [0, 16], [], None)
            for name in ("INPUT_IDS", "ATTENTION_MASK")
        ]
        rows += [(-4, backend, "EMBEDDINGS", "FP32", [0, 96], None, [])]
    return rows + rows[::2]


def _train_runs() -> list[tuple]:
    def make_checkpoint(
        epoch: int | None, first_param: float | None, n_params: int = 198
    ) -> dict:
        return {
            "epoch": epoch,
            "params": [first_param] + [0.01 * (i % 7) for i in range(n_params - 1)],
        }

    checkpoints = [
        make_checkpoint(2, 0.1),
        None,
        make_checkpoint(None, 0.2),
        make_checkpoint(70_000, 0.3),
        make_checkpoint(2, 0.4),
        make_checkpoint(2, NAN),
        make_checkpoint(-1, 0.5),
        make_checkpoint(3, None),
        make_checkpoint(4, 0.6, 197),
        {"epoch": 5, "params": None},
        make_checkpoint(0, 0.7),
    ]
    return [
        (-1, "a/b=c %20", START, 0.1, 0.5, 8, "cosine", 0, 4, checkpoints),
        (-2, "", START, 0.1, NAN, None, "linear", 2, 4, []),
        (-3, None, START, NAN, -0.0, 8, "linear", 2, 4, None),
        (-4, "Baseline", START, NAN, 0.0, 8, "linear", 4, 4, [None]),
        (
            -5,
            "007",
            START,
            None,
            None,
            None,
            None,
            None,
            None,
            [make_checkpoint(1, 1.0)],
        ),
        (-6, "007", START, 0.1, 0.5, 8, "cosine", 1, MAX_LONG, None),
        (-7, "007", START, 0.1, 0.5, 8, "Cosine", 1, 5, None),
    ]


def _metric_logs() -> list[tuple]:
    def timestamp(offset: int) -> datetime:
        return START + timedelta(hours=13 * offset)

    epochs = [-70_000, -1, 0, 1, 65_535, 65_536, 65_537, 200_000, 2**31 - 1]
    losses = [0.9, 0.70005, 0.70005, 0.8, 0.6, 0.6, 0.65, 0.61, 0.00005]
    rows = [
        (run_id, "val_loss", epoch, step, loss, 3, timestamp(step))
        for run_id in (-1, -5, -6, -99)
        for step, (epoch, loss) in enumerate(zip(epochs, losses, strict=True))
    ]
    steps = [-(2**63), -65_537, -1, 0, 65_535, 65_536, 2**40, MAX_LONG]
    rows += [
        (-1, "train_loss", i % 2, step, i / 4, 8, timestamp(0))
        for i, step in enumerate(steps)
    ]
    rows += [
        (run_id, "lr", None, s, 0.05, None, timestamp(0))
        for run_id in (-1, -2, -3, -6)
        for s in range(-1, 6)
    ]
    rows += [
        (-1, "train_loss", 3, 5, NAN, 8, timestamp(0)),
        (-1, "train_loss", 1, 6, -INF, 8, timestamp(0)),
        (-1, "train_loss", 0, 2, INF, 8, timestamp(0)),
        (-1, "train_loss", 0, 2, None, None, timestamp(1)),
        (-2, "train_loss", None, 0, NAN, 8, timestamp(0)),
        (-2, "val_loss", 0, 0, 0.1, 8, timestamp(0)),
        (-2, "val_loss", 0, 0, NAN, 8, timestamp(3)),
        (-3, "val_loss", 0, 0, 0.1, 8, timestamp(0)),
        (-3, "val_loss", 1, 0, 0.4, 8, timestamp(2)),
        (-3, "val_loss", 1, 1, 0.2, 2**31 - 1, timestamp(0)),
        (-3, "val_loss", 2, 2, 0.01, 0, timestamp(0)),
        (-3, "val_loss", 2, 3, 0.01, -4, timestamp(0)),
        (-3, "val_loss", None, 4, 0.01, 8, timestamp(0)),
        (-4, "val_loss", 7, 0, -1234567.12345, 1, timestamp(0)),
        (-4, "Val_Loss", 0, 0, 0.5, 1, timestamp(0)),
        (-4, "grad_norm", 0, 0, 1.0, None, timestamp(0)),
        (-4, "grad_norm", 0, 1, 5e-324, None, timestamp(0)),
        (-4, "grad_norm", 0, 2, INF, None, timestamp(0)),
        (-4, "lr", None, 9, None, None, timestamp(0)),
        (-99, "train_loss", 4, 0, INF, 8, timestamp(0)),
    ]
    return rows + rows[::3]


def _essay_predictions() -> list[tuple]:
    rng = random.Random(2)

    def random_scores() -> list[float]:
        return [rng.uniform(0, 6) for _ in range(6)]

    labels = [1.0, 5.0, 2.5, 3.0, 3.5, 4.0]
    rows = [
        (-1, epoch, -essay_id, 0, random_scores())
        for epoch in (-2, 0, 5, 9)
        for essay_id in range(1, 17 + epoch)
    ]
    rows += [(-2, 0, -1, 0, random_scores()), (-2, 1, -2, 0, random_scores())]
    rows += [
        (-3, 0, -1, 0, labels),
        (-3, 1, -1, 0, random_scores()),
        (-4, 0, -103, 0, random_scores()),
    ]
    rows += [(-5, epoch, -1, 0, random_scores()) for epoch in range(3)]
    rows += [(-6, epoch, -1, 0, [3.0] * 6) for epoch in range(3)]
    invalid_scores = [
        None,
        [],
        labels[:5],
        [*labels, 1.0],
        *([x, *labels[1:]] for x in (None, NAN, INF)),
    ]
    rows += [
        (-1, 20, -1 - i, view, scores)
        for i, scores in enumerate(invalid_scores)
        for view in (0, 1)
    ]
    rows += [
        (-1, 21, essay_id, 0, random_scores()) for essay_id in (-100, -101, -12345)
    ]
    rows += [(-1, 22, -1, view, random_scores()) for view in (-1, 1, 2)]
    return rows + rows[::2]


_CONTENTS = {
    "a": b"alpha",
    "b": b"beta",
    "e": b"",
    "g": b"gamma",
    "d": b"delta",
    "z": b"\x00",
}


def _dataset_files() -> list[tuple]:
    versions = [-(2**31), -1, 3, 65_535, 65_536, 2**31 - 1]
    history_by_path = {
        "same": "aaaaaa",
        "Same": "ab-baa",
        "back": "e--e-e",
        "gone": "zzz---",
        "late": "-----g",
        "": "ababdd",
    }
    rows = [
        ("odd", version, path, _CONTENTS[content_key], None)
        for path, history in history_by_path.items()
        for version, content_key in zip(versions, history, strict=True)
        if content_key != "-"
    ]
    rows += [("Odd", 1, "only", b"beta", START)]
    rows += [("quiet", version, "x", b"alpha", START) for version in (1, 2, 3)]
    return rows + [
        ("shrinks", version, path, b"", START)
        for version, path in ((1, "x"), (1, "y"), (2, "x"))
    ]


def _store_objects() -> list[tuple]:
    digests = {
        key: hashlib.md5(content).hexdigest() for key, content in _CONTENTS.items()
    }
    rows = [
        (digests["a"], "cache", b"alpha", None),
        (digests["b"], "cache", b"bet", None),
        (digests["b"], "remote", b"beta", None),
        (digests["b"], "Archive", b"beta", None),
        (digests["g"], "cache", None, None),
        (digests["d"], "remote", None, None),
        (digests["d"].upper(), "cache", b"delta", None),
        (digests["z"], "cache", b"\x00", None),
        ("", "", b"", None),
    ]
    return rows + rows


def make_raw_video(
    width: int, height: int, fps_num: int, fps_den: int, n_frames: float
) -> bytes:
    pixels = random.Random(n_frames).randbytes(int(n_frames * width * height * 3))
    return struct.pack(">4s4H", b"RGB8", width, height, fps_num, fps_den) + pixels


def _videos() -> list[tuple]:
    contents = [
        None,
        b"",
        make_raw_video(2, 2, 1, 1, 0)[:11],
        make_raw_video(2, 2, 1, 1, 0),
        b"rgb8" + make_raw_video(2, 2, 1, 1, 3)[4:],
        *(
            make_raw_video(*header, 3)
            for header in ((0, 2, 1, 1), (2, 0, 1, 1), (2, 2, 0, 1), (2, 2, 1, 0))
        ),
        make_raw_video(65535, 65535, 65535, 65535, 0) + b"x" * 100,
        make_raw_video(1, 1, 30000, 1001, 300.5),
        make_raw_video(1, 1, 49, 10, 49),
        make_raw_video(3, 2, 1, 2, 9),
        make_raw_video(1, 1, 1, 65535, 40_000 / 100),
        make_raw_video(2, 3, 25, 1, 24),
        make_raw_video(5, 1, 1, 1, 7),
        make_raw_video(150, 120, 3, 2, 4),
    ]
    rows = [(f"odd/{i} ü.rgb8", content) for i, content in enumerate(contents)]
    return rows + rows[::2]


def _lineitem() -> list[dict]:
    pairs = [
        (None, 1.0),
        (NAN, 1.0),
        (INF, -INF),
        (INF, 1.0),
        (1.0, None),
        (0.1, 0.2),
        (0.1, 0.2),
    ]
    return [
        {"l_orderkey": -1 - min(i, 5), "l_quantity": quantity, "l_tax": tax}
        for i, (quantity, tax) in enumerate(pairs)
    ]


EDGE_CASE_ROWS = {
    "model_registry": list,
    "essays": _essays,
    "intent_files": _intent_files,
    "intent_vectors": _intent_vectors,
    "serving_requests": _serving_requests,
    "tensor_dumps": _tensor_dumps,
    "train_runs": _train_runs,
    "metric_logs": _metric_logs,
    "essay_predictions": _essay_predictions,
    "dataset_files": _dataset_files,
    "store_objects": _store_objects,
    "videos": _videos,
    "lineitem": _lineitem,
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write each source table with its edge-case rows added, shuffled across three part files."""
    for name, make_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = [
            r if isinstance(r, dict) else dict(zip(table.column_names, r))
            for r in make_rows()
        ]
        rows = (
            table.slice(0, 200 if name == "lineitem" else None).to_pylist() + extra_rows
        )
        random.Random(0).shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the model registry and write every other source table with its schema but no rows."""
    for name in [*SCHEMAS, "lineitem"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = table if name == "model_registry" else table.schema.empty_table()
        pq.write_table(output_table, target_dir / f"{name}.parquet")
    return str(target_dir)
