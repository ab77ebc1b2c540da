"""Brute-force reference implementations of the jobs. They share no code with the library."""

from __future__ import annotations

import hashlib
import json
import math
import re
import struct
from fractions import Fraction
from functools import cache

import numpy as np

from tests.support import read_table_rows

MEASURES = ("cohesion", "syntax", "vocabulary", "phraseology", "grammar", "conventions")
GRADES = {half / 2 for half in range(2, 11)}


class ReferenceModels:
    def __init__(self, folder: str):
        rows = {
            row["model_name"]: row for row in read_table_rows(folder, "model_registry")
        }
        self.ids = {piece: i for i, piece in enumerate(rows["text_encoder"]["vocab"])}
        self.image_classes = rows["image_classifier"]["vocab"]
        self.layers = {
            layer["layer"]: (np.array(layer["weight"]), np.array(layer["bias"]))
            for row in rows.values()
            for layer in row["layers"]
        }

    def apply(self, layer: str, x: np.ndarray) -> np.ndarray:
        weight, bias = self.layers[layer]
        return x @ weight.T + bias

    def word_pieces(self, word: str) -> list[int]:
        piece_ids, remaining = [], word
        while remaining:
            prefix = "##" if piece_ids else ""
            lengths = [
                n
                for n in range(1, len(remaining) + 1)
                if prefix + remaining[:n] in self.ids
            ]
            if not lengths or len(word) > 100:
                return [1]
            piece_ids.append(self.ids[prefix + remaining[: max(lengths)]])
            remaining = remaining[max(lengths) :]
        return piece_ids

    def pieces(self, text: str) -> list[int]:
        return [
            i
            for word in re.findall("[^ \t\r\n]+", text)
            for i in self.word_pieces(word)
        ]

    def tokens(self, text: str, max_length: int) -> list[int]:
        return [2, *self.pieces(text)[: max_length - 2], 3]

    def padded(self, text: str, max_length: int) -> tuple[list[int], list[int]]:
        tokens = self.tokens(text, max_length)
        padding = [0] * (max_length - len(tokens))
        return tokens + padding, [1] * len(tokens) + padding

    def state_of(self, tokens: list[int]) -> np.ndarray:
        return np.tanh(self.apply("mix", self.layers["tokens"][0][tokens].mean(axis=0)))

    def state(self, text: str, max_length: int = 512) -> np.ndarray:
        return self.state_of(self.tokens(text, max_length))

    def embed_state(self, state: np.ndarray) -> np.ndarray:
        return self.apply("proj", np.tanh(self.apply("pool", state)))

    def embedding(self, text: str, max_length: int) -> np.ndarray:
        return self.embed_state(self.state(text, max_length))

    def logits(self, pixels: bytes) -> np.ndarray:
        rgb = np.frombuffer(pixels, np.uint8).reshape(-1, 3) / 255
        return self.apply("fc", np.maximum(self.apply("conv", rgb), 0).mean(axis=0))


models = cache(ReferenceModels)


def unit(x) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def is_finite_list(values: list | None, length: int) -> bool:
    is_complete = values is not None and len(values) == length and None not in values
    return is_complete and all(map(math.isfinite, values))


def holdout_split(
    rows: list[dict], *key_columns: str, parts: int = 5, seed: int = 42
) -> tuple[list[dict], list[dict]]:
    def hash_key(row: dict) -> str:
        return hashlib.md5(
            ":".join([str(seed), *(str(row[k]) for k in key_columns)]).encode()
        ).hexdigest()

    shuffled = sorted(rows, key=hash_key)
    n_holdout = -(-len(rows) // parts)
    return shuffled[:n_holdout], shuffled[n_holdout:]


def finite_vectors(folder: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(folder, "intent_vectors")
        if is_finite_list(row["emb"], 128)
    ]


def usable_vectors(folder: str) -> list[dict]:
    return sorted(
        (r for r in finite_vectors(folder) if any(r["emb"])), key=lambda r: r["vec_id"]
    )


def vector_holdout_split(
    folder: str, parts: int = 5
) -> tuple[list[dict], list[dict], np.ndarray]:
    """Return queries in hash order, base vectors in id order, and their cosine similarities."""
    queries, base = holdout_split(usable_vectors(folder), "vec_id", parts=parts)
    base.sort(key=lambda row: row["vec_id"])
    return queries, base, directions(queries) @ directions(base).T


def directions(rows: list[dict]) -> np.ndarray:
    return unit([row["emb"] for row in rows])


def load_corpus_pairs(folder: str) -> list[dict]:
    pairs = []
    for file in read_table_rows(folder, "intent_files"):
        try:
            splits = json.loads(file["body"])
        except (TypeError, ValueError):
            continue
        if isinstance(splits, dict) and all(
            isinstance(v, list) for v in splits.values()
        ):
            list_entries = [
                e for entries in splits.values() for e in entries if isinstance(e, list)
            ]
            valid_entries = [
                entry for entry in list_entries if list(map(type, entry)) == [str, str]
            ]
            pairs += [
                {
                    "file_id": file["file_id"],
                    "row_no": i,
                    "intent": intent,
                    "target": target,
                }
                for i, (intent, target) in enumerate(valid_entries)
            ]
    return pairs


def load_request_texts(folder: str, endpoint: str) -> dict[int, list[str] | None]:
    """Map each request id to its decoded texts, or to None if the request is rejected."""
    requests = {}
    for row in read_table_rows(folder, "serving_requests"):
        if row["endpoint"] == endpoint:
            try:
                requests[row["request_id"]] = [text.decode() for text in row["texts"]]
            except (TypeError, AttributeError, UnicodeDecodeError):
                requests[row["request_id"]] = None
    return requests


def load_accepted_texts(folder: str, endpoint: str) -> dict[tuple[int, int], str]:
    requests = load_request_texts(folder, endpoint)
    return {
        (i, n): text
        for i, texts in requests.items()
        for n, text in enumerate(texts or [])
    }


def load_video_frames(folder: str) -> dict[str, tuple[Fraction, list[bytes]]]:
    """Return the frame rate and complete frames of each readable video, keyed by path."""
    videos = {}
    for row in read_table_rows(folder, "videos"):
        content = row["content"] or b""
        if len(content) >= 12 and content.startswith(b"RGB8"):
            width, height, fps_num, fps_den = header = struct.unpack(
                ">4H", content[4:12]
            )
            if all(header):
                size = width * height * 3
                frames = [
                    content[i : i + size]
                    for i in range(12, len(content) - size + 1, size)
                ]
                videos[row["path"]] = Fraction(fps_num, fps_den), frames
    return videos


class EssaySplit:
    """The train/validation split of the graded essays, with their encoder states and scores."""

    def __init__(self, folder: str):
        rows = read_table_rows(folder, "essays")
        graded = [
            r for r in rows if r["full_text"] and all(r[m] in GRADES for m in MEASURES)
        ]
        self.n_unusable = len(rows) - len(graded)
        self.validation, self.training = holdout_split(graded, "essay_id")
        self.val_x, self.train_x = (
            np.array([models(folder).state(row["full_text"]) for row in split])
            for split in (self.validation, self.training)
        )
        self.val_y, self.train_y = (
            np.array([[row[m] for m in MEASURES] for row in split])
            for split in (self.validation, self.training)
        )
        self.errors_of_means = self.train_y.mean(axis=0) - self.val_y
        self.is_large = len(graded) >= 200

    def val_errors(self, params) -> np.ndarray:
        return add_bias_column(self.val_x) @ np.reshape(params, (6, 33)).T - self.val_y


essays = cache(EssaySplit)


def add_bias_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def smooth_l1(errors: np.ndarray) -> float:
    return float(
        np.mean([d * d / 2 if d < 1 else d - 0.5 for d in np.abs(errors).ravel()])
    )


def mcrmse(errors: np.ndarray) -> float:
    return float(np.sqrt((errors**2).mean(axis=0)).mean())


def full_batch_log(data: EssaySplit, peak_lr: float, schedule: str) -> list[tuple]:
    """Run 20 full-batch AdamW steps and return the metrics for each.

    Each tuple holds the step, learning rate, loss, gradient norm, validation loss and MCRMSE.
    """
    head = np.zeros((6, 33))
    exp_avg = 0
    exp_avg_sq = 0
    log = []
    head[:, -1] = 3
    x = add_bias_column(data.train_x)
    for t in range(20):
        progress = (t - 2) / 18
        decay = (
            (1 + math.cos(math.pi * progress)) / 2
            if schedule == "cosine"
            else 1 - progress
        )
        lr = peak_lr * (t / 2 if t < 2 else decay)
        errors = x @ head.T - data.train_y
        gradient = np.clip(errors, -1, 1).T @ x / errors.size
        grad_norm = float(np.linalg.norm(gradient))
        gradient /= max(1, grad_norm)
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        head[:, :-1] *= 1 - 0.01 * lr
        rms = np.sqrt(exp_avg_sq / (1 - 0.999 ** (t + 1)))
        head -= lr * exp_avg / (1 - 0.9 ** (t + 1)) / (rms + 1e-8)
        val_errors = data.val_errors(head)
        log.append(
            (
                t,
                lr,
                smooth_l1(errors),
                grad_norm,
                smooth_l1(val_errors),
                mcrmse(val_errors),
            )
        )
    return log


def refine_centroids(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        assignments = (points @ centroids.T).argmax(axis=1)
        clusters = [points[assignments == i] for i in range(len(centroids))]
        centroids = unit(
            [
                members.sum(axis=0) if len(members) else c
                for members, c in zip(clusters, centroids)
            ]
        )
    return centroids
