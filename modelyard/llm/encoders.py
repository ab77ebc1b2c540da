"""Tokenizer library wrappers that encode whole columns and map token ids to their bytes."""

from __future__ import annotations

import codecs
import json
from array import array
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from modelyard.llm.piece_cache import TOKEN_ID, PieceCache
from modelyard.llm.text_arrays import flatten_binaries
from modelyard.sources.files import Files

MAX_TOKENIZER_BYTES = 64 << 20

# Byte-level models map printable bytes to themselves and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_CHAR_TO_BYTE = {
    character: bytes([byte]) for byte, character in enumerate(_BYTE_TO_CHAR)
}


class Encoder(Protocol):
    adds_space: bool
    """Whether the tokenizer adds a prefix space to each text."""

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, without adding special tokens."""


class ByteLevelEncoder:
    """Encoder backed by a ``tokenizers`` model, caching each distinct piece where possible.

    Special token strings in the text are encoded as special tokens only with ``match_special``.
    """

    def __init__(self, tokenizer_json: str, *, match_special: bool):
        self._definition = tokenizer_json
        self._match_special = match_special
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.adds_space = bool(pre_tokenizer.get("add_prefix_space"))
        self._added = [
            token["content"].encode()
            for token in config.get("added_tokens", [])
            if match_special or not token["special"]
        ]
        self._is_piecewise = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not self.adds_space
            and not config.get("normalizer")
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._match_special
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        tokenize = self._tokenizer.model.tokenize

        def encode_piece(piece: bytes) -> list[int]:
            mapped_piece, _ = codecs.charmap_decode(piece, "strict", _BYTE_TO_CHAR)
            return [token.id for token in tokenize(mapped_piece)]

        return PieceCache(encode_piece)

    @cached_property
    def token_bytes(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        return pa.array(
            [
                b"".join(_CHAR_TO_BYTE.get(c) or c.encode() for c in token)
                for token in tokens
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        content = flatten_binaries(texts)[0].tobytes()
        # An added token spans several pieces, so bypass the cache if the batch contains one.
        if self._is_piecewise and not any(token in content for token in self._added):
            return self._cache.encode(texts)
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([_packed(encoding.ids) for encoding in encodings], pa.binary())


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model. Requires the optional ``sentencepiece`` package."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def adds_space(self) -> bool:
        return self._bytes_of(self._processor.encode("a")[0]).startswith(b" ")

    @cached_property
    def token_bytes(self) -> pa.Array:
        return pa.array(
            map(self._bytes_of, range(self._processor.get_piece_size())), pa.binary()
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    def encode(self, texts: pa.Array) -> pa.Array:
        encode = self._processor.encode
        return pa.array(
            [_packed(encode(text)) for text in texts.to_pylist()], pa.binary()
        )


def _packed(ids: list[int]) -> bytes:
    return np.asarray(array("I", ids), TOKEN_ID).tobytes()


def load_encoder(
    spark: SparkSession, path: str, *, match_special: bool = False
) -> Encoder:
    """Load a ``*.json`` file as a ``tokenizers`` model, and any other file as SentencePiece."""
    content = Files(spark).read(path, MAX_TOKENIZER_BYTES)
    if path.endswith(".json"):
        return ByteLevelEncoder(content.decode(), match_special=match_special)
    return SentencePieceEncoder(content)
