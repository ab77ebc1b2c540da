"""Adapters that apply third-party subword tokenizers to Arrow columns."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.functions.arrow import list_lengths, to_lists

_PIECE_IDS_TYPE = pa.list_(pa.int32())
_MAX_WORD_LENGTH = 100
_WORD_CACHE_SIZE = 200_000

# Unicode punctuation plus the four ASCII punctuation ranges.
_PUNCTUATION = r"[\p{P}!-/:-@\[-`{-~]"


class Tokenizer(ABC):
    """Tokenizes texts into subword ids and builds fixed-length model inputs from them."""

    label = ""
    """Distinguishes results produced with this tokenizer from those of the registry's tokenizer."""

    def __init__(self, start_id: int | None, end_id: int | None, pad_id: int):
        self.start_id = start_id
        self.end_id = end_id
        self.pad_id = pad_id

    @abstractmethod
    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return all subword ids of each non-null text, without special tokens."""

    def frame(self, pieces: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Truncate, add start and end tokens, and pad. Return the input ids and attention mask.

        The mask is derived from the lengths, because a real token may have the same id as padding.
        """
        n_prefix = int(self.start_id is not None)
        n_suffix = int(self.end_id is not None)
        max_pieces = length - n_prefix - n_suffix
        if max_pieces < 0:
            raise ValueError(f"length {length} leaves no room for the special tokens")
        counts = list_lengths(pieces)
        truncated_counts = np.minimum(counts, max_pieces)
        positions = np.arange(length)
        is_piece = positions[:max_pieces] < truncated_counts[:, None]
        flat_indices = (np.cumsum(counts) - counts)[:, None] + positions[:max_pieces]

        ids = np.full((len(pieces), length), self.pad_id, dtype=np.int64)
        ids[:, n_prefix : n_prefix + max_pieces][is_piece] = np.asarray(
            pieces.flatten()
        )[flat_indices[is_piece]]
        if n_prefix:
            ids[:, 0] = self.start_id
        if n_suffix:
            ids[np.arange(len(ids)), n_prefix + truncated_counts] = self.end_id
        return ids, (
            positions < (n_prefix + truncated_counts + n_suffix)[:, None]
        ).astype(np.int64)

    def encode(self, texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
        return self.frame(self.pieces(texts), length)


class WordPieceTokenizer(Tokenizer):
    """Longest-match WordPiece over a plain vocabulary, with no case or Unicode normalization."""

    def __init__(self, vocab: Sequence[str]):
        super().__init__(
            vocab.index("[CLS]"), vocab.index("[SEP]"), vocab.index("[PAD]")
        )
        self.vocab = tuple(vocab)

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        # Only these characters and the space separate words.
        for separator in "\t\r\n":
            texts = pc.replace_substring(texts, separator, " ")
        words = pc.split_pattern(texts, " ")
        # Dictionary-encode the words so each distinct word is tokenized only once per batch.
        encoded_words = words.flatten().dictionary_encode()
        tokenize_word = _build_word_splitter(self.vocab)
        word_pieces = pa.array(
            map(tokenize_word, encoded_words.dictionary.to_pylist()), _PIECE_IDS_TYPE
        ).take(encoded_words.indices)
        text_indices = np.repeat(np.arange(len(texts)), list_lengths(words))
        counts = np.bincount(
            text_indices, list_lengths(word_pieces), minlength=len(texts)
        )
        return to_lists(counts.astype(np.int64), word_pieces.flatten())

    def with_punctuation(self) -> FileTokenizer:
        """Return a same-vocabulary file tokenizer that splits on all whitespace and punctuation."""
        import tokenizers
        from tokenizers.pre_tokenizers import Split, WhitespaceSplit
        from tokenizers.processors import TemplateProcessing

        tokenizer = tokenizers.Tokenizer(_build_word_piece_model(self.vocab))
        punctuation_split = Split(tokenizers.Regex(_PUNCTUATION), "isolated")
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(
            [WhitespaceSplit(), punctuation_split]
        )
        special_tokens = [("[CLS]", self.start_id), ("[SEP]", self.end_id)]
        tokenizer.post_processor = TemplateProcessing(
            "[CLS] $A [SEP]", special_tokens=special_tokens
        )
        tokenizer.enable_padding(pad_id=self.pad_id)
        return FileTokenizer.parse(tokenizer.to_str().encode())


class FileTokenizer(Tokenizer):
    """A tokenizer fully defined by a single file, which can be packaged with a model."""

    suffix: str

    def __init__(
        self,
        content: str | bytes,
        start_id: int | None,
        end_id: int | None,
        pad_id: int = 0,
    ):
        super().__init__(start_id, end_id, pad_id)
        self.content = content.encode() if isinstance(content, str) else content
        self.label = xxhash.xxh3_64_hexdigest(self.content)

    @classmethod
    def parse(cls, content: bytes) -> FileTokenizer:
        """Load a JSON or SentencePiece tokenizer, using the special tokens defined in the file."""
        tokenizer_cls = (
            JsonTokenizer
            if content.lstrip().startswith(b"{")
            else SentencePieceTokenizer
        )
        return tokenizer_cls(content, *tokenizer_cls.special_ids(content))

    @staticmethod
    @abstractmethod
    def special_ids(content: bytes) -> tuple[int | None, int | None, int]:
        """Return the start, end and padding token ids."""

    @abstractmethod
    def n_ids(self) -> int:
        """Return the vocabulary size, defined as the highest token id plus one."""


class JsonTokenizer(FileTokenizer):
    """Any tokenizer saved in the JSON format of the ``tokenizers`` package."""

    suffix = ".json"

    @staticmethod
    def special_ids(content: bytes) -> tuple[int | None, int | None, int]:
        encoding = _load_json_tokenizer(content).encode("a")
        text_positions = [
            i
            for i, sequence_id in enumerate(encoding.sequence_ids)
            if sequence_id is not None
        ]
        prefix_ids = encoding.ids[: text_positions[0]]
        suffix_ids = encoding.ids[text_positions[-1] + 1 :]
        if max(len(prefix_ids), len(suffix_ids)) > 1:
            raise ValueError(
                "a tokenizer may add one special token at each end, and no more"
            )
        padding = json.loads(content).get("padding") or {}
        return (
            next(iter(prefix_ids), None),
            next(iter(suffix_ids), None),
            padding.get("pad_id", 0),
        )

    def n_ids(self) -> int:
        return max(_load_json_tokenizer(self.content).get_vocab().values()) + 1

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        encode = _load_json_tokenizer(self.content).encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, _PIECE_IDS_TYPE)


class SentencePieceTokenizer(FileTokenizer):
    """A tokenizer backed by a model file for the optional ``sentencepiece`` package."""

    suffix = ".model"

    @staticmethod
    def special_ids(content: bytes) -> tuple[int | None, int | None, int]:
        model = _load_sentencepiece(content)
        start_id, end_id = (
            i if i >= 0 else None for i in (model.bos_id(), model.eos_id())
        )
        return start_id, end_id, max(model.pad_id(), 0)

    def n_ids(self) -> int:
        return _load_sentencepiece(self.content).get_piece_size()

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        encode = _load_sentencepiece(self.content).encode
        return pa.array([encode(text) for text in texts.to_pylist()], _PIECE_IDS_TYPE)


def _build_word_piece_model(vocab: Sequence[str]):
    from tokenizers.models import WordPiece

    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(vocab)}
    return WordPiece(
        piece_to_id, unk_token="[UNK]", max_input_chars_per_word=_MAX_WORD_LENGTH
    )


@lru_cache(maxsize=2)
def _build_word_splitter(vocab: tuple[str, ...]):
    model = _build_word_piece_model(vocab)

    @lru_cache(maxsize=_WORD_CACHE_SIZE)
    def tokenize_word(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word)]

    return tokenize_word


@lru_cache(maxsize=2)
def _load_json_tokenizer(content: bytes):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _load_sentencepiece(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)
