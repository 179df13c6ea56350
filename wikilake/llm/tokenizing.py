"""Text tokenization with the ``tokenizers`` library.

All operators store a text's token ids *packed*: as one binary value of little-endian unsigned
32-bit integers. Spark can shuffle, slice and hash this value without processing individual ids,
and training code can read it with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain, compress, pairwise
from operator import not_
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from wikilake.llm.batches import map_texts, cache_per_worker, to_utf8_bytes
from wikilake.llm.words import WordCache, Words, between_spaces

ID_DTYPE = np.dtype("<u4")

# Config of tokenizers that lowercase, drop whitespace and split between letters and punctuation.
_WORDWISE_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORDS_PER_CALL = 256


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_DTYPE.itemsize).cast("long")


def split_packed(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Split a flat id array into packed values, one ending at each offset in ``ends``."""
    packed = ids.astype(ID_DTYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise([0, *(ends * ID_DTYPE.itemsize).tolist()])
    ]


class TextTokenizer:
    """A tokenizer loaded from a file on the driver and distributed to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.highest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._encoder = cache_per_worker(spark, _build_encoder, definition)

    def encode(
        self,
        docs: DataFrame,
        end_id: int | None = None,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and the packed ``ids`` of each row's full ``text``.

        No truncation or padding is applied, and ``end_id`` is the only special token added. Null
        texts are treated as empty, and duplicate rows are preserved.
        """
        encode = self.encoder(end_id)
        return map_texts(
            docs,
            [to_utf8_bytes("text")],
            lambda texts: [encode(texts)],
            "ids BINARY",
            keep,
        )

    def encoder(
        self, end_id: int | None = None
    ) -> Callable[[list[bytes]], list[bytes]]:
        """Return a function mapping UTF-8 texts to packed ids, for tasks that post-process them."""
        get_encoder = self._encoder
        suffix = b"" if end_id is None else _pack_ids([end_id])
        return lambda texts: [ids + suffix for ids in get_encoder()(texts)]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_DTYPE).tobytes()


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[bytes]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(
        [text.decode() for text in texts], add_special_tokens=False
    )
    return [_pack_ids(encoding.ids) for encoding in encodings]


def _build_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    settings = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = settings["added_tokens"]
    if (
        all(settings[name] == value for name, value in _WORDWISE_SETTINGS.items())
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"]) for token in added_tokens
        )
        and (word_suffix := settings["model"].get("end_of_word_suffix"))
    ):
        return _WordwiseEncoder(tokenizer, word_suffix).encode
    return lambda texts: _encode_texts(tokenizer, texts)


class _WordwiseEncoder:
    """Caches token ids per word, for tokenizers that encode each word independently.

    Produces the same ids as encoding the full text, at about a tenth of the cost.
    """

    def __init__(self, tokenizer: Tokenizer, word_suffix: str):
        self._tokenizer = tokenizer
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocab.items() if token.endswith(word_suffix)]
        ] = 1
        self._words = WordCache()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = Words(
            list(map(_lowercase_ascii_if_safe, texts)), _split_trailing_punctuation
        )
        return self._words.join(words, self._encode_words)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, joining alphabetic ones in bulk since their ids mark the word boundaries."""
        alpha_mask = list(map(str.isalpha, map(bytes.decode, words)))
        batches = batched(compress(words, alpha_mask), _WORDS_PER_CALL)
        alpha_ids = chain.from_iterable(map(self._encode_together, batches))
        other_ids = iter(
            _encode_texts(self._tokenizer, compress(words, map(not_, alpha_mask)))
        )
        return [next(alpha_ids if is_alpha else other_ids) for is_alpha in alpha_mask]

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        (packed,) = _encode_texts(self._tokenizer, [b" ".join(words)])
        ids = np.frombuffer(packed, ID_DTYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return _encode_texts(self._tokenizer, words)
        return split_packed(ids, ends)


def _lowercase_ascii_if_safe(text: bytes) -> bytes:
    """Lowercase A-Z before tokenizing, unless it may affect a combining accent or special token."""
    is_unsafe = b"\xcc" in text or b"\xcd" in text or b"<" in text and b"<|" in text
    return text if is_unsafe else text.lower()


def _split_trailing_punctuation(
    content: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word boundaries, treating a trailing comma or period after a-z as a separate word."""
    starts, ends = between_spaces(content, origins)
    last, prev = content[ends - 1], content[ends - 2]
    should_split = (
        ((last == ord(",")) | (last == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    indices = np.flatnonzero(should_split)
    return np.insert(starts, indices + 1, ends[indices] - 1), np.insert(
        ends, indices, ends[indices] - 1
    )
