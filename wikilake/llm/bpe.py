"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy.

The symbols of all uncached words in a slice are stored in one flat array. Each iteration merges all
occurrences of each word's lowest-ranked pair, looking up ranks by binary search over the sorted pair
keys. Fully merged words are removed, so the array shrinks quickly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wikilake.llm.batches import map_texts, cache_per_worker, to_utf8_bytes
from wikilake.llm.tokenizing import ID_DTYPE, split_packed
from wikilake.llm.words import WordCache, Words

# The pre-tokenization pattern that byte-level BPE uses to split text into words.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Equivalent fast path for the common case: Latin letters followed by optional punctuation.
_SIMPLE_SEGMENT_PATTERN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,:;!?]*)")
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a file in the ``tokenizers`` library's format.

    Token IDs and decoded text match that library's output. Files with settings that would change
    the output, such as a normalizer, are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        tokens, merges, special_ids = _read_vocabulary(config)
        self._encoder = cache_per_worker(spark, _Encoder, tokens, merges, special_ids)
        self._tokens = cache_per_worker(spark, pa.array, tokens, pa.binary())

    def encode(self, df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Encode each row's full ``text``, returning the ``keep`` columns and the packed ``ids``.

        Special tokens in the text are mapped to their IDs, but none are added. Null or empty text
        produces no IDs. Duplicate rows are preserved, an ``ids`` column in ``keep`` is replaced,
        and empty input returns no rows.
        """
        get_encoder = self._encoder
        return map_texts(
            df,
            [to_utf8_bytes("text")],
            lambda texts: [get_encoder().encode(texts)],
            "ids BINARY",
            keep,
        )

    def decode(self, df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Decode each row's packed ``ids``, returning the ``keep`` columns and the ``text``.

        Special tokens are included. Null is treated as empty, unknown IDs are skipped, and invalid
        UTF-8 becomes U+FFFD. A ``text`` column in ``keep`` is replaced.
        """
        get_tokens = self._tokens
        ids = coalesce("ids", lit(b""))
        return map_texts(
            df, [ids], lambda ids: [_decode(get_tokens(), ids)], "text STRING", keep
        )


def _read_vocabulary(config: dict) -> tuple[list[bytes], np.ndarray, dict[str, int]]:
    """Return token bytes by ID, (left, right, merged) IDs by merge rank, and special token IDs."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not all(
            re.fullmatch(r"[<\[]\S+", token["content"]) for token in added_tokens
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")

    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    to_bytes = dict(enumerate(non_printable_bytes, start=256))
    vocab = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    tokens = [b""] * (max(chain(vocab.values(), special_ids.values())) + 1)
    for token, id_ in (vocab | special_ids).items():
        is_special = token in special_ids
        tokens[id_] = (
            token.encode()
            if is_special
            else token.translate(to_bytes).encode("latin-1")
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)

    # Merging all occurrences of a pair at once is safe as long as no merge enables a lower-ranked one.
    ranks = np.arange(len(merges))
    creation_ranks = np.full(len(tokens), -1)
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    if (creation_ranks[merges[:, :2]].max(axis=1) >= ranks).any():
        raise ValueError("a merge is ranked before one that makes its parts")
    return tokens, merges, special_ids


def _decode(tokens: pa.Array, packed_ids: list[bytes]) -> list[str]:
    ids = np.frombuffer(b"".join(packed_ids), ID_DTYPE)
    token_bytes = tokens.take(pa.array(ids, mask=ids >= len(tokens))).fill_null(b"")
    offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_DTYPE.itemsize
    joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")
    return [text.decode(errors="replace") for text in joined.to_pylist()]


class _Encoder:
    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, special_ids: dict[str, int]
    ):
        self._n_tokens = len(tokens)
        self._no_rank = len(merges)
        self._merged = merges[:, 2]
        keys = merges[:, 0] * len(tokens) + merges[:, 1]
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, self._no_rank)
        byte_to_id = {token: id_ for id_, token in enumerate(tokens) if len(token) == 1}
        self._byte_ids = np.array([byte_to_id[bytes([byte])] for byte in range(256)])
        self._joinable = np.zeros((256, 256), bool)
        for left, right, _ in merges.tolist():
            self._joinable[tokens[left][-1], tokens[right][0]] = True

        self._special = {
            name: np.array(id_, ID_DTYPE).tobytes() for name, id_ in special_ids.items()
        }
        longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        # Use the tokenizers regex engine, since engines disagree on recently added Unicode letters.
        self._splitter = Split(Regex(_WORD_PATTERN), "isolated")
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(name.encode()[0] for name in special_ids)]
        ] = False
        self._stretches = WordCache()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return self._stretches.join(
            Words(texts, self._locate_stretches), self._encode_stretches
        )

    def _locate_stretches(self, buffer: np.ndarray, text_offsets: np.ndarray) -> tuple:
        """Split into independently encodable segments before each space known to start a word."""
        is_boundary = (buffer[:-1] == ord(" ")) & self._opens_word.take(buffer[1:])
        is_boundary[text_offsets - 1] = is_boundary[text_offsets[:-1]] = True
        boundaries = np.flatnonzero(is_boundary)
        separators = np.searchsorted(boundaries, text_offsets[:-1] - 1)
        return np.delete(boundaries[:-1], separators), np.delete(
            boundaries[1:], separators
        )

    def _encode_stretches(self, segments: list[bytes]) -> list[bytes]:
        segment_words = [self._words(segment.decode()) for segment in segments]
        words = list(
            set(chain.from_iterable(segment_words)) - self._special.keys() - {""}
        )
        encoded_words = self._merge([word.encode() for word in words])
        ids_by_word = dict(zip(words, encoded_words)) | self._special | {"": b""}
        return [
            b"".join(map(ids_by_word.__getitem__, parts)) for parts in segment_words
        ]

    def _words(self, segment: str) -> Sequence[str]:
        if simple_match := _SIMPLE_SEGMENT_PATTERN.fullmatch(segment):
            return simple_match.groups()
        words = []
        for part in self._special_pattern.split(segment):
            if part in self._special:
                words.append(part)
            else:
                words.extend(word for word, _ in self._splitter.pre_tokenize_str(part))
        return words

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``positions``."""
        keys = symbols[positions] * self._n_tokens + symbols.take(
            positions + 1, mode="clip"
        )
        key_idx = np.searchsorted(self._pair_keys, keys)
        is_mergeable = (self._pair_keys[key_idx] == keys) & ~is_last[positions]
        return np.where(is_mergeable, self._pair_ranks[key_idx], self._no_rank)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        buffer = np.frombuffer(b"".join(words), np.uint8)
        word_ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        # Split between bytes that no merge joins. This shortens long words without changing the result.
        is_last = ~self._joinable[buffer, np.roll(buffer, -1)]
        is_last[word_ends - 1] = True
        symbols = self._byte_ids[buffer]
        offsets = np.arange(len(buffer))
        ranks = self._ranks(symbols, is_last, offsets)
        output_ids = np.full(len(buffer), -1)

        while len(symbols):
            boundaries = np.flatnonzero(np.append(True, is_last))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
            )
            is_active = min_ranks < self._no_rank
            output_ids[offsets[~is_active]] = symbols[~is_active]
            merge_idx = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            offsets = offsets[active_idx]
            is_last = is_last[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, is_last, stale_idx)

        token_starts = np.flatnonzero(output_ids >= 0)
        return split_packed(
            output_ids[token_starts], np.searchsorted(token_starts, word_ends)
        )


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]
