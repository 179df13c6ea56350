"""Vectorized word splitting for batches of texts, using offsets into a single byte buffer.

A corpus has about a hundred times more word occurrences than distinct words. Splitting, hashing
and lookups are therefore array operations, and a worker creates Python objects only for unseen words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from wikilake.llm.hashing import mix64

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-printing characters: the soft hyphen, zero-width characters and the byte order mark.
_INVISIBLE_CHARS = "\xad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# Whitespace and punctuation from the Latin-1, General Punctuation and CJK ranges.
_UNICODE_SEPARATORS = "\x85\xa0¡«·»¿\u2000-\u200a‐-\u205f\u3000-。〈-】！（），：；？"
_UNICODE_CLEANUP_PATTERN = re.compile(f"[{_INVISIBLE_CHARS}{_UNICODE_SEPARATORS}]")

_KEY_BYTES = 16
# Bit masks, indexed by word length, that select the word's bytes in each 64-bit half of a key.
_KEY_MASKS = (
    (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8").T.copy()
)

_CACHED_WORDS = 2**21
_CACHE_BYTES = 2**26
_WORDS_PER_LOOKUP = 2**17

TranslateFn = Callable[[list[bytes]], Iterable[bytes]]


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` begins at word ``bounds[t]``.

    Words are split on ASCII whitespace by default. Pass ``locate`` for custom splitting: it takes
    the byte buffer and the start offset of each text, plus a final end offset, and returns the word
    start and end offsets. Each text has a space on both sides.
    """

    def __init__(self, texts: Sequence[bytes], locate: Callable | None = None):
        self.content = b" ".join([b"", *texts, b" " * _KEY_BYTES])
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        content = np.frombuffer(self.content, np.uint8)
        self.starts, self.ends = (locate or between_spaces)(content, text_offsets)
        self.bounds = np.searchsorted(self.starts, text_offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """A 128-bit key per word: the bytes and length of a short word, or a long word's hash."""
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        sizes = np.minimum(self.lengths, _KEY_BYTES)
        low = uint64_view[self.starts] & _KEY_MASKS[0][sizes]
        high = uint64_view[self.starts + 8] & _KEY_MASKS[1][sizes] | (sizes << 56).view(
            np.uint64
        )
        long_indices = np.flatnonzero(sizes == _KEY_BYTES)
        digests = b"".join(map(xxh3_128_digest, self.spelled(long_indices)))
        low[long_indices], high[long_indices] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        return low, high

    @cached_property
    def hashes(self) -> np.ndarray:
        low, high = self.keys
        return mix64(low ^ mix64(high))

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        content = self.content
        starts = self.starts[indices]
        ends = self.ends[indices]
        return [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return [values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])


def between_spaces(
    content: np.ndarray, _origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = (content == ord(" ")) | (
        content - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[:-1] != is_space[1:])
    return boundaries[0::2] + 1, boundaries[1::2] + 1


def split_normalized_words(texts: Iterable[str]) -> Words:
    """Lowercase texts, strip invisible characters, and split on whitespace and punctuation."""
    cleaned = (
        (
            text
            if text.isascii()
            else _UNICODE_CLEANUP_PATTERN.sub(_replace_special_char, text)
        )
        for text in texts
    )
    return Words(
        [text.lower().encode().translate(_PUNCTUATION_TO_SPACE) for text in cleaned]
    )


def _replace_special_char(found: re.Match) -> str:
    return "" if found[0] in _INVISIBLE_CHARS else " "


class WordCache:
    """Translates texts word by word, caching the result for each distinct word.

    Implemented as a fixed-size hash table with linear probing, which is cleared when full.
    """

    def __init__(self) -> None:
        self._low, self._high = np.empty((2, _CACHED_WORDS), np.uint64)
        self._offsets = np.zeros(_CACHED_WORDS + 1, np.int64)
        self._clear()

    def join(self, words: Words, translate: TranslateFn) -> list[bytes]:
        """Return the concatenated word translations for each text.

        ``translate`` maps a list of uncached words to one byte string each, and must be the same on
        every call. It is not stored because that would create a reference cycle between the cache
        and its owner, keeping both alive after their stage ends.
        """
        chunks = []
        sizes = np.empty(len(words.starts), np.int64)
        for offset in range(0, len(sizes), _WORDS_PER_LOOKUP):
            part = slice(offset, offset + _WORDS_PER_LOOKUP)
            if (
                self._size + _WORDS_PER_LOOKUP > _CACHED_WORDS
                or len(self._values) > _CACHE_BYTES
            ):
                self._clear()
            chunk, sizes[part] = self._gather(self._entries(words, part, translate))
            chunks.append(chunk)
        joined = b"".join(chunks)
        ends = np.cumsum(words.sums(sizes)).tolist()
        return [joined[start:end] for start, end in pairwise([0, *ends])]

    def _clear(self) -> None:
        # Entry 0 is reserved as the sentinel for an empty slot.
        self._slots, self._size = np.zeros(2 * _CACHED_WORDS, np.int32), 1
        self._values = bytearray()

    def _entries(self, words: Words, part: slice, translate: TranslateFn) -> np.ndarray:
        """Return the cache entry index for each word in ``part``, inserting missing words."""
        low, high = (half[part] for half in words.keys)
        slots = words.hashes[part].view(np.int64) & (len(self._slots) - 1)
        entries = np.empty(len(low), np.int64)
        pending = np.arange(len(low))
        new_word_indices = []
        initial_size = self._size
        while len(pending):
            probed = self._slots[slots].astype(np.int64)
            misses = np.flatnonzero(probed == 0)
            free, first_indices = np.unique(slots[misses], return_index=True)
            inserts = misses[first_indices]
            ids = np.arange(self._size, self._size + len(free))
            self._slots[free], self._low[ids], self._high[ids] = (
                ids,
                low[inserts],
                high[inserts],
            )
            self._size += len(ids)
            new_word_indices.append(pending[inserts] + part.start)
            probed[misses] = self._slots[slots[misses]]
            entries[pending] = probed
            collisions = np.flatnonzero(
                (self._low[probed] != low) | (self._high[probed] != high)
            )
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) & (len(self._slots) - 1)
        if self._size > initial_size:
            values = list(translate(words.spelled(np.concatenate(new_word_indices))))
            ends = len(self._values) + np.cumsum(
                np.fromiter(map(len, values), np.int64)
            )
            self._offsets[initial_size + 1 : self._size + 1] = ends
            self._values += b"".join(values)
        return entries

    def _gather(self, entries: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._values)]
        selected = pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(
            entries
        )
        _, offsets, content = selected.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(entries) + 1)
        return content[: offsets[-1]], np.diff(offsets)
