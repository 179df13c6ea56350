"""Deterministic, platform-independent operations on arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return one hash per shingle of ``shingle_size`` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        shingles = (
            shingles * _MULTIPLIERS[0] + word_hashes[offset : offset + n_shingles]
        )
    return mix64(shingles)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
