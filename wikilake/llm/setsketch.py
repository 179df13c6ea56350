"""SetSketch: a sketch that is mergeable like HyperLogLog and estimates similarity like MinHash.

Each element draws an exponentially distributed value for each register. A register stores the
minimum as a truncated logarithm, so its representable values are exponentially spaced
(Ertl, "SetSketch: Filling the gap between MinHash and HyperLogLog", 2021).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wikilake.llm.hashing import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# The paper's base and rate for two-byte registers, which suit sets of 1 to 10^18 elements.
_BASE = 1.001
_RATE = 20.0

_POINTS_PER_STEP = 2**15


def sketch(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per array of element hashes. An empty set yields all zeros.

    Each element generates the ascending points of a Poisson process and assigns each to a random
    register. It stops at the first point that cannot lower any minimum, usually its first point.
    """
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    states = np.concatenate(sets)
    points = np.zeros(len(set_ids))
    while len(states):
        steps = np.arange(
            1, 2 + min(_POINTS_PER_STEP // len(states), NUM_REGISTERS), dtype=np.uint64
        )
        next_states = states + steps[:, None] * GOLDEN_GAMMA
        bits = mix64(next_states)
        gaps = -np.log(((bits >> np.uint64(12)).astype(np.int64) + 0.5) / 2**52)
        gaps[0] += points
        next_points = np.cumsum(gaps, axis=0)
        flat_indices = set_ids * NUM_REGISTERS + (
            bits & np.uint64(NUM_REGISTERS - 1)
        ).astype(np.int64)
        np.minimum.at(
            minima.reshape(-1), flat_indices.reshape(-1), next_points.reshape(-1)
        )
        active = next_points[-1] < minima.max(axis=1)[set_ids]
        states = next_states[-1, active]
        points = next_points[-1, active]
        set_ids = set_ids[active]
    levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def from_bytes(sketches: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), REGISTER_DTYPE).reshape(-1, NUM_REGISTERS)


def band_width(similarity: float, miss_chance: float) -> int:
    """Return the largest LSH band width, in registers, that meets the false-negative bound.

    Sets with the given ``similarity`` must share no band with probability at most ``miss_chance``.
    Falls back to 1 if no width qualifies.
    """
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - similarity**w) ** (NUM_REGISTERS // w) <= miss_chance
    )
    return max(valid_widths, default=1)


class JaccardEstimator:
    """Estimates Jaccard similarity from pairs of sketches and their set cardinalities.

    Let u and v be each set's fraction of the summed cardinalities. A register of the first sketch
    is higher with probability u - vJ and lower with probability v - uJ. Using the higher, lower and
    equal counts is more accurate than counting only equal registers. The base is close enough to 1
    that the maximum-likelihood estimate has a closed form.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, n_first, n_second):
        self._higher = np.count_nonzero(first > second, axis=-1)
        self._lower = np.count_nonzero(first < second, axis=-1)
        self._u = n_first / (n_first + n_second)
        self._v = 1 - self._u

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the Jaccard similarity."""
        u, v = self._u, self._v
        a = u**2 * (NUM_REGISTERS - self._higher)
        b = v**2 * (NUM_REGISTERS - self._lower)
        root = np.sqrt((a - b) ** 2 + 4 * self._higher * self._lower * (u * v) ** 2)
        return (a + b - root) / (2 * NUM_REGISTERS * u * v)

    def may_reach(self, threshold: float, miss_chance: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out similarity >= ``threshold``."""
        estimate = self.similarity()
        log_ratio = self._log_likelihood(threshold) - self._log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(miss_chance))

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_higher = self._u - self._v * similarity
        p_lower = self._v - self._u * similarity
        probs = np.maximum(
            [p_higher, p_lower, 1 - p_higher - p_lower], np.finfo(float).tiny
        )
        counts = [self._higher, self._lower, NUM_REGISTERS - self._higher - self._lower]
        return (np.log(probs) * counts).sum(axis=0)
