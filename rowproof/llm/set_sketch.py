"""SetSketch (Ertl, VLDB 2021): each register stores the truncated log of a minimum of exponentially distributed hashes.

The sketch of a union is the element-wise maximum of the registers, and the collision probability of a register
approximates the Jaccard similarity of two sets. Registers are 16 bits, so a band of four fits in one 64-bit integer.
"""

from __future__ import annotations

import numpy as np

from rowproof.llm.batches import GOLDEN_GAMMA, splitmix64

NUM_REGISTERS = 128
REGISTERS_PER_BAND = 4
_BASE = 1.001
_RATE = 20.0
_WIDEST_DRAW = 8
_SEARCH_STEPS = 24


def sketch(elements: np.ndarray, set_indices: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute the registers for a batch of sets, given their 64-bit elements and each element's set index.

    Each element generates ascending points of a Poisson process and assigns each to a random register. It stops once
    its last point is at or above all register minima of its set, so most elements of a large set need only one draw.
    """
    minima = np.full((n_sets, NUM_REGISTERS), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        batch_size = min(max(n_drawn, 1), _WIDEST_DRAW)
        bits = splitmix64(
            elements[:, None]
            + GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        )
        gaps = np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52) / -(
            _RATE * NUM_REGISTERS
        )
        points = last_points[:, None] + gaps.cumsum(axis=1)
        register_indices = set_indices[:, None] * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        active = points[:, -1] < minima.max(axis=1)[set_indices]
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[active, -1]
        n_drawn = n_drawn + batch_size
    return np.clip(np.floor(1 - np.log(minima) / np.log(_BASE)), 0, 2**16 - 1).astype(
        "<u2"
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimator:
    """Maximum likelihood estimator of Jaccard similarity, for pairs of sketches of non-empty sets of known size.

    It uses the number of registers that are larger on each side, not just the number that are equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._larger = (left > right).sum(axis=1)
        self._smaller = (left < right).sum(axis=1)
        self._left = left_sizes / (left_sizes + right_sizes)
        self.upper_bound = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        def probability_larger(relative_size: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                relative_size - (1 - relative_size) * jaccard, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_larger = probability_larger(self._left)
        p_smaller = probability_larger(1 - self._left)
        n_equal = NUM_REGISTERS - self._larger - self._smaller
        return (
            self._larger * np.log(p_larger)
            + self._smaller * np.log(p_smaller)
            + n_equal * np.log1p(-p_larger - p_smaller)
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate. The log-likelihood is concave, so bisection finds its maximum."""
        low = np.zeros(len(self.upper_bound))
        high = self.upper_bound
        for _ in range(_SEARCH_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 64
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(
                mid - delta
            )
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2
