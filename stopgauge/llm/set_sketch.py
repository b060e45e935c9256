"""SetSketch (Ertl, 2021): a mergeable sketch whose registers also serve as a locality-sensitive hash signature."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")
POINTS_PER_PASS = 1 << 16

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class SetSketch:
    """Sketch with registers ``floor(1 - log_base(x))``, where ``x`` is the minimum of one exponential draw per element.

    The probability that two sets match in a register is approximately their Jaccard similarity. With the
    defaults, the probability of sharing no LSH band is 5e-7 at similarity 0.8 and 2e-16 at similarity 0.9.
    The likelihood-ratio test has a false negative rate below ``exp(-evidence)``.
    """

    bands: int = 48
    band_width: int = 6
    base: float = 1.001
    rate: float = 20.0
    evidence: float = 16.0

    @property
    def size(self) -> int:
        return self.bands * self.band_width

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros.

        Each element generates ascending, exponentially spaced points and assigns them to random registers.
        Sampling stops once a point cannot lower any minimum, so the cost is about one draw per element.
        """
        elements = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        minima = np.full((len(sets), self.size), np.inf)
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            batch_size = min(self.size, max(1, POINTS_PER_PASS // len(elements)))
            bits = _random_bits(
                elements,
                np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64),
            )
            spacings = -np.log(((bits >> 32) + 0.5) / 2**32)
            spacings[:, 0] += last_points
            points = spacings.cumsum(axis=1)
            register_indices = ((bits & 0xFFFFFFFF) * self.size >> 32).astype(
                np.int64
            ) + self.size * set_ids[:, None]
            np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
            active = points[:, -1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[active, -1]
            n_drawn = n_drawn + batch_size
        levels = 1 - np.log(minima / (self.size * self.rate)) / np.log(self.base)
        return np.clip(np.floor(levels), 0, np.iinfo(REGISTER_DTYPE).max).astype(
            REGISTER_DTYPE
        )

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def estimate(
        self, query: np.ndarray, candidates: np.ndarray, size_ratios: np.ndarray
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity between ``query`` and each candidate.

        ``size_ratios`` holds the query set's size divided by the sum of both set sizes, for each pair.
        """
        return self._most_likely(self._outcomes(query, candidates), size_ratios)

    def may_reach(
        self,
        threshold: float,
        query: np.ndarray,
        candidates: np.ndarray,
        size_ratios: np.ndarray,
    ) -> np.ndarray:
        """Use a likelihood-ratio test to check whether each candidate's similarity could be at least ``threshold``.

        The caller must ensure that this similarity is attainable given the set sizes.
        """
        counts = self._outcomes(query, candidates)
        estimate = self._most_likely(counts, size_ratios)
        log_ratio = self._log_likelihood(
            counts, size_ratios, estimate
        ) - self._log_likelihood(counts, size_ratios, threshold)
        return (estimate >= threshold) | (log_ratio <= self.evidence)

    def _outcomes(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the query registers that are higher than, lower than and equal to those of each candidate."""
        higher = np.count_nonzero(query > candidates, axis=1)
        lower = np.count_nonzero(query < candidates, axis=1)
        return np.array([higher, lower, self.size - higher - lower])

    def _most_likely(self, counts: np.ndarray, size_ratios: np.ndarray) -> np.ndarray:
        """Solve for the root of the likelihood's derivative, a quadratic equation when ``base`` is close to 1."""
        (higher, lower, equal), u, v = counts, size_ratios, 1 - size_ratios
        a = u * u * (equal + lower)
        b = v * v * (equal + higher)
        return (a + b - np.sqrt((a - b) ** 2 + 4 * higher * lower * (u * v) ** 2)) / (
            2 * self.size * u * v
        )

    def _log_likelihood(
        self,
        counts: np.ndarray,
        size_ratios: np.ndarray,
        similarity: np.ndarray | float,
    ) -> np.ndarray:
        diff_ratios = np.array(
            [
                size_ratios - (1 - size_ratios) * similarity,
                1 - size_ratios - size_ratios * similarity,
            ]
        )
        mismatch_probs = -np.log1p(diff_ratios * (1 / self.base - 1)) / np.log(
            self.base
        )
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (counts * np.log(np.maximum(probs, 1e-12))).sum(axis=0)


def _random_bits(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the values at ``positions`` in each seed's SplitMix64 stream."""
    bits = seeds[:, None] + positions * np.uint64(_GAMMA)
    bits = (bits ^ bits >> 30) * np.uint64(_FIRST_MIX)
    bits = (bits ^ bits >> 27) * np.uint64(_SECOND_MIX)
    return bits ^ bits >> 31
