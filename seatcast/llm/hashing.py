"""Vectorized 64-bit hash functions. All arithmetic is modulo 2**64."""

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 21


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@functools.lru_cache(maxsize=1)
def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases, inverses = (
        np.full(count, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    return np.cumprod(bases), np.cumprod(inverses)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._falling = _compute_powers(max(len(values), _CACHED_POWERS))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._falling[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values, indexed by start offset."""
        starts = np.arange(max(len(self._sums) - length, 0))
        return self.between(starts, starts + length)
