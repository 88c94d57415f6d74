"""A keyed, invertible permutation of 0 to n-1 that any task can compute without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from seatcast.llm.hashing import splitmix64


class FeistelPermutation:
    """Eight-round Feistel network over the smallest even bit width that covers ``range(size)``.

    Out-of-range outputs are re-encrypted until they fall below ``size``. This cycle-walking
    (Black and Rogaway, 2002) keeps the mapping bijective and takes under four passes on average.
    """

    def __init__(self, size: int, key: int):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._half_mask = (1 << self._half_bits) - 1
        self._round_keys = np.frombuffer(
            hashlib.sha512(str(key).encode()).digest(), "<u8"
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left = values >> self._half_bits
            right = values & self._half_mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & self._half_mask)
            return right << self._half_bits | left

        return apply_rounds

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if np.any(values >= self._size):
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        apply_rounds = self._network(round_keys)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = apply_rounds(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys[::-1])
