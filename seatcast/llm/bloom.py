"""A Bloom filter that is filled by an aggregate, and is small enough to broadcast."""

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 22
_BIT_SHIFTS = (58, 52, 46)


class BloomFilter:
    """A table's one column of 64-bit hashes, in at most 32 MB.

    A huge table makes it less selective, never wrong.
    """

    def __init__(self, hashes: DataFrame):
        self._words = np.zeros(
            min(4 << hashes.count().bit_length(), _MAX_WORDS), np.int64
        )
        bits = "|".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
        )
        word = F.col("hash").bitwiseAND(len(self._words) - 1)
        filled = hashes.toDF("hash").groupBy(word).agg(F.bit_or(F.expr(bits))).toArrow()
        self._words[filled.column(0).to_numpy()] = filled.column(1).to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = functools.reduce(
            np.bitwise_or, (1 << (hashes >> n & 63) for n in _BIT_SHIFTS)
        )
        return self._words[hashes & (len(self._words) - 1)] & bits == bits
