"""Vectorized word extraction. A word is a lowercased run of letters, marks and digits."""

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatcast.llm.hashing import RollingHash

# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-word characters."""
    chars = map(chr, range(_LETTER_PLANES_END))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0 for c in chars
    )
    return np.fromiter(lowercased, np.uint32, _LETTER_PLANES_END)


class CodePoints:
    """The concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        joined = "".join(f"{text}\n" for text in texts.to_pylist())
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.letters = _build_lowercase_table().take(self.points, mode="clip")
        self.text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1, dtype=np.int64)

    def count_by_text(self, places: np.ndarray) -> np.ndarray:
        """Count how many of the ascending offsets in ``places`` fall within each text."""
        return np.diff(np.searchsorted(places, self.text_ends), prepend=0)


class WordSpans:
    """The start and end offsets of each word, and the index of the text that contains it."""

    def __init__(self, code_points: CodePoints):
        boundaries = np.flatnonzero(np.diff(code_points.letters != 0, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._running = RollingHash(code_points.letters)
        self.counts = code_points.count_by_text(self._starts)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self._running.between(self._starts, self._ends)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each word's first ``prefix_length`` characters, distinctly from whole-word hashes."""
        return ~self._running.between(
            self._starts, np.minimum(self._starts + prefix_length, self._ends)
        )
