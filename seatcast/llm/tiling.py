"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from seatcast.llm.hashing import RollingHash


class Tile(NamedTuple):
    """A span of ``length`` tokens common to the item and the text."""

    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.tolist()
        self.marked = bytearray(len(tokens))
        self._running = RollingHash(tokens)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start offset and hash of every unmarked window of ``length`` tokens."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.marked, dtype=np.int64)])
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return zip(starts.tolist(), self._running.windows(length)[starts].tolist())

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = b"\x01" * length


class _GreedyTiler:
    def __init__(self, item: np.ndarray, text: np.ndarray):
        self.item = _TokenSequence(item)
        self.text = _TokenSequence(text)

    def _agree(self, item_pos: int, text_pos: int) -> bool:
        item, text = self.item, self.text
        if not (0 <= item_pos < len(item.tokens) and 0 <= text_pos < len(text.tokens)):
            return False
        return item.tokens[item_pos] == text.tokens[text_pos] and not (
            item.marked[item_pos] or text.marked[text_pos]
        )

    def _maximal_matches(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield unmarked matches of at least ``min_length`` tokens.

        Each is ``(-length, item_pos, text_pos)``, so the longest sorts first. Hash collisions are
        not checked here; the tokens themselves are compared before a tile is created.
        """
        item_starts = defaultdict(list)
        for item_pos, window_hash in self.item.free_windows(min_length):
            item_starts[window_hash].append(item_pos)
        for text_pos, window_hash in (
            self.text.free_windows(min_length) if item_starts else ()
        ):
            for item_pos in item_starts.get(window_hash, ()):
                if not self._agree(item_pos - 1, text_pos - 1):
                    lengths = itertools.count(min_length)
                    yield -next(
                        n
                        for n in lengths
                        if not self._agree(item_pos + n, text_pos + n)
                    ), item_pos, text_pos

    def lay(self, min_length: int) -> Iterator[Tile]:
        """Mark and yield every tile of at least ``min_length`` tokens, longest first."""
        heap = sorted(self._maximal_matches(min_length))
        while heap and bytes(min_length) in self.item.marked:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            match_mask = [
                self._agree(item_pos + n, text_pos + n) for n in range(-neg_length)
            ]
            if all(match_mask):
                self.item.mark(item_pos, len(match_mask))
                self.text.mark(text_pos, len(match_mask))
                yield Tile(item_pos, text_pos, len(match_mask))
                continue
            # This match overlaps an earlier tile, so requeue its remaining unmarked segments.
            for is_match, segment in itertools.groupby(
                range(len(match_mask)), match_mask.__getitem__
            ):
                offsets = list(segment)
                if is_match and len(offsets) >= min_length:
                    heapq.heappush(
                        heap,
                        (-len(offsets), item_pos + offsets[0], text_pos + offsets[0]),
                    )


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return common spans of at least ``min_match`` tokens, chosen greedily, longest first.

    Tiles do not overlap in either sequence. Ties are broken by the earliest start in the item, then
    in the text. Tokens are unsigned 64-bit values.
    """
    tiler, tiles = _GreedyTiler(item, text), []
    search_length = min(len(item), len(text))
    while search_length > min_match:
        tiles += tiler.lay(search_length)
        search_length //= 2
    return tiles + list(tiler.lay(min_match))
