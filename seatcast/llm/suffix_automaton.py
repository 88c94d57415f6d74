"""A generalised suffix automaton (Blumer et al., 1985) over the substrings of token sequences.

The automaton has at most two states per token. It computes a text's matching statistics in time
linear in the length of the text, regardless of the number of sequences.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens between the text and the indexed ``sequence``.

    ``text_end`` and ``end`` are its exclusive end offsets in the text and the sequence.
    """

    sequence: int
    end: int
    text_end: int
    length: int


class SuffixAutomaton:
    """A suffix automaton whose states each represent the substrings with the same end positions.

    ``_longest`` holds the length of each state's longest substring. Only matches of at least
    ``min_lengths[s]`` tokens are reported for sequence s.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self._sequences = sequences
        self._shortest = min_lengths
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for seq_id, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while self._longest[state] >= min_lengths[seq_id]:
                    self._ends[state].append((seq_id, end))
                    state = self._link[state]

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _exactly(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            self._longest[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._next[state]:
            return self._exactly(state, token)
        new_state = self._add(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exactly(state, token)
        return new_state

    def matching_statistics(self, text: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in text:
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._next[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def maximal_matches(self, text: Sequence[int]) -> Iterator[Match]:
        """Yield every maximal exact match that meets its minimum length, ordered by ``text_end``.

        Follows suffix links from the longest match to find shorter ones with the same end offset.
        """
        min_length = min(self._shortest, default=1)
        for text_end, (state, length) in enumerate(self.matching_statistics(text), 1):
            lookahead = text[text_end : text_end + 1]
            seen = set()
            while length >= min_length:
                for seq_id, end in self._ends[state]:
                    extends_right = (
                        lookahead
                        and self._sequences[seq_id][end : end + 1] == lookahead
                    )
                    if not (
                        extends_right
                        or length < self._shortest[seq_id]
                        or (seq_id, end) in seen
                    ):
                        seen.add((seq_id, end))
                        yield Match(seq_id, end, text_end, length)
                state = self._link[state]
                length = self._longest[state]
