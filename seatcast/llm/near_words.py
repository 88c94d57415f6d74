"""Task-local search for word pairs at edit distance 1.

A substitution decrements one of a word's letter counts and increments another, while a deletion
only decrements one. A range search over count vectors therefore finds the only anagram classes that
can contain a match, and identifies which letter to remove and which to insert. That leaves letter
order to verify. The edit is applied to each word and the result is looked up by hash, so comparing
two classes costs the sum of their sizes rather than the product.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from seatcast.llm.hashing import splitmix64
from seatcast.llm.kd_tree import KdTree

# Words contain only Latin-1 letters, so each letter code fits in one byte.
ALPHABET_SIZE = 256


class WordMatrix:
    """Equal-length words stored as a (word, position) matrix of letter codes."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        combined = (
            words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        )
        word_list = pa.LargeListArray.from_arrays([0, len(words)], combined)
        joined = (
            pc.binary_join(word_list, pa.scalar("", words.type))[0]
            .as_py()
            .encode("latin-1")
        )
        self.letters = np.frombuffer(joined, np.uint8).reshape(len(words), -1)
        self.length = self.letters.shape[1]

    def counts(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a (word, letter) count matrix, ignoring letters outside ``alphabet``."""
        letter_to_column = np.full(ALPHABET_SIZE, len(alphabet))
        letter_to_column[alphabet] = np.arange(len(alphabet))
        shape = len(self.letters), len(alphabet) + 1
        flat_indices = (
            np.arange(shape[0])[:, None] * shape[1] + letter_to_column[self.letters]
        )
        counts = np.bincount(flat_indices.ravel(), minlength=np.prod(shape)).reshape(
            shape
        )
        return counts[:, :-1].astype(np.int8 if self.length < 128 else np.int32)

    def classes(self, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct count vectors (anagram classes) and each word's class ID."""
        counts = self.counts(alphabet)
        _, first_indices, class_ids = np.unique(
            counts.view(f"V{counts[0].nbytes}"), True, True
        )
        return counts[first_indices], class_ids.ravel()

    @cached_property
    def _weights(self) -> np.ndarray:
        """Position weights. A word's hash is the dot product of its letters and ``_weights[1:]``."""
        return splitmix64(np.arange(self.length + 1, dtype=np.uint64))

    def hashes(self) -> np.ndarray:
        return self.letters @ self._weights[1:]

    def hashes_without(self, closing_up: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each letter of each word, return the hash without it and its position weight.

        If ``closing_up`` is true, the following letters shift left to fill the gap.
        """
        terms = self.letters * self._weights[1:]
        weights = self._weights[1:]
        suffix_terms = self.letters * self._weights[:-1] if closing_up else terms
        suffix_sums = suffix_terms.sum(axis=1, keepdims=True) - suffix_terms.cumsum(
            axis=1
        )
        return (terms.cumsum(axis=1) - terms + suffix_sums).ravel(), np.tile(
            weights, len(terms)
        )


class _InvertedIndex:
    """Map each key to the positions where it occurs."""

    def __init__(self, keys: np.ndarray):
        codes, unique_keys = pd.factorize(keys)
        self._keys = pd.Index(unique_keys)
        self._places = np.argsort(codes)
        self._borders = np.append(0, np.bincount(codes).cumsum())

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``keys``, indexed position) for every occurrence of each key."""
        codes = self._keys.get_indexer(keys)
        matched = np.flatnonzero(codes >= 0)
        starts = self._borders[codes[matched]]
        ends = self._borders[codes[matched] + 1]
        sizes = ends - starts
        entries = np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
        return matched.repeat(sizes), self._places[entries]


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check row by row that two letter matrices match except for one letter of ``longer``."""
    width = shorter.shape[1]
    prefix_matches = np.logical_and.accumulate(longer[:, :width] == shorter, axis=1)
    suffix_matches = np.logical_and.accumulate(
        (longer[:, -width:] == shorter)[:, ::-1], axis=1
    )
    return (
        prefix_matches.sum(axis=1) + suffix_matches.sum(axis=1) >= longer.shape[1] - 1
    )


class WordIndex:
    """A k-d tree index of distinct, equal-length words, with one leaf per anagram class.

    ``alphabet`` must contain every letter of both the indexed words and the query words.
    """

    def __init__(self, words: WordMatrix, alphabet: np.ndarray):
        self._words, self._alphabet = words, alphabet
        self._tree = KdTree.build(words.classes(alphabet)[0])
        self._by_hash = _InvertedIndex(words.hashes())

    def near(self, queries: WordMatrix) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query word, indexed word) index pairs at edit distance 1.

        Query words must be the same length as the indexed words or one letter longer. An
        equal-length pair is reported only when the query word comes first in code-point order.
        """
        is_substitution = queries.length == self._words.length
        vectors, class_ids = queries.classes(self._alphabet)
        # Deleting any letter in a run of equal letters gives the same word, so only try the first.
        editable = np.ones(queries.letters.shape, bool)
        editable[:, 1:] = is_substitution | (
            queries.letters[:, 1:] != queries.letters[:, :-1]
        )
        class_letter_keys = class_ids[:, None] * ALPHABET_SIZE + queries.letters
        letter_index = _InvertedIndex(np.where(editable, class_letter_keys, -1).ravel())
        partial_hashes, weights = queries.hashes_without(closing_up=not is_substitution)

        for query_class, leaf in self._tree.search(
            vectors, gain=int(is_substitution), loss=1
        ):
            delta = self._tree.low.take(leaf, axis=0) - vectors.take(
                query_class, axis=0
            )
            removed = self._alphabet[delta.argmin(axis=1)]
            inserted = self._alphabet[delta.argmax(axis=1)] * is_substitution
            selected = np.flatnonzero((removed < inserted) | (not is_substitution))
            edit_idx, letter_idx = letter_index.of(
                query_class[selected] * ALPHABET_SIZE + removed[selected]
            )
            probe_idx, match_idx = self._by_hash.of(
                partial_hashes[letter_idx]
                + inserted[selected[edit_idx]] * weights[letter_idx]
            )
            query_idx = letter_idx[probe_idx] // queries.length
            verified = _is_one_edit_apart(
                queries.letters[query_idx], self._words.letters[match_idx]
            )
            yield query_idx[verified], match_idx[verified]
