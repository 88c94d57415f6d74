"""Monoid for aligning two tokenizations over a byte range of a text.

A *boundary* is a byte offset where a token ends in both tokenizations, and a *group* is the tokens
between two adjacent boundaries. A fragment contains the tokens that end within its range. Tokens
before its first boundary or after its last may belong to incomplete groups, so these stay open.
Merging adjacent fragments combines the left suffix and the right prefix into a closed group. The
merge is associative, so a text's fragments can be combined with any order-preserving tree reduce.
"""

from dataclasses import dataclass

import numpy as np

_EMPTY_IDS = np.zeros(0, np.int32)
_ZERO_TOKEN_COUNTS = np.zeros(2, np.int32)
_EMPTY_GROUPS = np.zeros((0, 2), np.int32)


@dataclass(frozen=True, eq=False)
class Fragment:
    """Token ids of both tokenizers, split into open ``prefix``, closed ``groups``, open ``suffix``.

    Each part is stored as (A, B) token counts. If there is no boundary, all tokens are in the
    prefix and the suffix is None. ``exact`` is False if either tokenizer altered the text.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    prefix: np.ndarray
    groups: np.ndarray
    suffix: np.ndarray | None
    exact: bool = True

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ids: np.ndarray,
        b_ends: np.ndarray,
    ) -> "Fragment":
        """Build a fragment from each tokenizer's token ids and ascending end offsets."""
        totals = np.array([len(a_ids), len(b_ids)], np.int32)
        if totals.all():
            b_idx = b_ends.searchsorted(a_ends)
            aligned = np.flatnonzero(b_ends.take(b_idx, mode="clip") == a_ends)
            if len(aligned):
                boundaries = (
                    np.stack([aligned, b_idx[aligned]], axis=1).astype(np.int32) + 1
                )
                groups = boundaries[1:] - boundaries[:-1]
                return cls(a_ids, b_ids, boundaries[0], groups, totals - boundaries[-1])
        return cls(a_ids, b_ids, totals, _EMPTY_GROUPS, None)

    def __add__(self, other: "Fragment") -> "Fragment":
        if not (self.exact and other.exact):
            return INEXACT
        ids = np.concatenate([self.a_ids, other.a_ids]), np.concatenate(
            [self.b_ids, other.b_ids]
        )
        if self.suffix is None:
            return Fragment(
                *ids, self.prefix + other.prefix, other.groups, other.suffix
            )
        merged_group = self.suffix + other.prefix
        if other.suffix is None:
            return Fragment(*ids, self.prefix, self.groups, merged_group)
        groups = np.concatenate([self.groups, [merged_group], other.groups])
        return Fragment(*ids, self.prefix, groups, other.suffix)


# The identity element, the absorbing element, and the boundary at the start of every text.
EMPTY = Fragment(_EMPTY_IDS, _EMPTY_IDS, _ZERO_TOKEN_COUNTS, _EMPTY_GROUPS, None)
INEXACT = Fragment(
    _EMPTY_IDS, _EMPTY_IDS, _ZERO_TOKEN_COUNTS, _EMPTY_GROUPS, None, exact=False
)
START = Fragment(
    _EMPTY_IDS, _EMPTY_IDS, _ZERO_TOKEN_COUNTS, _EMPTY_GROUPS, _ZERO_TOKEN_COUNTS
)
