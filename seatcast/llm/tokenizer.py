"""Encode texts as token ids using a published byte-level BPE vocabulary."""

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from seatcast.llm.batches import slice_by_bytes
from seatcast.session import ship_package

# The pre-tokenization regex that the published vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Produces the same splits, but consumes long whitespace runs in chunks. Otherwise the regex engine
# would push one backtracking entry per character, and its stack is limited to a million entries.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{4096}(?=\s\s))*\s+(?!\S)"
)

# Larger slices have a lower fraction of distinct words, so deduplication saves more work.
_SLICE_BYTES = 8 << 20

# Safe to use as a delimiter because no word contains a space after a visible character.
_WORD_SEPARATOR = "! !"


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which a space follows a visible ASCII character.

    No token spans such a boundary, so a word is tokenized the same way regardless of context.
    """
    is_visible = (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    return np.flatnonzero(is_visible & (data[1:] == ord(" "))) + 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at ``find_word_starts``, returning the words and the cumulative word count per text."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[0] = is_boundary[find_word_starts(data)] = is_boundary[text_ends] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ), offsets.searchsorted(text_ends)


class _Vocabulary:
    """BPE merge ranks, with an encoder that is built lazily once per worker."""

    def __init__(self, ranks: dict[bytes, int], separator_id: int):
        self._ranks = ranks
        self._special = {_WORD_SEPARATOR: separator_id}

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        vocab_kwargs = {"mergeable_ranks": self._ranks, "special_tokens": self._special}
        return tiktoken.Encoding("bpe", pat_str=_CHUNKED_SPLIT_PATTERN, **vocab_kwargs)


class Tokenizer:
    """BPE tokenizer that loads a ``.tiktoken`` rank file on the driver and can be used in tasks.

    ``separator`` is the end-of-document id, one past the last vocabulary id; no text encodes to it.
    ``dtype`` is the little-endian storage type for ids: two bytes if they fit, otherwise four.
    """

    def __init__(self, spark: SparkSession, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self.separator = max(ranks.values()) + 1
        self.dtype = "<u2" if self.separator < 1 << 16 else "<u4"
        ship_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            _Vocabulary(ranks, self.separator)
        )

    def _encode_slice(self, texts: pa.Array) -> np.ndarray:
        words, text_ends = split_words(texts)
        dict_encoded = words.dictionary_encode()
        joined_words = _WORD_SEPARATOR.join(
            ["", *dict_encoded.dictionary.to_pylist(), ""]
        )
        ids = self._vocabulary.value.encoding.encode_to_numpy(
            joined_words, allowed_special="all"
        )
        sep_indices = np.flatnonzero(ids == self.separator)
        tokens_by_word = pa.LargeListArray.from_arrays(
            sep_indices - np.arange(len(sep_indices)), np.delete(ids, sep_indices)
        )
        tokens = tokens_by_word.take(dict_encoded.indices)
        end_offsets = tokens.offsets.to_numpy()[text_ends]
        return np.insert(
            tokens.values.to_numpy().astype(self.dtype), end_offsets, self.separator
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of the texts one slice at a time, with a separator after each text.

        Each distinct word in a slice is encoded only once.
        """
        return (
            self._encode_slice(texts[rows])
            for rows in slice_by_bytes(texts, _SLICE_BYTES)
        )
