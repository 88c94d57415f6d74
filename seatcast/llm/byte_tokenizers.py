"""Wrappers for pretrained tokenizers whose tokens map to bytes, so their outputs can be aligned.

Inputs are spaced texts (UTF-8 bytes with a leading space), which are encoded word by word.
"""

import functools
import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from seatcast.llm.batches import slice_by_bytes
from seatcast.llm.tokenizer import split_words

_SPACE_MARKER = "▁"

# The encoders use about 100 times their input size in memory, so keep each call small.
_BYTES_PER_CALL = 1 << 15

_MAX_CACHE_BYTES = 32 << 20


class ByteTokenizer:
    """Base class that stores a vocabulary file's contents and builds the encoder lazily."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._content = file.read()

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    def _spell(self) -> Iterable[bytes]:
        """Return the bytes of every token, ordered by token id."""
        raise NotImplementedError

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word."""
        raise NotImplementedError

    @functools.cached_property
    def spellings(self) -> pa.Array:
        return pa.array(self._spell(), pa.large_binary())

    @functools.cached_property
    def widths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    def encode_words(self, words: pa.Array) -> tuple[pa.LargeListArray, pa.Array]:
        """Return each word's token ids and whether they decode back to the same word."""
        batches = (
            self._encode_words(words[rows])
            for rows in slice_by_bytes(words, _BYTES_PER_CALL)
        )
        ids = pa.concat_arrays(list(batches))
        token_bytes = pa.LargeListArray.from_arrays(
            ids.offsets, self.spellings.take(ids.values)
        )
        decoded = pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary()))
        return ids, pc.equal(decoded, words.cast(pa.large_binary()))


class ByteLevelBpe(ByteTokenizer):
    """Byte-level BPE loaded from a ``tokenizers`` file. Special tokens are encoded as plain text."""

    @functools.cached_property
    def _encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_buffer(self._content)
        if encoder.normalizer is not None:
            raise ValueError(
                "a tokenizer that normalises its text does not keep its bytes"
            )
        encoder.encode_special_tokens = True
        return encoder

    def _spell(self) -> Iterable[bytes]:
        # Visible Latin-1 characters map to their own byte; other bytes use code points from 256 up.
        extra_code_points = itertools.count(256)
        code_point_to_byte = {
            (
                byte
                if chr(byte).isprintable() and byte != ord(" ")
                else next(extra_code_points)
            ): byte
            for byte in range(256)
        }
        vocab = json.loads(self._content)["model"]["vocab"]
        return (
            token.translate(code_point_to_byte).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        [encoded] = self._encoder.encode_batch_fast([words.to_pylist()], **options)
        ids = np.array(encoded.ids, np.int32)
        word_ends = np.cumsum(pc.binary_length(words))
        offsets = self.widths.take(ids).cumsum().searchsorted(word_ends, "right")
        return pa.LargeListArray.from_arrays(np.append(0, offsets), ids)


class SentencePieceTokenizer(ByteTokenizer):
    """SentencePiece model with byte fallback. Pieces must not span word boundaries."""

    @functools.cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _spell(self) -> Iterable[bytes]:
        for token_id in range(self._encoder.vocab_size()):
            piece = self._encoder.id_to_piece(token_id)
            if _SPACE_MARKER in piece.lstrip(_SPACE_MARKER):
                raise ValueError(f"the piece {piece!r} reaches across words")
            if self._encoder.is_byte(token_id):
                yield bytes.fromhex(piece[3:5])
            else:
                yield piece.replace(_SPACE_MARKER, " ").encode()

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        # Strip the leading space, since the model adds it back unless the remaining word is empty.
        encoded = self._encoder.encode(
            [word[1:] for word in words.to_pylist()], num_threads=1
        )
        space_ids = [self._encoder.piece_to_id(_SPACE_MARKER)]
        return pa.array(
            [ids or space_ids for ids in encoded], pa.large_list(pa.int32())
        )


class TokenizerPair:
    """Encode texts with two tokenizers, deduplicating words before encoding.

    Each worker caches the first words it sees, up to a size limit. Frequent words tend to appear
    early, so later cache misses are mostly rare words.
    """

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self.a, self.b, self._known = a, b, None

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        (a_ids, a_exact), (b_ids, b_exact) = self.a.encode_words(
            words
        ), self.b.encode_words(words)
        is_lossy = pc.invert(pc.and_(a_exact, b_exact))
        return pa.record_batch(
            {"word": words, "a": a_ids, "b": b_ids, "altered": is_lossy}
        )

    def encode(
        self, spaced_texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Return both tokenizers' ids for each text, and whether both round-trip exactly."""
        words, text_ends = split_words(spaced_texts)
        cache = self._known or self._entries(words[:0])
        dict_encoded = pa.concat_arrays([cache["word"], words]).dictionary_encode()
        entries = pa.concat_batches(
            [cache, self._entries(dict_encoded.dictionary[len(cache) :])]
        )
        if entries.nbytes <= _MAX_CACHE_BYTES:
            self._known = entries

        word_entries = entries.drop_columns("word").take(
            dict_encoded.indices[len(cache) :]
        )
        exact = np.ones(len(spaced_texts), bool)
        exact[
            text_ends.searchsorted(np.flatnonzero(word_entries["altered"]), "right")
        ] = False
        ids_by_text = (
            np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[text_ends[:-1]])
            for ids in (word_entries["a"], word_entries["b"])
        )
        return zip(*ids_by_text, exact)
