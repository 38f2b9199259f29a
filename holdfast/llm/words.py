"""Vectorized word tokenization for a chunk of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.tasks import Texts

WHITESPACE = b" \t\n\v\f\r"


class Words:
    """The words of a chunk of texts, split on ``separators``, which must be ASCII characters.

    Words are indexed across the whole chunk: text ``i`` contains words ``offsets[i]`` up to
    ``offsets[i + 1]``, and ``starts`` holds each word's byte offset. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: Texts, separators: bytes = WHITESPACE, lower: bool = False
    ):
        self._data = texts.data.lower() if lower else texts.data
        self._separators = separators
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            b"\0" + texts.data.translate(word_byte_table) + b"\0", bool
        )
        self._after_word = is_word_byte[:-1]
        self._boundary = is_word_byte[1:] != is_word_byte[:-1]
        self._boundary[texts.offsets] = True
        self.starts = np.flatnonzero(self._boundary & is_word_byte[1:])
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @cached_property
    def values(self) -> pa.Array:
        ends = np.flatnonzero(self._boundary & self._after_word)
        value_offsets = np.concatenate([[0], np.cumsum(ends - self.starts)])
        word_bytes = self._data.translate(None, self._separators)
        buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes.take(encoded.indices.to_numpy())
