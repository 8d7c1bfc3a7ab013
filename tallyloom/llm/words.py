"""Vectorised word splitting and hashing for batches of text, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.arrays import (
    flatten_bytes,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """Word boundaries for a batch of texts, split on the bytes in ``separators``. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    ``offsets[t]``. Its bytes start at ``text_offsets[t]`` in ``data`` and are followed by one added space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.text_offsets = flatten_bytes(space_terminated)
        padded = data.tobytes() + b" " * 8
        self.data = np.frombuffer(padded, np.uint8, len(data))
        self._eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=1)
        in_word = np.frombuffer(
            padded.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(self.starts, lengths)
            + lengths.astype(np.uint64) * _NGRAM_HASH_BASE
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = self.leading_bytes(
                self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
            remaining = remaining[lengths[remaining] > offset + 8]
        for word_index in remaining:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        return (
            self._eight_bytes_at[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``size``-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_parent_indices(
            counts
        )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` elements at each position. Hashes of n-grams that run past the end are invalid."""
    combined = hashes.copy()
    for step in range(1, size):
        combined *= _NGRAM_HASH_BASE
        combined[:-step] += hashes[step:]
    return mix64(combined)
