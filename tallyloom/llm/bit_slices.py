"""A bit-sliced index over a block of integer vectors, with top-k search using bitmap arithmetic.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A bitmap stores one bit
per row, packed into 64-bit words. A slice is the bitmap for one bit position of one attribute.
"""

from __future__ import annotations

from typing import Any

import numpy as np

BLOCK_SCHEMA = "ids binary, lows binary, depth long, slices binary"


def build_sliced_block(ids: np.ndarray, vectors: np.ndarray) -> dict[str, Any]:
    """Build an index block matching ``BLOCK_SCHEMA``. Rows must be sorted by ascending ID.

    Each attribute is encoded in ``depth`` slices as an offset from its minimum value in the block.
    """
    lows = vectors.min(axis=0)
    offsets = np.pad((vectors - lows).T, ((0, 0), (0, -len(ids) % 64)))
    depth = max(int(offsets.max(initial=0)).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmap(offsets >> bit & 1) for bit in range(depth)], axis=1
    )
    return {
        "ids": ids.tobytes(),
        "lows": lows.tobytes(),
        "depth": depth,
        "slices": slices.tobytes(),
    }


class SlicedBlock:
    """A searchable index block, deserialised from the output of ``build_sliced_block``."""

    def __init__(self, ids: bytes, lows: bytes, depth: int, slices: bytes) -> None:
        self.ids = np.frombuffer(ids, np.int64)
        self.lows = np.frombuffer(lows, np.int64)
        self.depth = depth
        bitmaps = np.frombuffer(slices, "<u8").reshape(
            len(self.lows) * depth, (len(self.ids) + 63) // 64
        )
        self._slices = np.concatenate([bitmaps, ~bitmaps])

    def top(
        self, weights: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores, unsorted, of the top ``k`` rows by inner product with ``weights``."""
        score_slices = self._weighted_sum(weights)
        tied = _pack_bitmap(
            np.concatenate(
                [self.ids != excluded_id, np.zeros(-len(self.ids) % 64, bool)]
            )
        )
        selected = np.zeros_like(tied)
        for score_slice in score_slices[::-1]:
            candidates = selected | tied & score_slice
            if np.bitwise_count(candidates).sum() > k:
                tied &= score_slice
            else:
                selected, tied = candidates, tied & ~score_slice
        # The remaining tied rows all have the cutoff score. Taking them in order breaks ties by smallest ID.
        row_indices = np.concatenate(
            [_bitmap_to_indices(selected), _bitmap_to_indices(tied)]
        )[:k]
        bits = (
            score_slices[:, row_indices // 64].astype(np.int64) >> row_indices % 64 & 1
        )
        score_offset = weights @ (self.lows + (weights < 0) * (2**self.depth - 1))
        return (
            row_indices,
            (bits << np.arange(len(score_slices))[:, None]).sum(axis=0) + score_offset,
        )

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the bit slices of each row's score minus a constant offset, least significant first.

        Uses shift-and-add: each set bit of a weight adds the attribute's slices, shifted left by that bit's
        position. Negative weights add the complemented slices instead.
        """
        attributes, shifts = np.nonzero(np.abs(weights)[:, None] >> np.arange(32) & 1)
        slice_starts = (
            attributes + len(weights) * (weights[attributes] < 0)
        ) * self.depth
        slice_indices, bit_positions = (
            starts[:, None] + np.arange(self.depth) for starts in (slice_starts, shifts)
        )
        score_slices = []
        carries = []
        max_bit_position = bit_positions.max(initial=0)
        while carries or len(score_slices) <= max_bit_position:
            score_slice, carries = _add(
                np.concatenate(
                    [
                        self._slices[slice_indices[bit_positions == len(score_slices)]],
                        *carries,
                    ]
                )
            )
            score_slices.append(score_slice)
        return np.array(score_slices)


def _add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the bitmaps at one bit position with carry-save adders, returning the sum bitmap and the carry-outs."""
    carries = []
    while num_adders := len(bitmaps) // 3:
        first = bitmaps[:num_adders]
        second = bitmaps[num_adders : 2 * num_adders]
        bitmaps = bitmaps[2 * num_adders :]
        partial_sum = first ^ second
        carries.append(first & second | partial_sum & bitmaps[:num_adders])
        bitmaps[:num_adders] ^= partial_sum
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _pack_bitmap(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.packbits(bits.astype(bool), axis=-1, bitorder="little")
    ).view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    word_indices = np.flatnonzero(bitmap)
    bit_indices = np.flatnonzero(
        np.unpackbits(bitmap[word_indices].view(np.uint8), bitorder="little")
    )
    return word_indices[bit_indices // 64] * 64 + bit_indices % 64
