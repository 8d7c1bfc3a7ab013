"""Build word shingle sets for documents, and their prefixes under several global orderings for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tallyloom.llm.words import Words, hash_ngrams

SIGNATURE_SCHEMA = "doc_id long, text_hash long, digest binary, size long, prefix array<long>, may_lack long"
SET_SCHEMA = (
    "set_id long, digest binary, shingles array<long>, prefixes array<array<long>>"
)


@dataclass(frozen=True)
class Shingling:
    """Builds sets of ``words``-word shingles. Two sets match if their Jaccard similarity is at least ``percent``%.

    Shingles are stored as 64-bit hashes. A set's prefix is its first ``slack + 1`` shingles. Under any
    global ordering, the first common shingle of two matching sets appears in both prefixes.
    """

    words: int
    percent: int

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return sizes * (100 - self.percent) // 100

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the digest, size and extended prefix (in hash order) of each document's shingle set.

        Extending the prefixes of matching sets by ``n`` shingles guarantees ``n`` more in common. A document
        therefore has no match if more than ``may_lack`` of its prefix shingles appear in no other prefix.
        """
        for batch in batches:
            shingles, offsets = self._sets(batch["text"])
            sizes = np.diff(offsets)
            prefix_lengths = np.minimum(self.slack(sizes) + 1 + sizes // 10, sizes)
            min_overlap = 1 + (sizes - self.slack(sizes)) // 10
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            prefixes = pa.ListArray.from_arrays(
                counts_to_offsets(prefix_lengths),
                shingles[concat_ranges(offsets[:-1], prefix_lengths)],
            )
            columns = {
                "digest": digests,
                "size": sizes,
                "prefix": prefixes,
                "may_lack": prefix_lengths - min_overlap,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]} | columns
            )

    def sets(
        self, batches: Iterator[pa.RecordBatch], orders: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the full shingle set of each ``text`` and its prefixes under ``orders`` pseudo-random orderings."""
        for batch in batches:
            shingles, offsets = self._sets(batch["text"])
            shingle_sets = np.split(shingles, offsets[1:-1])
            prefixes = [
                [self._prefix(shingle_set, seed) for seed in range(orders)]
                for shingle_set in shingle_sets
            ]
            columns = {"shingles": pa.ListArray.from_arrays(offsets, shingles)}
            columns["prefixes"] = pa.array(prefixes, pa.list_(pa.list_(pa.int64())))
            yield pa.record_batch(
                {"set_id": batch["set_id"], "digest": batch["digest"]} | columns
            )

    def _prefix(self, shingles: np.ndarray, seed: int) -> np.ndarray:
        last_index = self.slack(len(shingles))
        return shingles[
            np.argpartition(mix64(shingles + seed), last_index)[: last_index + 1]
        ]

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, as a flat array and per-text offsets."""
        words = Words(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.words - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts + padding - self.words + 1, 0)
        starts = concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
        shingles = hash_ngrams(hashes, self.words)[starts].view(np.int64)
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        distinct_indices = find_runs(counts_to_parent_indices(counts), shingles)[0]
        return shingles[distinct_indices], np.searchsorted(
            distinct_indices, counts_to_offsets(counts)
        )
