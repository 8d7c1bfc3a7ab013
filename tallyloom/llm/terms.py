"""Extract terms from text as 64-bit hashes: lowercased unigrams, bigrams and prefix stems."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    find_runs,
)
from tallyloom.llm.words import Words, hash_ngrams

DOC_FREQUENCY_SCHEMA = "term long, texts long"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_STEM_BYTES = (4, 5, 6, 7, 8)
_PREFILTER_BITS = 20
_RATE_WORDS = 100
_LSH_BANDS = 4


class TermOccurrences(NamedTuple):
    """A sparse document-term matrix, sorted by text index (``rows``) and then vocabulary index (``places``).

    ``rates`` holds term frequencies per 100 words, smoothed by adding 100 to the word count so that a single
    word cannot dominate a short text.
    """

    rows: np.ndarray
    places: np.ndarray
    rates: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, vocabulary: np.ndarray) -> TermOccurrences:
        """Find the ``vocabulary`` terms in each full text."""
        words = _split_normalized_words(texts)
        value_set = pa.array(vocabulary)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
        candidates = [
            (rows, terms, prefilter[terms >> 64 - _PREFILTER_BITS])
            for rows, terms in _hash_terms(words)
        ]
        text_indices = np.concatenate([rows[mask] for rows, _, mask in candidates])
        term_indices = pc.index_in(
            np.concatenate([terms[mask] for _, terms, mask in candidates]), value_set
        )
        pairs = (
            text_indices[term_indices.is_valid().to_numpy(False)] << 32
            | term_indices.drop_null().to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        rows, term_indices = np.divmod(pairs, 2**32)
        return cls(
            rows,
            term_indices,
            counts * _RATE_WORDS / (words.counts[rows] + _RATE_WORDS),
        )

    @classmethod
    def collected(cls, occurrences: pa.StructArray) -> TermOccurrences:
        """Build the matrix from a collected ``term_occurrences`` column."""
        term_indices, rates = occurrences.flatten()
        rows = counts_to_parent_indices(term_indices.value_lengths().to_numpy())
        return cls(rows, term_indices.flatten().to_numpy(), rates.flatten().to_numpy())


def term_occurrences(vocabulary: np.ndarray) -> Column:
    """Return the ascending vocabulary indices (``places``) and frequencies (``rates``) of the terms in ``text``."""

    def find_terms(texts: pa.Array) -> pa.Array:
        rows, *values = TermOccurrences.find(texts, vocabulary)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
        lists = [pa.ListArray.from_arrays(offsets, column) for column in values]
        return pa.StructArray.from_arrays(lists, ["places", "rates"])

    return F.arrow_udf(find_terms, "places array<long>, rates array<double>")("text")


def minhash_bands() -> Column:
    """Return the LSH band hashes of each ``text``. Near-duplicates are very likely to share at least one.

    Each band combines two MinHashes of the text's word trigrams. Texts with fewer than three words have no bands.
    """

    def compute_bands(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        starts, rows = words.grams(3)
        shingles, (run_starts, _) = hash_ngrams(words.hashes(), 3)[starts], find_runs(
            rows
        )
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(mix64(shingles + seed), run_starts)
                for seed in range(2 * _LSH_BANDS)
            ]
        )
        bands = (
            (minhashes[:, :_LSH_BANDS] ^ minhashes[:, _LSH_BANDS:])
            .ravel()
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(_LSH_BANDS * (words.counts >= 3)), bands
        )

    return F.arrow_udf(compute_bands, "array<long>")("text")


def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term within each batch of ``text``."""
    for batch in batches:
        for rows, terms in _hash_terms(_split_normalized_words(batch["text"])):
            distinct_pairs = (
                pa.table({"row": rows, "term": terms})
                .group_by(["row", "term"], use_threads=False)
                .aggregate([])
            )
            yield pa.record_batch(
                distinct_pairs["term"].value_counts().flatten(), ["term", "texts"]
            )


def _split_normalized_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _SEPARATORS,
    )


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for unigrams, then bigrams, then stems of each length."""
    rows = counts_to_parent_indices(words.counts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    yield rows, hashes.view(np.int64)
    bigram_starts, bigram_rows = words.grams(2)
    yield bigram_rows, hash_ngrams(hashes, 2)[bigram_starts].view(np.int64)
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths > size)
        yield rows[word_indices], mix64(
            words.leading_bytes(words.starts[word_indices], size)
        ).view(np.int64)
