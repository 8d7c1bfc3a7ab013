"""BPE encoding with end-of-word markers, for tokenizers that lowercase text and drop whitespace.

These tokenizers give a word the same ids regardless of context, so each task caches the words it has
encoded. Most words are letters with optional trailing punctuation. Their letters are passed directly to
the BPE model, which is three times faster than running the full tokenizer pipeline.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.arrays import flatten_bytes, flatten_lists, gather_and_concat
from tallyloom.llm.frames import limit_arrow_batch_size, sanitize_utf8
from tallyloom.llm.tokens import byte_alphabet, encode_each, load_tokenizer, pack_ids

Encoder = Callable[[pa.Array], pa.Array]

# Latin-1 letters, whose composition and lowercasing are the same in every Unicode version.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MAX_CACHED_WORD_LENGTH = 64


def encode_lower_cased(
    docs: DataFrame, tokenizer_path: str, table_bytes: int = 12_000_000
) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id`` and packed ``ids`` that match the tokenizers library.

    No special tokens are added. A null or blank text has no ids. Each input row produces one output row,
    regardless of its id and without a shuffle; other columns are dropped. ``table_bytes`` is the eviction
    threshold for each of a task's word caches.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_tokenizer(load_tokenizer(tokenizer_json))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = _make_word_encoder(load_tokenizer(tokenizer_json), table_bytes)
        for batch in batches:
            words, offsets = flatten_lists(pc.ascii_split_whitespace(batch["text"]))
            dict_encoded = words.dictionary_encode()
            ids = gather_and_concat(
                encode_words(dict_encoded.dictionary), dict_encoded.indices, offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    words = [_LETTERS, "It's", "12", *(f"Word{mark}" for mark in string.punctuation)]
    per_word_ids = flatten_bytes(_make_word_encoder(tokenizer, 0)(pa.array(words)))[0]
    if not np.array_equal(
        per_word_ids,
        flatten_bytes(encode_each(tokenizer, pa.array([" \n".join(words)])))[0],
    ):
        raise ValueError(
            "expected a BPE tokenizer that lower-cases, drops white space and splits off punctuation"
        )


def _make_word_encoder(tokenizer: Tokenizer, table_bytes: int) -> Encoder:
    caches = [
        _WordCache(partial(encode, tokenizer), table_bytes)
        for encode in (_apply_bpe_merges, encode_each)
    ]

    def encode_words(words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_alphabetic = pc.equal(pc.utf8_ltrim(stripped, _LETTERS), "")
        letters = pc.utf8_lower(pc.if_else(is_alphabetic, stripped, ""))
        remainder = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            caches[0].ids_of(letters), caches[1].ids_of(remainder), b""
        )

    return encode_words


class _WordCache:
    """Caches token ids by string. Above ``max_bytes`` it keeps only the older half, which holds the common words."""

    def __init__(self, encode: Encoder, max_bytes: int) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, strings: pa.Array) -> pa.Array:
        """Return the token ids of each string, encoding each distinct cache miss only once."""
        is_full = self._words.nbytes + self._ids.nbytes > self._max_bytes
        n_retained = len(self._words) // 2 if is_full else len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words[:n_retained], strings]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_retained], self._encode(self._words[n_retained:])]
        )
        return self._ids.take(dict_encoded.indices[n_retained:])


def _apply_bpe_merges(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    symbols = gather_and_concat(pa.array(byte_alphabet()), *flatten_bytes(words))
    tokenize = tokenizer.model.tokenize
    return pack_ids(
        [token.id for token in tokenize(word)]
        for word in symbols.view(pa.string()).to_numpy(False)
    )
