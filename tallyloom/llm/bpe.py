"""Byte-level BPE using a lookup table of distinct words.

Applying merges is the expensive part of BPE, and words repeat throughout a corpus. Spark therefore splits
the texts into words, encodes each distinct word once, and joins the token ids back to the documents.

Documents are dictionary-encoded in blocks, and the join uses each block's dictionary entries instead of
individual word occurrences. The documents are stored as dictionary positions and are never shuffled, and
even the most frequent word contributes only one row per block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    counts_to_offsets,
    gather_and_concat,
)
from tallyloom.llm.frames import (
    limit_arrow_batch_size,
    sanitize_utf8,
    get_shuffle_partitions,
    unwrap_rows,
)
from tallyloom.llm.storage import BucketedTable
from tallyloom.llm.tokens import as_lists, byte_alphabet, encode_each, load_tokenizer
from tallyloom.sources.scratch import temporary_folder

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_DOCUMENT_SCHEMA = (
    "block long, doc_id long, positions binary, first long, words array<string>"
)
_BYTES_PER_ENTRY = 112


def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = 2**26, passes: int = 3
) -> DataFrame:
    """Tokenize each full ``text`` and return ``doc_id`` and ``ids``, matching the tokenizers library.

    Special tokens are recognised in the text but never added. Null text yields an empty array.
    Each input row produces one output row regardless of its id; other columns are dropped.

    A new block starts once the current block's words use ``block_bytes`` of task memory. The word join is
    split into ``passes`` passes, each of which releases its shuffle data before the next.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    words = F.regexp_extract_all(
        sanitize_utf8("text"), F.lit(_build_word_pattern(tokenizer_json)), 0
    )
    words_df = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), words.alias("words")
    )
    encoded_df = words_df.mapInArrow(
        _with_memory_release(
            lambda batches: _dictionary_encode_words(batches, block_bytes)
        ),
        _DOCUMENT_SCHEMA,
    )
    with BucketedTable(spark, "block") as block_table:
        block_table.append(_align_block_columns(encoded_df))
        entries_df = block_table.read().select(
            "block", "first", F.posexplode("words").alias("place", "word")
        )
        entries_df = entries_df.selectExpr(
            "word", "block", "int(first + place) AS position"
        )
        with temporary_folder(spark) as temp_dir, BucketedTable(
            spark, "word", temp_dir
        ) as word_table:
            word_table.append(
                _tokenize_words(entries_df.select("word").distinct(), tokenizer_json)
            )
            for pass_index in range(passes):
                ids_df = entries_df.filter(
                    F.pmod(F.xxhash64("word"), F.lit(passes)) == pass_index
                ).join(word_table.read(), "word")
                block_table.append(
                    _align_block_columns(
                        ids_df.drop("word").repartition(
                            get_shuffle_partitions(docs), "block"
                        )
                    )
                )
        by_block = block_table.read().drop("first", "words").groupBy("block")
        return by_block.applyInArrow(
            _with_memory_release(_gather_token_ids), "doc_id long, ids array<int>"
        )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``text`` by decoding each row's ``ids``, including special tokens.

    Each row's distinct ids are exploded, joined to the broadcast vocabulary and streamed just ahead of the
    row itself, which avoids a shuffle. A null array decodes to an empty string, null or unknown ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    distinct_ids = F.array_distinct(
        F.coalesce(F.col("ids").cast("array<int>"), F.array())
    )
    wrapped_df = limit_arrow_batch_size(encoded_df).select(
        F.struct("*").alias("row"), distinct_ids.alias("needed")
    )
    ids_with_sentinel = F.array_append("needed", F.lit(None).cast("int"))
    exploded_df = wrapped_df.select(
        "row",
        F.size("needed").alias("end"),
        F.posexplode(ids_with_sentinel).alias("place", "id"),
    )
    exploded_df = exploded_df.select(
        F.when(F.col("place") == F.col("end"), F.col("row")).alias("row"), "id"
    )
    joined_df = exploded_df.join(
        F.broadcast(build_vocab_table(encoded_df.sparkSession, tokenizer_path)),
        "id",
        "left",
    )
    decoded_df = joined_df.mapInArrow(
        _decode_batches, joined_df.select("row", F.lit("").alias("text")).schema
    )
    return unwrap_rows(decoded_df, text=F.col("text"))


def build_vocab_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Return the vocabulary as a table mapping each token ``id`` to its raw bytes, ``piece``."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _build_word_pattern(tokenizer_json)
    vocabulary = load_tokenizer(tokenizer_json).get_vocab()
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= {*token}
            else token.encode()
        )
        for token in vocabulary
    ]
    return spark.createDataFrame(
        pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})
    )


def _build_word_pattern(tokenizer_json: str) -> str:
    """Build a regex that splits only at pre-tokenizer boundaries, so words can be encoded independently.

    It splits around whitespace, and between a word's leading letters and a following ASCII character.
    Finer splits are left to the tokenizer, whose Unicode tables are newer than the JVM's.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or config["normalizer"]
        or not all(map(_is_within_word, added_tokens))
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer with the usual split and no normaliser"
        )
    space = r"\p{IsWhite_Space}"
    non_space = r"\P{IsWhite_Space}"
    segment_end = "|".join(
        [r"\z", *(rf"\Q{token['content']}\E" for token in added_tokens)]
    )
    return rf" ?\p{{L}}++(?![^\x00-\x7F])| ?{non_space}++|{space}+(?={space}|{segment_end})|{space}"


def _is_within_word(token: dict) -> bool:
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (is_context_sensitive or content[0].isalpha()) and content.split() == [
        content
    ]


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each document as ``positions`` in its block's word dictionary.

    The first row of each batch holds the new dictionary ``words``, starting at position ``first``. They are
    sorted by descending frequency so that most positions encode as short varints.
    """
    block_id, word_to_position, size_bytes = (
        TaskContext.get().partitionId() << 32,
        {},
        0,
    )
    for batch in batches:
        if size_bytes >= block_bytes:
            block_id, word_to_position, size_bytes = block_id + 1, {}, 0
        occurrences, offsets = flatten_lists(batch["words"])
        encoded = occurrences.dictionary_encode()
        first_position = len(word_to_position)
        frequency_order = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        words = encoded.dictionary.take(frequency_order)
        word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        positions = np.array(
            [
                word_to_position.setdefault(word, len(word_to_position))
                for word in word_bytes
            ],
            np.int64,
        )
        new_words = words.filter(positions >= first_position)
        size_bytes += (
            new_words.nbytes + _BYTES_PER_ENTRY * len(new_words) + len(occurrences)
        )
        columns = {"block": np.full(len(batch), block_id), "doc_id": batch["doc_id"]}
        columns["positions"] = gather_and_concat(
            _to_varints(positions[np.argsort(frequency_order)]),
            encoded.indices,
            offsets,
        )
        columns |= {
            "first": np.full(len(batch), first_position),
            "words": _list_in_first_row(new_words, len(batch)),
        }
        yield pa.record_batch(columns)


def _tokenize_words(words_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenize each ``word`` and add its token ids as the binary column ``ids``."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            yield batch.append_column("ids", encode_each(tokenizer, batch["word"]))

    return words_df.mapInArrow(
        _with_memory_release(encode_words), "word string, ids binary"
    )


def _align_block_columns(df: DataFrame) -> DataFrame:
    """Add missing columns as nulls so that document rows and token id rows share one schema."""
    column_types = dict(
        column.split()
        for column in f"{_DOCUMENT_SCHEMA}, position int, ids binary".split(", ")
    )
    return df.withColumns(
        {
            name: F.lit(None).cast(column_types[name])
            for name in column_types
            if name not in df.columns
        }
    )


def _gather_token_ids(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_batches, token_lookup = [], []
    for batch in block:
        doc_batches.append(
            batch.select(["doc_id", "positions"]).filter(batch["positions"].is_valid())
        )
        token_lookup.append(
            batch.select(["position", "ids"]).filter(batch["ids"].is_valid())
        )
    token_lookup = pa.concat_batches(token_lookup).sort_by("position")
    for batch in filter(len, doc_batches):
        ids = gather_and_concat(token_lookup["ids"], *_from_varints(batch["positions"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": as_lists(ids)})


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocab = pa.record_batch(
        {"id": pa.array([], pa.int32()), "piece": pa.array([], pa.binary())}
    )
    for batch in batches:
        unseen = (
            batch.select(["id", "piece"])
            .filter(pc.invert(pc.is_in(batch["id"], vocab["id"])))
            .drop_null()
        )
        vocab = pa.concat_batches(
            [
                vocab,
                unseen.take(np.unique(unseen["id"], return_index=True)[1]).cast(
                    vocab.schema
                ),
            ]
        )
        rows = batch["row"].drop_null()
        ids, offsets = flatten_lists(rows.field("ids"))
        text_bytes = gather_and_concat(
            vocab["piece"], pc.index_in(ids, vocab["id"]), offsets
        )
        texts = pa.array(
            [data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )
        yield pa.record_batch({"row": rows, "text": texts})


def _with_memory_release(kernel: Kernel) -> Kernel:
    """Wrap a kernel to release unused memory on completion, as Arrow would retain it in reused Python workers."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def _list_in_first_row(values: pa.Array, row_count: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.minimum(np.arange(row_count + 1), 1) * len(values), values
    )


def _to_varints(numbers: np.ndarray) -> pa.BinaryArray:
    """Encode numbers as big-endian base-128 varints, with the continuation bit set on all but the last byte."""
    digits = numbers[:, None] >> np.arange(28, -1, -7)
    is_last = np.arange(5) == 4
    is_used = (digits > 0) | is_last
    return unflatten_bytes(
        (digits & 0x7F | ~is_last * 0x80)[is_used].astype(np.uint8),
        counts_to_offsets(is_used.sum(axis=1)),
    )


def _from_varints(varints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of varints into a flat array of numbers and per-row offsets."""
    data, offsets = flatten_bytes(varints)
    last_bytes = np.flatnonzero(data < 0x80)
    numbers = data[last_bytes].astype(np.int64)
    widths = np.diff(last_bytes, prepend=-1)
    for byte_offset in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > byte_offset)
        numbers[remaining] |= (data[last_bytes[remaining] - byte_offset] & 0x7F).astype(
            np.int64
        ) << 7 * byte_offset
    return numbers, np.searchsorted(last_bytes, offsets)
