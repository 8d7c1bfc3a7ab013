"""Token ids and tokenizer files.

Ids that are packed for training are binary, four bytes to an id, little-endian and unsigned: the layout
that training code maps into memory, and several times cheaper to move than an array.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.functions.columns import ColumnOrName
from tallyloom.llm.arrays import unflatten_bytes, flatten_bytes, flatten_lists

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_BATCH_SIZE = 4096


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its file, without truncation or padding, that keeps to its task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100."""
    spare = count(0x100)
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(spare))
        for byte in range(256)
    ]


def encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """The ids of each string on its own."""
    parts = (
        words[start : start + _WORD_BATCH_SIZE].to_pylist()
        for start in range(0, len(words), _WORD_BATCH_SIZE)
    )
    return pack_ids(
        each.ids
        for part in parts
        for each in tokenizer.encode_batch_fast(part, add_special_tokens=False)
    )


def pack_ids(id_lists: Iterable[Sequence[int]]) -> pa.BinaryArray:
    """Lists of ids in their binary form."""
    ids, ends = [], [0]
    for more in id_lists:
        ids += more
        ends.append(len(ids))
    return unflatten_bytes(
        np.array(ids, TOKEN_ID_DTYPE), np.array(ends) * TOKEN_ID_DTYPE.itemsize
    )


def as_lists(ids: pa.Array) -> pa.Array:
    """Binary ids as lists of numbers. A null has none."""
    data, offsets = flatten_bytes(ids)
    return pa.ListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
    )


def ids_to_array(ids: ColumnOrName) -> Column:
    """A column of binary ids as arrays."""
    return F.arrow_udf(as_lists, "array<int>")(ids)


def ids_to_bytes(ids: ColumnOrName) -> Column:
    """A column of arrays of ids in their binary form. A null has none."""

    def as_binary(lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(lists)
        return unflatten_bytes(
            values.to_numpy().astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
        )

    return F.arrow_udf(as_binary, "binary")(ids)
