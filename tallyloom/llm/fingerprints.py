"""Document fingerprinting by winnowing, using column expressions that run entirely in the JVM.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Each row is processed independently, in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

WORDS = r"\S+"
CHARACTERS = r"\S"

# Spark copies an array on every append, so the rolling hash restarts after this many steps.
_STRETCH = 16
_POSITION_MASK = 2**31 - 1


def winnow(
    text: ColumnOrName, gram: int = 5, window: int = 8, token_pattern: str = WORDS
) -> Column:
    """Compute a text's fingerprint as an array of ``(position, hash)`` ordered by position.

    The text is lowercased and tokenized by matching ``token_pattern``. Each n-gram of ``gram`` tokens is
    hashed, and the minimum of every ``window`` consecutive hashes is kept, the rightmost on a tie.
    ``position`` is the n-gram's zero-based token offset. Two texts that share ``gram + window - 1``
    consecutive tokens are guaranteed to share a hash within that span; spans shorter than ``gram`` never match.

    A text shorter than an n-gram is treated as one n-gram, and one shorter than a window as one window.
    Null or blank text has an empty fingerprint. Identical texts have identical fingerprints.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63, and window at least 1")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(token_pattern), 0
    )

    def build_fingerprint(token_hashes: Column) -> Column:
        fingerprint = _let(
            _rolling_hashes(token_hashes, gram),
            lambda hashes: _window_minima(hashes, window),
        )
        return F.when(F.size(token_hashes) > 0, fingerprint).otherwise(F.array())

    return _let(F.transform(tokens, lambda token: F.xxhash64(token)), build_fingerprint)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    left_hashes = as_column(left)["hash"]
    right_hashes = as_column(right)["hash"]
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the positions in ``fingerprint`` of the n-grams also present in ``other``, in ascending order."""
    entries = as_column(fingerprint)
    shared_hashes = F.array_intersect(entries["hash"], as_column(other)["hash"])
    return _let(
        shared_hashes,
        lambda hashes: F.filter(
            entries, lambda entry: F.array_contains(hashes, entry["hash"])
        ),
    )["position"]


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(pairs, " ")


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram.

    Each step rotates the previous hash, removes the outgoing token and adds the incoming token.
    """
    ngram_count = F.greatest(F.size(token_hashes) - (gram - 1), F.lit(1))

    def append_next_hash(hashes: Column, start: Column) -> Column:
        delta = _rotate_left(token_hashes[start - 1], gram).bitwiseXOR(
            token_hashes[start + (gram - 1)]
        )
        return F.concat(
            hashes, F.array(_rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(delta))
        )

    def hash_chunk(start: Column) -> Column:
        terms = (
            F.zeroifnull(_rotate_left(F.get(token_hashes, start + i), gram - 1 - i))
            for i in range(gram)
        )
        remaining_starts = F.slice(
            F.sequence(start, F.least(start + _STRETCH, ngram_count) - 1), 2, _STRETCH
        )
        return F.aggregate(
            remaining_starts,
            F.array(reduce(Column.bitwiseXOR, terms)).cast("array<bigint>"),
            append_next_hash,
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), ngram_count - 1, F.lit(_STRETCH)), hash_chunk)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the position and hash of each sliding window's rightmost minimum, without duplicates.

    Hashes are ranked by their leading 33 bits, then by descending position. Each window's minimum is
    derived from those of windows half as wide, so only a few passes over the array are needed.
    """
    minima = F.transform(hashes, lambda x, i: x.bitwiseOR(_POSITION_MASK) - i)
    width = 1
    while step := min(width, window - width):
        minima = _min_with_offset(minima, step)
        width = width + step
    full_window_minima = F.slice(
        minima, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(1))
    )
    positions = F.transform(F.array_distinct(full_window_minima), _decode_position)
    return F.transform(
        positions,
        lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
    )


def _min_with_offset(ranks: Column, offset: int) -> Column:
    """Return the minimum of each rank and the rank ``offset`` positions ahead."""
    return _let(
        ranks,
        lambda arr: F.zip_with(
            arr, F.slice(arr, offset + 1, F.size(arr)), lambda a, b: F.least(a, b)
        ),
    )


def _decode_position(rank: Column) -> Column:
    return F.bitwise_not(rank).bitwiseAND(_POSITION_MASK).cast("int")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
