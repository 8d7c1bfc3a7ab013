"""Synthetic test documents and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.definitions import sql_definition
from tests.support.compare import assert_same_table

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """key row size number score shard slot spans cut n_words n_removed words ids block digest text_hash label
toxic group length offset rank count id piece""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a\x00b \x0b c\x0cd",
    "naïve café ÉTÉ 東京 😀",
    "a " * 40,
    "z" * 70_000,
]

# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = ["wozzle", "quonker", "yarquid", "jexwit", "zoobwex"]


def prose(count: int, seed: int) -> str:
    """Generate ``count`` words from random syllables, grouped into sentences."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(count)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def rude(count: int, seed: int) -> str:
    """Generate prose containing two of the ``TOXIC_WORDS``."""
    rng = random.Random(seed)
    words = [*prose(count, seed).split(), *rng.sample(TOXIC_WORDS, 2)]
    return " ".join(rng.sample(words, len(words)))


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or repetitive."""
    text = prose(count, seed)
    return [
        text.upper(),
        text.replace(" ", " ## "),
        f"{prose(4, seed)} " * (count // 4),
    ][seed % 3]


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def read_document_rows(folder: str) -> Rows:
    """Read ``(doc_id, text)`` pairs from a folder's documents table."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(rows: Rows, ngram_size: int) -> list[list[str]]:
    """Return each row's words after removing n-grams that also occur in a document with a smaller ID."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_index = defaultdict(list)
    for row, (doc_id, words) in enumerate(tokenized):
        for start in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            ngram_index[tuple(words[start : start + ngram_size])].append(
                (doc_id, row, start)
            )
    removed = set()
    for occurrences in ngram_index.values():
        min_id = min(occurrences)[0]
        removed |= {
            (row, start + offset)
            for doc_id, row, start in occurrences
            if doc_id > min_id
            for offset in range(ngram_size)
        }
    return [
        [word for pos, word in enumerate(words) if (row, pos) not in removed]
        for row, (_, words) in enumerate(tokenized)
    ]


def get_shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_components(
    rows: Rows, shingle_size: int, threshold_pct: int
) -> list[tuple[int | None, int, int | None]]:
    """Return each row's ID, shingle count and smallest ID in its connected component, by all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = [{row} for row in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and j not in components[i]
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    ]


def assert_matches_duckdb(
    spark: SparkSession, query: Callable[..., DataFrame], folder: str
) -> None:
    """Assert that a query returns the same result as its SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same_table(
            query(spark, folder).toArrow(),
            connection.sql(sql_definition(query)).to_arrow_table(),
        )
