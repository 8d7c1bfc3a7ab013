from functools import reduce

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.fingerprints import (
    CHARACTERS,
    WORDS,
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    winnow,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.spark import get_physical_plan, values


def naive_winnow(tokens, ngram_size, window_size):
    """Compute winnowing fingerprints by brute force, hashing each n-gram from scratch and scanning every window."""

    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ token % 2**64

    padded = tokens + [0] * ngram_size
    unsigned = [
        reduce(update_hash, padded[i : i + ngram_size], 0)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]
    windows = (
        range(len(hashes))[i : i + window_size]
        for i in range(max(len(hashes) - window_size + 1, bool(hashes)))
    )
    return [
        (i, hashes[i])
        for i in sorted(
            {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
        )
    ]


@pytest.mark.parametrize(
    ("gram", "window", "token"), [(5, 8, WORDS), (1, 1, WORDS), (7, 3, CHARACTERS)]
)
def test_fingerprints_match_brute_force_reference(spark, gram, window, token):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 30,
        *(prose(count, count) for count in (*range(1, 40), 300)),
    ]
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(token), 0)
    token_hashes = F.transform(tokens, lambda x: F.xxhash64(x))
    for hashes, fingerprints in values(
        documents(spark, list(enumerate(texts))),
        token_hashes,
        winnow("text", gram, window, token),
    ):
        assert list(map(tuple, fingerprints)) == naive_winnow(
            hashes or [], gram, window
        )


def test_ties_select_rightmost_hash(spark):
    assert values(
        documents(spark, [(1, "a " * 10)]), winnow("text", 2, 4)["position"]
    ) == [[3, 4, 5, 6, 7, 8]]


def test_locates_shared_passages_at_guarantee_threshold(spark):
    passages = [prose(12, seed) for seed in range(100)]
    rows = [
        (f"{prose(30, 1000 + n)} {text} end", f"{prose(n, 2000 + n)} {text}")
        for n, text in enumerate(passages)
    ]
    matches = values(
        spark.createDataFrame(rows, "a string, b string"),
        shared_positions(winnow("a"), winnow("b")),
    )
    assert all(
        positions and all(30 <= pos <= 37 for pos in positions) for positions in matches
    )


def test_similarity_ignores_case_and_whitespace_and_decreases_with_edits(spark):
    text = prose(400, 1)
    candidates = [
        text.upper().replace(" ", "\n "),
        f"{text[: len(text) * 3 // 4]} {prose(100, 2)}",
        prose(400, 3),
        None,
    ]
    pairs_df = spark.createDataFrame(
        [*((text, candidate) for candidate in candidates), ("", None)],
        "a string, b string",
    )
    reformatted, edited, unrelated, one_empty, both_empty = values(
        pairs_df, jaccard_similarity(winnow("a"), winnow("b"))
    )
    assert (reformatted, unrelated, one_empty, both_empty) == (1, 0, 0, 1)
    assert 0.45 < edited < 0.75


def test_long_text_is_fully_fingerprinted_without_python_udfs(spark):
    positions_df = documents(spark, [(1, prose(300_000, 1))]).select(
        winnow("text")["position"]
    )
    [positions] = values(positions_df)
    assert positions[-1] >= 300_000 - 12
    assert len(positions) == pytest.approx(300_000 * 2 / 9, rel=0.02)
    assert "Python" not in get_physical_plan(positions_df)


def test_format_fingerprint_is_deterministic_and_handles_empty_input(spark):
    first, second = values(
        documents(spark, [(None, "one two")] * 2), format_fingerprint(winnow("text"))
    )
    assert first == second and first.startswith("0:")
    assert values(documents(spark, []), format_fingerprint(winnow("text"))) == []
