import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyloom.llm.jaccard import drop_near_duplicates, jaccard_components
from tallyloom.llm.queries import near_duplicate_groups
from tallyloom.llm.set_links import find_connecting_links
from tallyloom.llm.shingles import Shingling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    prose,
    read_document_rows,
)
from tests.support.spark import values


def assert_matches_brute_force(spark, rows, words, percent, **options):
    components_df = jaccard_components(
        documents(spark, rows), words, percent, **options
    )
    assert Counter(
        values(components_df, "doc_id", "n_shingles", "component_id")
    ) == Counter(brute_force_components(rows, words, percent))


def generate_near_duplicate_texts(seed):
    """Generate edited, truncated and small-vocabulary texts with similarities on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        variants = [prose(rng.randrange(20, 200), cluster_id)]
        for n in range(35):
            words = replace_words(
                rng.choice(variants), rng.randrange(4), 100 * cluster_id + n
            ).split()
            variants.append(" ".join(words[rng.randrange(3) :]))
        texts += variants
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(150)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "percent", "options"),
    [
        (3, 90, {}),
        (5, 80, {"tile_shingles": 600}),
        (2, 50, {"random_orders": 0}),
        (1, 100, {}),
    ],
)
def test_components_match_brute_force(spark, words, percent, options):
    assert_matches_brute_force(
        spark,
        list(enumerate(generate_near_duplicate_texts(words), -9)),
        words,
        percent,
        **options,
    )


def test_chain_is_connected_at_threshold_but_not_below(spark):
    rows = [(n, " ".join(f"a{word}" for word in range(n, n + 19))) for n in range(40)]
    rows += [
        (100 + n, " ".join(f"b{word}" for word in range(n, n + 18))) for n in range(5)
    ]
    components_df = jaccard_components(documents(spark, rows), 1, 90)
    assert sorted(values(components_df, "component_id")) == [0] * 40 + [
        100,
        101,
        102,
        103,
        104,
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "Two Words"),
        (21, "two\nwords"),
        (22, "É"),
        (23, "é"),
        (23, "é"),
    ]
    rows += [
        (23, "x"),
        (None, "x"),
        (None, "alone"),
        (None, None),
        (30, long_text),
        (31, replace_words(long_text, 500, 1)),
    ]
    assert_matches_brute_force(spark, rows, 3, 90)


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(documents(spark, []))) == []


def test_deduplication_keeps_first_row_per_component_and_preserves_columns(spark):
    text = prose(200, 1)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 1)),
        (None, text),
        (7, "other"),
        (8, ""),
        (9, ""),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(5, text), (7, "other"), (8, ""), (9, ""), (None, None)]
    )


def test_large_component_needs_few_links_per_document(spark, target):
    text, count = prose(300, 1), 2000
    batch_data = {
        "set_id": range(count),
        "digest": [b""] * count,
        "text": [replace_words(text, 2, n) for n in range(count)],
    }
    sets_df = spark.createDataFrame(
        pa.Table.from_batches(
            Shingling(5, 80).sets([pa.record_batch(batch_data)], orders=2)
        )
    )
    assert (
        count - 1
        <= find_connecting_links(sets_df, 80, 2**18, target).count()
        < 20 * count
    )


def test_sample_export_matches_brute_force(spark, sample_export):
    expected = brute_force_components(read_document_rows(sample_export), 3, 90)
    assert sorted(values(near_duplicate_groups(spark, sample_export))) == sorted(
        expected
    )
