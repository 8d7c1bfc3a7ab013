import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.queries import repeated_passages
from tallyloom.llm.substrings import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tallyloom.llm.super_kmers import Partitioning, route_payloads
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    documents,
    remove_duplicate_spans,
    prose,
    split_words,
)
from tests.support.spark import collect_by_key, get_physical_plan, values


def assert_matches_naive_search(spark, rows, window, **sizes):
    actual = values(
        remove_duplicate_substrings(documents(spark, rows), window, **sizes),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    expected = Counter(
        (
            doc_id,
            *retained_words,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, remove_duplicate_spans(rows, window), strict=True
        )
    )
    assert (
        Counter(
            (doc_id, *split_words(text), *counts) for doc_id, text, *counts in actual
        )
        == expected
    )


def collect_shuffle_records(partitioning, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text_hash": range(len(texts)), "text": texts}
    )
    [payloads] = partitioning.send([batch], reach=1)
    return pa.concat_tables(
        pa.ipc.open_stream(payload).read_all()
        for payload in payloads["parcel"].to_pylist()
    )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(13, {}), (13, {"bucket_bytes": 2000, "fan_out": 4}), (5, {}), (1, {})],
)
def test_substring_removal_matches_naive_search(spark, window, sizes):
    rng = random.Random(window)
    passages = [prose(count, count) for count in (8, 12, 13, 14, 60)]
    texts = [
        " ".join([prose(9, 100 + n), *rng.choices(passages, k=2), prose(n % 7, n)])
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)] + [
        passages[-1]
    ] * 40
    rng.shuffle(texts)
    assert_matches_naive_search(spark, list(enumerate(texts, -50)), window, **sizes)


def test_handles_edge_case_rows(spark):
    passage = prose(20, 1)
    long_text = prose(100_000, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (None, None),
        (50, passage),
        (50, passage),
    ]
    rows += [(50, f"x {passage}"), (51, passage), (51, passage), (51, "other")]
    rows += [(60, long_text), (61, f"{long_text[-300:]} end")]
    assert_matches_naive_search(spark, rows, 13)


def test_removal_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, " a b\tc "),
            (2, " x\n\ny  a\nb c\n z "),
            (3, "a b C"),
            (4, None),
            (5, "a b c"),
        ],
    )
    cleaned_df = remove_duplicate_substrings(docs_df, 3)
    assert collect_by_key(cleaned_df, "doc_id", "text") == {
        1: " a b\tc ",
        2: " x\n\ny  z ",
        3: "a b C",
        4: None,
        5: "",
    }
    assert cleaned_df.columns == docs_df.columns
    assert set(values(cleaned_df, "key", "row", "spans")) == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert values(remove_duplicate_substrings(documents(spark, []))) == []


def test_shuffle_groups_adjacent_windows_and_sends_duplicate_text_once():
    text = prose(5000, 1)
    records = collect_shuffle_records(Partitioning(13, 4, 16), [text] * 10)
    assert records["windows"].to_numpy().sum() == 10 * (5000 - 12)
    assert sum(map(len, records["words"].drop_null().to_pylist())) < 3.5 * len(text)


def test_skewed_buckets_are_redistributed():
    texts = [
        f"{prose(3, n)} the one line that is in every text {prose(3, 5000 + n)}"
        for n in range(2000)
    ]

    def get_bucket_loads(partitioning):
        records = collect_shuffle_records(partitioning, texts)
        return np.bincount(records["bucket"], records["windows"]) / (2 * len(texts))

    baseline = Partitioning(13, 4, 100)
    assert get_bucket_loads(baseline).max() > 0.1
    assert (
        get_bucket_loads(
            replace(baseline, crowded=np.flatnonzero(get_bucket_loads(baseline) > 0.03))
        ).max()
        < 0.03
    )


@pytest.mark.parametrize("crowded", [0, 16])
def test_duplicate_windows_merge_into_spans_but_not_across_gaps(crowded):
    first, second = prose(100, 1), prose(40, 2)
    texts = [
        first,
        second,
        first,
        first,
        second,
        f"{first} between {second}",
        f"{first} apart {second}",
    ]
    records = collect_shuffle_records(
        Partitioning(13, 4, 16, np.arange(crowded)), texts
    )
    duplicates = (
        records.filter(records["words"].is_null())
        .select(["doc_id", "start", "windows"])
        .to_pylist()
    )
    spans = sorted(tuple(span.values()) for span in duplicates)
    assert spans[:3] == [(2, 0, 88), (3, 0, 88), (4, 0, 28)]
    assert [doc_id for doc_id, *_ in spans[3:]] == [5, 5, 6, 6]
    assert all(
        start + num_windows <= 88 or start > 100 for _, start, num_windows in spans
    )


def test_routing_resolves_each_cross_batch_duplicate_to_one_record():
    partitioning = Partitioning(13, 4, 1)
    text = prose(100, 1)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text_hash": [7], "text": [text]})
        for doc_id in (3, 2, 1, 2)
    ]
    payload_table = pa.Table.from_batches(
        [
            payloads
            for batch in batches
            for payloads in partitioning.send([batch], reach=1)
        ]
    )
    [payload] = route_payloads(payload_table, reach=1)["parcel"].to_pylist()
    records = pa.ipc.open_stream(payload).read_all()
    duplicates = (
        records.filter(records["words"].is_null())
        .select(["doc_id", "start", "windows"])
        .to_pylist()
    )
    assert sorted(tuple(span.values()) for span in duplicates) == [
        (2, 0, 88),
        (3, 0, 88),
    ]


def test_passage_in_every_document_yields_one_span_per_duplicate(spark):
    passage = prose(100, 1)
    docs_df = documents(spark, [(doc_id, passage) for doc_id in range(200)]).coalesce(1)
    assert sorted(
        values(find_duplicate_substrings(docs_df), "doc_id", "start", "stop")
    ) == [(n, 0, 100) for n in range(1, 200)]


def test_filter_on_counts_does_not_evaluate_udf_twice(spark):
    passage = prose(100, 1)
    docs_df = documents(spark, [(1, passage), (2, passage), (3, f"{passage} more")])
    filtered_df = remove_duplicate_substrings(docs_df).filter("n_removed < n_words")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_by_key(filtered_df, "doc_id", "text") == {1: passage, 3: "more"}


def test_sample_export_matches_duckdb(spark, sample_export):
    assert_matches_duckdb(spark, repeated_passages, sample_export)
