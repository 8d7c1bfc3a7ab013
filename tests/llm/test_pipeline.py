from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    junk,
    prose,
    rude,
)
from tests.support.chaos import losing_executors
from tests.support.compare import assert_same_table
from tests.support.spark import values

PASSAGE = prose(60, 9000)
INJECTED_DOCS = {
    1001: rude(150, 1001),
    1002: junk(150, 1002),
    1003: prose(200, 1003),
    1004: prose(200, 1003),
    1005: replace_words(prose(200, 1003), 2, 1),
    1006: f"{prose(90, 1006)} {PASSAGE} first",
    1007: f"{prose(90, 1007)}\n{PASSAGE} second",
    1008: PASSAGE,
}


def write_corpus(spark, output_dir, rows, labels):
    docs_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of labelled documents (1/8 toxic, 1/8 low quality) plus the unlabelled ``INJECTED_DOCS``."""
    rows = [
        (n, {0: rude, 1: junk}.get(n % 8, prose)(20 + n % 250, n)) for n in range(800)
    ]
    labels = [(n, int(n % 8 != 1), int(n % 8 == 0)) for n in range(800)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, *INJECTED_DOCS.items()],
        labels,
    )


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, corpus
):
    docs_df = original_df = queries.read_table(spark, corpus, "documents")
    original_texts = dict(values(docs_df, "doc_id", "text"))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, corpus).toArrow())
        assert docs_df.dtypes == original_df.dtypes
        dropped_ids.append(
            set(original_texts).difference(values(docs_df, "doc_id"), *dropped_ids)
        )
    assert dropped_ids == [
        {1001, *range(0, 800, 8)},
        {1002, *range(1, 800, 8)},
        {1004, 1005},
        {1008},
    ]
    changed_texts = {
        doc_id: text
        for doc_id, text in values(docs_df, "doc_id", "text")
        if text != original_texts[doc_id]
    }
    assert changed_texts == {1007: f"{prose(90, 1007)}\nsecond"}
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert set(values(corpus_pipeline.run(spark, corpus), "doc_id")) == set(
        values(docs_df, "doc_id")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, stage):
    prose_rows = [
        (None, prose(100, 5000)),
        (5001, prose(100, 5001)),
        (5001, prose(100, 5001)),
        (5001, prose(100, 5002)),
    ]
    edge_case_df = documents(
        spark, [*prose_rows, *enumerate(EDGE_CASE_TEXTS, 6000), (None, None)]
    )
    docs_df = queries.read_table(spark, corpus, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    row_counts = Counter(
        values(
            stage(
                spark,
                docs_df.withColumn("tags", F.create_map(F.lit(1), F.lit(2))),
                corpus,
            ),
            "doc_id",
        )
    )
    assert row_counts[None] >= 1 and row_counts[5001] == (
        2 if name == "near_duplicates" else 3
    )
    assert name == "quality" or all(
        row_counts[6000 + n] for n in range(len(EDGE_CASE_TEXTS))
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.token_digests,
        queries.packed_pieces,
    ],
)
def test_executor_loss_does_not_change_results(spark, sample_export, query):
    with losing_executors(spark, times=12, every_seconds=0.5):
        result_with_failures = query(spark, sample_export).toArrow()
    assert_same_table(result_with_failures, query(spark, sample_export).toArrow())
