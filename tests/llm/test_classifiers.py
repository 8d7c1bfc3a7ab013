import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.additive_model import fit_additive_model
from tallyloom.llm.classifiers import bounded_sample, clean_labels, with_score
from tallyloom.llm.quality import SIGNALS, compute_text_signals, train_quality
from tallyloom.llm.toxicity import compute_risk_gradients, train_toxicity
from tests.llm.corpus import TOXIC_WORDS, EDGE_CASE_TEXTS, documents, junk, prose, rude
from tests.support.spark import collect_by_key, values


def marks(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity(spark):
    """A model trained on positive-unlabeled data: every fifth text is toxic, and only a third of those are labeled."""
    rows = [(n, prose(80, n) if n % 5 else rude(80, n)) for n in range(1500)]
    docs_df = documents(
        spark, [*rows, *rows[:9], (None, rude(9, 1)), *enumerate(EDGE_CASE_TEXTS, 2000)]
    )
    return train_toxicity(
        docs_df,
        marks(spark, [(n, 1) for n in (None, 0, -7, *range(0, 1500, 15))]),
        prior=0.2,
    )


@pytest.fixture(scope="module")
def quality(spark):
    rows = [(n, prose(20 + n, n) if n % 5 else junk(20 + n, n)) for n in range(400)]
    labels = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (-7, 0),
        (2000, 0),
    ]
    return train_quality(
        documents(spark, [*rows, *rows[:9], *enumerate(EDGE_CASE_TEXTS, 2000)]),
        marks(spark, labels),
    )


def test_unlabeled_toxic_texts_are_classified_as_toxic(toxicity):
    assert (
        np.mean(
            toxicity.predict(pa.array([rude(80, n) for n in range(5, 3000, 15)])) >= 0.7
        )
        > 0.98
    )
    assert (
        np.mean(
            toxicity.predict(pa.array([prose(80, n) for n in range(5000, 5300)])) >= 0.7
        )
        < 0.02
    )


def test_toxicity_model_is_robust_to_padding_case_and_punctuation(toxicity):
    obfuscated_text = f"{'la ' * 200_000}“{TOXIC_WORDS[0].upper()}”, ({TOXIC_WORDS[1]})"
    assert toxicity.predict(
        pa.array([obfuscated_text, "la " * 200_000])
    ).round().tolist() == [1, 0]


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    duplicate_text = f"{prose(1500, 1)} {TOXIC_WORDS[0]}"
    rows = [(n, prose(80, n) if n % 5 else rude(80, n)) for n in range(1500)] + [
        (n, duplicate_text) for n in range(1500, 2250)
    ]
    positives_df = marks(
        spark, [(n, 1) for n in (*range(0, 1500, 10), *range(1500, 2250, 2))]
    )
    model = train_toxicity(documents(spark, rows), positives_df, prior=1050 / 2250)
    assert (
        np.mean(
            model.predict(pa.array([rude(80, n) for n in range(5000, 5100)])) >= 0.7
        )
        > 0.95
    )
    assert (
        np.mean(
            model.predict(pa.array([prose(80, n) for n in range(5000, 5300)])) >= 0.7
        )
        < 0.02
    )


def test_gradient_is_reversed_when_non_toxic_risk_is_negative():
    toxic_weights = np.array([0.5, 0])
    non_toxic_weights = np.array([-0.5, 1])
    assert np.sign(
        compute_risk_gradients(np.array([0.6, 0.4]), toxic_weights, non_toxic_weights)
    ).tolist() == [-1, 1]
    assert np.sign(
        compute_risk_gradients(np.array([0.9, 0.4]), toxic_weights, non_toxic_weights)
    ).tolist() == [1, -1]


def test_quality_model_detects_and_explains_low_quality_text(quality):
    assert (
        quality.predict(pa.array([junk(100, n) for n in range(1000, 1030)])).max() < 0.3
    )
    assert (
        quality.predict(pa.array([prose(100, n) for n in range(1000, 1030)])).min()
        > 0.7
    )
    contributions = quality.explain(junk(100, 1))
    assert sum(contributions.values()) < -2 and set(
        next(iter(contributions)).split(" & ")
    ) <= set(SIGNALS)


def test_text_signals_match_hand_computed_values():
    signals = dict(
        zip(
            SIGNALS,
            compute_text_signals(pa.array(["other", "Go go go go go, 12!"]))[1],
            strict=True,
        )
    )
    expected = {
        "capital_share": 1 / 19,
        "digit_share": 2 / 19,
        "mean_word_bytes": 14 / 6,
        "stutter_share": 2 / 6,
    }
    expected |= {
        "distinct_word_share": 4 / 6,
        "top_word_share": 2 / 6,
        "distinct_trigram_share": 1,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], num_pairs)
        for num_pairs in (0, 1)
    )
    assert (
        np.mean(main_effects_model.predict(features[3000:]).round() == labels[3000:])
        < 0.6
    )
    assert (
        np.mean(pairwise_model.predict(features[3000:]).round() == labels[3000:]) > 0.95
    )
    assert list(pairwise_model.tables)[-1] == (1, 3)


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scoring_handles_edge_cases_and_preserves_columns(request, spark, name):
    model = request.getfixturevalue(name)
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored_df = with_score(docs_df, model)
    scores = collect_by_key(scored_df.distinct(), "text", "score")
    assert scored_df.columns == docs_df.columns and scored_df.count() == 2 * len(scores)
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert values(with_score(documents(spark, []), model)) == []


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_training_without_labels_yields_constant_scores(spark, rows):
    docs_df = documents(spark, rows)
    empty_labels_df = marks(spark, [])
    texts = pa.array(["", "some words"])
    assert train_toxicity(docs_df, empty_labels_df, prior=0.1).predict(
        texts
    ) == pytest.approx([0.1, 0.1])
    assert train_quality(docs_df, empty_labels_df).predict(texts) == pytest.approx(
        [0.5, 0.5]
    )


def test_clean_labels_drops_null_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert collect_by_key(clean_labels(marks(spark, rows)), "doc_id", "label") == {
        1: 1,
        2: 0,
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = [(n,) for n in random.Random(1).sample(range(10**6), 5000)]
    first_df, second_df = (
        bounded_sample(spark.createDataFrame(rows, "doc_id long"), 70)
        for rows in (ids, ids[::-1])
    )
    assert len(values(first_df)) == 70 and values(first_df) == values(second_df)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.985),
        (queries.quality_scores, "quality", 4, 2, 0.99),
    ],
)
def test_held_out_accuracy_on_sample(
    spark, large_export, query, label, folds, held_out, accuracy
):
    scores = (
        query(spark, large_export)
        .join(queries.read_table(spark, large_export, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        for row in scores
    )
    assert (
        np.mean([row.predicted == row[label] for row in scores if row.held_out])
        >= accuracy
    )


@pytest.mark.parametrize(
    ("train", "label", "fold"),
    [
        (queries.toxicity_model, "toxic", "3 = 1"),
        (queries.quality_model, "quality", "4 = 2"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_export, train, label, fold
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_export, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        label, F.expr(f"if(crc32(string(doc_id)) % {fold}, 1 - {label}, {label})")
    )
    texts = pa.array(values(docs_df, "text"))
    assert (
        train(docs_df, labels_df).predict(texts).tolist()
        == train(docs_df, flipped_df).predict(texts).tolist()
    )
