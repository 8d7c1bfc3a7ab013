"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts, but there are no confirmed negatives. The negative-class risk is therefore
estimated as the risk on unlabelled texts minus the contribution of their toxic fraction, clamped at
zero. See Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017).

The model is linear in term features, with non-negative weights. It uses length-normalised term frequencies,
since a long non-toxic text may contain a term by chance. Terms that occur mostly in toxic texts also get a
binary presence feature, so padding a text cannot hide them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.classifiers import bounded_sample, sigmoid, join_texts
from tallyloom.llm.storage import materialize
from tallyloom.llm.terms import (
    DOC_FREQUENCY_SCHEMA,
    TermOccurrences,
    minhash_bands,
    count_holders,
    term_occurrences,
)
from tallyloom.sources.scratch import temporary_folder

_CLASS_COUNTS = ("count_if(toxic) AS toxic", "count_if(NOT toxic) AS unlabelled")
_MAX_NEAR_DUPLICATES = 10
_CANDIDATE_TERMS = 2**17
# A term is this overrepresented in toxic texts by chance with a probability of about 0.001.
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
# Thresholds on a term's precision, the toxic fraction of the texts that contain it. The estimate must exceed the
# first for the term to be selected, and its lower confidence bound must exceed the second for a presence feature.
_TELLING_SHARE, _SURE_SHARE = 0.25, 0.6

_STEPS, _WARM_UP_STEPS = 170, 40
_LEARNING_RATE = 0.3
_SPARSITY = 0.01
# Dropout rates. Each step drops some occurrences, and all frequency features of some texts, to prevent co-adaptation.
_HIDDEN_OCCURRENCES, _PADDED_TEXTS = 0.2, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed terms.

    ``by_rate`` and ``by_presence`` are the log-odds weights of each term's frequency and presence features.
    ``bias`` is the log odds of a text that contains none of the terms.
    """

    terms: np.ndarray
    by_rate: np.ndarray
    by_presence: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        rows, term_indices, rates = TermOccurrences.find(texts, self.terms)
        contributions = (
            self.by_rate[term_indices] * rates + self.by_presence[term_indices]
        )
        return sigmoid(self.bias + np.bincount(rows, contributions, len(texts)))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 8_000,
    max_unlabelled: int = 32_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train on ``docs`` as unlabelled examples, using those whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of all documents that are toxic. The model is fitted on samples of at most
    ``max_confirmed`` and ``max_unlabelled`` documents. Terms are counted in Spark, and only per-document
    frequencies of the ``max_terms`` most discriminative terms are collected to the driver.

    Null texts are treated as empty, documents with a null id are not sampled, and duplicate ids count once.
    If there is no training signal, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    toxic = bounded_sample(
        confirmed.select("doc_id").distinct(), max_confirmed
    ).withColumn("toxic", F.lit(True))
    unlabelled = bounded_sample(docs.select("doc_id"), max_unlabelled).withColumn(
        "toxic", F.lit(False)
    )
    with temporary_folder(docs.sparkSession) as folder:
        sample, n_toxic_sampled, n_unlabelled_sampled = _materialize_and_count(
            join_texts(toxic.union(unlabelled), docs), folder
        )
        terms = np.empty(0, np.int64)
        if n_toxic_sampled and n_unlabelled_sampled:
            sample, n_toxic, n_unlabelled = _materialize_and_count(
                _downsample_near_duplicates(sample), folder
            )
            # The original prior included near-duplicates, so rescale it to match the remaining texts.
            prior = min(
                prior * n_toxic / n_toxic_sampled * n_unlabelled_sampled / n_unlabelled,
                (1 + prior) / 2,
            )
            terms = _select_discriminative_terms(
                sample, n_toxic / (n_toxic + n_unlabelled), prior
            )[:max_terms]
        if not len(terms):
            return ToxicityModel(terms, np.empty(0), np.empty(0), _log_odds(prior))
        examples = sample.select(
            "doc_id", "toxic", term_occurrences(terms).alias("found")
        ).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    return _fit(
        TermOccurrences.collected(examples["found"].combine_chunks()),
        examples["toxic"].to_numpy(),
        terms,
        prior,
    )


def compute_risk_gradients(
    scores: np.ndarray, positive_weights: np.ndarray, negative_weights: np.ndarray
) -> np.ndarray:
    """Return the risk gradient with respect to each example's log odds.

    The risk is ``positive_weights @ (1 - scores) + max(0, negative_weights @ scores)``. A negative-class risk
    below zero indicates overfitting to the confirmed examples. In that case, return the negated gradient of
    that term alone, so the descent step pushes it back up.
    """
    score_grads = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return score_grads * scores * (1 - scores)


def _downsample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Cap the size of each near-duplicate group so that the model does not learn one text's wording as toxic."""
    bands = sample.select("doc_id", "toxic", F.explode(minhash_bands()).alias("mark"))
    row_number = F.row_number().over(
        Window.partitionBy("toxic", "mark").orderBy("doc_id")
    )
    excess_duplicates = bands.withColumn("nth", row_number).filter(
        F.col("nth") > _MAX_NEAR_DUPLICATES
    )
    return sample.join(F.broadcast(excess_duplicates), ["doc_id", "toxic"], "left_anti")


def _materialize_and_count(
    sample: DataFrame, folder: str
) -> tuple[DataFrame, int, int]:
    """Materialize the sample and return it with its toxic and unlabelled row counts."""
    materialized = materialize(sample, folder)
    return materialized, *materialized.selectExpr(*_CLASS_COUNTS).first()


def _select_discriminative_terms(
    sample: DataFrame, toxic_fraction: float, prior: float
) -> np.ndarray:
    """Return the terms overrepresented in toxic texts, sorted by descending log-likelihood ratio."""
    doc_frequencies = (
        sample.filter("toxic")
        .select("text")
        .mapInArrow(count_holders, DOC_FREQUENCY_SCHEMA)
    )
    doc_frequencies = (
        doc_frequencies.groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    candidates = (
        doc_frequencies.orderBy(F.desc("texts"), "term")
        .limit(_CANDIDATE_TERMS)
        .toArrow()["term"]
        .to_numpy()
    )

    occurrences = sample.select(
        "toxic", F.explode(term_occurrences(candidates)["places"]).alias("place")
    )
    class_counts = occurrences.groupBy("place").agg(*map(F.expr, _CLASS_COUNTS))
    toxic = F.col("toxic")
    unlabelled = F.col("unlabelled")
    observed_fraction = toxic / (toxic + unlabelled)
    llr = toxic * F.log(observed_fraction / toxic_fraction) + F.zeroifnull(
        unlabelled * F.log((1 - observed_fraction) / (1 - toxic_fraction))
    )
    has_min_precision = prior * toxic / toxic_fraction > max(
        _TELLING_SHARE, prior
    ) * unlabelled / (1 - toxic_fraction)
    selected = class_counts.filter(
        has_min_precision & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    ).select("place", llr.alias("evidence"))
    return candidates[
        selected.toArrow().sort_by(
            [("evidence", "descending"), ("place", "ascending")]
        )["place"]
    ]


def _fit(
    occurrences: TermOccurrences, is_toxic: np.ndarray, terms: np.ndarray, prior: float
) -> ToxicityModel:
    """Minimise the non-negative risk under the sigmoid loss."""
    positive_weights = is_toxic * prior / is_toxic.sum()
    unlabelled_weights = ~is_toxic / np.sum(~is_toxic)
    toxic_counts, prevalence = (
        np.bincount(occurrences.places, row_weights[occurrences.rows], len(terms))
        for row_weights in (is_toxic, unlabelled_weights)
    )
    is_high_precision = (
        (toxic_counts - 2 * np.sqrt(toxic_counts)) * positive_weights.max()
        > _SURE_SHARE * prevalence
    )[occurrences.places]
    rows = np.append(occurrences.rows, occurrences.rows[is_high_precision])
    columns = np.append(
        occurrences.places, occurrences.places[is_high_precision] + len(terms)
    )
    values = np.append(occurrences.rates, np.ones(is_high_precision.sum()))
    is_presence = columns >= len(terms)
    random_uniform = np.random.default_rng(0).random

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_rates = random_uniform(len(is_toxic)) >= _PADDED_TEXTS
        masked_values = values * (
            (random_uniform(len(values)) >= _HIDDEN_OCCURRENCES)
            & (is_presence | keep_rates[rows])
        )
        scores = sigmoid(
            bias + np.bincount(rows, weights[columns] * masked_values, len(is_toxic))
        )
        logit_grads = compute_risk_gradients(
            scores, positive_weights, unlabelled_weights - positive_weights
        )
        weight_grads = (
            np.bincount(columns, logit_grads[rows] * masked_values, len(weights))
            + _SPARSITY * positive_weights.max()
        )
        return np.append(weight_grads, logit_grads.sum())

    weights, bias = _minimize_with_adam(
        compute_gradient, 2 * len(terms), _log_odds(prior)
    )
    return ToxicityModel(terms, *np.split(weights, 2), bias)


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray, float], np.ndarray], n_weights: int, bias: float
) -> tuple[np.ndarray, float]:
    """Optimise ``n_weights`` non-negative weights and a bias with Adam."""
    parameters = np.append(np.zeros(n_weights), bias)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(parameters[:-1], parameters[-1])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        # Warm up, since large early steps would saturate all scores at 1, where the sigmoid loss gradient vanishes.
        learning_rate = _LEARNING_RATE * min(step / _WARM_UP_STEPS, 1)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
