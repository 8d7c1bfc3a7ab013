"""Shared classifier utilities for bounded, deterministic training samples and for scoring."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.llm.frames import limit_arrow_batch_size, sanitize_utf8

_HASH_RANGE = 2**52


class Classifier(Protocol):
    """A trained model of bounded size, serialized with the tasks that apply it."""

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text."""


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, non-binary labels and documents with conflicting labels."""
    valid_df = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_range_df.filter("low = high").selectExpr(
        "doc_id", "cast(low AS int) AS label"
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, so the result is independent of partitioning."""
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    # Pre-filter so the final sort sees only about twice the sample size, however large the table is.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash < fraction * _HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def join_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Broadcast-join a bounded sample to its ``text``. Unmatched ids are dropped; duplicates get the minimum text."""
    matched_df = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
    )
    return matched_df.groupBy(*sample_df.columns).agg(
        F.min(sanitize_utf8("text")).alias("text")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def with_score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add or replace ``score`` with the model's prediction for each full ``text``.

    Null text is scored as an empty string. No shuffle is needed, and other columns are preserved.
    """
    return limit_arrow_batch_size(docs).withColumn("score", score_column(model))


def score_column(model: Classifier, text: ColumnOrName = "text") -> Column:
    """Return the model's score as a column expression, for example to use in a filter."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts), pa.float64())

    return F.arrow_udf(score, "double")(sanitize_utf8(text))
