"""Text quality classifier: an additive model over character, word and repetition signals.

No signal depends on a word list, so one model works for all languages with space-delimited words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.additive_model import AdditiveModel, fit_additive_model
from tallyloom.llm.arrays import counts_to_parent_indices, find_runs
from tallyloom.llm.classifiers import bounded_sample, clean_labels, join_texts
from tallyloom.llm.words import Words, hash_ngrams

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": "\n",
}
SIGNALS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "stutter_share",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model whose features are ``SIGNALS``."""

    additive: AdditiveModel

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.additive.predict(compute_text_signals(texts))

    def explain(self, text: str) -> dict[str, float]:
        """Return the log-odds contribution of each signal or pairwise interaction, most negative first."""
        contributions = self.additive.contributions(
            compute_text_signals(pa.array([text]))
        )
        by_name = {
            " & ".join(SIGNALS[signal] for signal in term): float(values[0])
            for term, values in contributions.items()
        }
        return dict(sorted(by_name.items(), key=lambda item: item[1]))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    interaction_count: int = 6,
) -> QualityModel:
    """Train a quality model. ``labels`` maps ``doc_id`` to a ``label`` of 1 (high quality) or 0.

    The model is fitted on a sample of at most ``max_rows`` labelled documents. Spark computes their signals,
    and only those are collected to the driver. ``interaction_count`` is the number of pairwise interactions.

    Null text is treated as empty, and ids are deduplicated. Labels that are null, conflicting or have no
    matching document are ignored. If no labels remain, every text scores 0.5.
    """

    def compute_signal_lists(texts: pa.Array) -> pa.Array:
        return pa.array(list(compute_text_signals(texts)), pa.list_(pa.float64()))

    sample = join_texts(bounded_sample(clean_labels(labels), max_rows), docs)
    signals = F.arrow_udf(compute_signal_lists, "array<double>")("text")
    examples = (
        sample.select("doc_id", "label", signals.alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(examples["signals"]).to_numpy().reshape(-1, len(SIGNALS))
    return QualityModel(
        fit_additive_model(features, examples["label"].to_numpy(), interaction_count)
    )


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``SIGNALS`` per full text. Ratios with a zero denominator are 0, or 1 for distinct ratios."""
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = counts_to_parent_indices(words.counts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    signals = {
        name: _byte_share(words, chars) for name, chars in _CHARACTER_CLASSES.items()
    }
    signals["log_words"] = np.log1p(words.counts)
    signals["mean_word_bytes"] = mean_over_words(lengths)
    signals["short_word_share"] = mean_over_words(lengths <= 3)
    signals["long_word_share"] = mean_over_words(lengths > 24)
    signals["distinct_word_share"], signals["top_word_share"] = (
        _compute_diversity_ratios(hashes, text_indices, len(texts))
    )
    starts, trigram_text_indices = words.grams(3)
    trigrams = hash_ngrams(hashes, 3)[starts]
    signals["distinct_trigram_share"], signals["top_trigram_share"] = (
        _compute_diversity_ratios(trigrams, trigram_text_indices, len(texts))
    )
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    signals["stutter_share"] = mean_over_words(repeats_previous)
    return np.column_stack([signals[name] for name in SIGNALS])


def _byte_share(words: Words, chars: str) -> np.ndarray:
    is_match = np.frombuffer(
        words.data.tobytes().translate(
            bytes(chr(byte) in chars for byte in range(256))
        ),
        bool,
    )
    counts = np.diff(np.searchsorted(np.flatnonzero(is_match), words.text_offsets))
    return counts / np.maximum(np.diff(words.text_offsets) - 1, 1)


def _compute_diversity_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of elements that are distinct and the fraction that repeat the most frequent one."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    starts, lengths = find_runs(keys)
    repeats = lengths - 1
    run_text_indices = keys[starts] >> 40
    max_repeats = np.zeros(text_count, np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeats)
    totals = np.maximum(np.bincount(text_indices, minlength=text_count), 1)
    return (
        1 - np.bincount(run_text_indices, repeats, text_count) / totals,
        max_repeats / totals,
    )
