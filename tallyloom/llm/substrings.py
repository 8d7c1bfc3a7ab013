"""Remove substrings that already appear in an earlier document, using super-k-mer partitioning.

The method comes from k-mer counting in genomics: Li et al., "Memory Efficient Minimum Substring
Partitioning" (2013), and Deorowicz et al., "KMC 2" (2015). Identical word windows always share a
minimiser, and adjacent windows usually do. Each run of such windows is sent to the minimiser's bucket
as one string (a super-k-mer), reducing shuffle volume from thirteen times the text size to about three.
Sorting within each bucket then finds the exact duplicates.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    unflatten_bytes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tallyloom.llm.frames import (
    limit_arrow_batch_size,
    row_key,
    get_shuffle_partitions,
    unwrap_rows,
    wrap_rows,
)
from tallyloom.llm.storage import materialize
from tallyloom.llm.super_kmers import (
    LOAD_SCHEMA,
    PAYLOAD_SCHEMA,
    SPAN_SCHEMA,
    Partitioning,
    route_payloads,
    find_duplicate_spans,
)
from tallyloom.llm.words import Words
from tallyloom.sources.scratch import temporary_folder

_SKEW_FACTOR = 3


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 2**23, fan_out: int = 512
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the
    original input. Each word is removed with its trailing whitespace, and all other text is preserved.
    Adds ``n_words`` (the input word count) and ``n_removed``, replacing any columns with those names.
    All rows and other columns are retained.

    A null text stays null and has zero words. Duplicates within a document, or among rows with the same id,
    are kept. A row with a null id keeps its text and causes no removals from other rows.
    See ``find_duplicate_substrings`` for the tuning parameters ``bucket_bytes`` and ``fan_out``.
    """
    duplicate_spans = find_duplicate_substrings(docs, window, bucket_bytes, fan_out)
    spans_by_doc = duplicate_spans.groupBy(row_key("text_hash")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    joined = wrap_rows(limit_arrow_batch_size(docs)).join(
        materialize(spans_by_doc), "key", "left"
    )
    # Mark the UDF nondeterministic, or a filter on its output re-evaluates it in a second Python worker per task.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    text = F.when(F.isnotnull("row.text"), F.col("cut.text"))
    counts = {name: F.col("cut")[name] for name in ("n_words", "n_removed")}
    return unwrap_rows(
        joined.withColumn("cut", remove_spans_udf("row.text", "spans")),
        text=text,
        **counts,
    )


def find_duplicate_substrings(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 2**23, fan_out: int = 512
) -> DataFrame:
    """Return duplicate word spans ``[start, stop)``, keyed by ``doc_id`` and ``text_hash``. Spans may overlap.

    The bucket count is chosen so that each receives about ``bucket_bytes`` of super-k-mers. These are
    shuffled in compressed payloads, and each sender emits at most ``fan_out`` payloads to keep them large.
    Each shuffle therefore narrows the destination bucket range by a factor of ``fan_out``; 100 TB needs
    three shuffles.
    """
    if window < 1 or fan_out < 2:
        raise ValueError("window must be at least 1, and fan_out at least 2")
    hashed_docs = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    hashed_docs = hashed_docs.dropna()
    partitioning = _plan_partitioning(hashed_docs, window, bucket_bytes)
    range_sizes = [1]
    while range_sizes[0] * fan_out < partitioning.buckets:
        range_sizes.insert(0, range_sizes[0] * fan_out)

    # Sort so that a retried task sees the same batches and emits the same payloads.
    sorted_docs = hashed_docs.sortWithinPartitions("doc_id", "text_hash")
    payloads = sorted_docs.mapInArrow(
        lambda batches: partitioning.send(batches, range_sizes[0]), PAYLOAD_SCHEMA
    )
    for range_size in range_sizes[1:]:
        payloads = _shuffle_payloads(payloads, range_size)
    spans = payloads.groupBy("stop").applyInArrow(
        lambda group: find_duplicate_spans(group, window), SPAN_SCHEMA
    )
    return spans.select(
        "doc_id",
        "text_hash",
        "start",
        F.expr(f"start + windows + {window - 1} AS stop"),
    )


def _plan_partitioning(docs: DataFrame, window: int, bucket_bytes: int) -> Partitioning:
    """Choose the number of buckets, then count the windows in each to detect skew."""
    minimiser = max(window // 3, 1)
    windows_per_super_kmer = (window - minimiser + 2) / 2
    shuffle_bytes = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * (
        1 + (window - 1) / windows_per_super_kmer
    )
    partitioning = Partitioning(
        window,
        minimiser,
        max(math.ceil(shuffle_bytes / bucket_bytes), 2 * get_shuffle_partitions(docs)),
    )
    loads = docs.select("text").mapInArrow(partitioning.count_loads, LOAD_SCHEMA)
    with temporary_folder(docs.sparkSession) as folder:
        loads = materialize(
            loads.groupBy("bucket").agg(F.sum("windows").alias("windows")), folder
        )
        mean_load = (loads.agg(F.sum("windows")).first()[0] or 0) / partitioning.buckets
        # At most one in ``_SKEW_FACTOR`` buckets can exceed this threshold.
        skewed_buckets = (
            loads.filter(F.col("windows") > _SKEW_FACTOR * mean_load)
            .select("bucket")
            .toArrow()
        )
    return replace(partitioning, crowded=skewed_buckets["bucket"].to_numpy())


def _shuffle_payloads(payloads: DataFrame, range_size: int) -> DataFrame:
    return payloads.groupBy("stop").applyInArrow(
        lambda group: route_payloads(group, range_size), PAYLOAD_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    text_indices = counts_to_parent_indices(words.counts)
    word_offsets = words.offsets[
        counts_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    ]
    starts, stops = (
        word_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    coverage_deltas = np.bincount(
        starts, minlength=len(text_indices) + 1
    ) - np.bincount(stops, minlength=len(text_indices) + 1)
    is_removed = coverage_deltas.cumsum()[:-1] > 0

    run_starts, run_lengths = find_runs(text_indices, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    text_ends = words.text_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_starts + run_lengths],
        text_ends[text_indices[run_starts]],
    )
    byte_lengths = byte_ends - words.starts[run_starts]
    remaining_bytes = np.delete(
        words.data,
        np.concatenate(
            [concat_ranges(words.starts[run_starts], byte_lengths), text_ends]
        ),
    )
    bytes_removed, words_removed = (
        np.bincount(text_indices[run_starts], n, len(texts)).astype(int)
        for n in (byte_lengths, run_lengths)
    )
    cleaned_texts = unflatten_bytes(
        remaining_bytes,
        counts_to_offsets(np.diff(words.text_offsets) - 1 - bytes_removed),
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, words_removed], ["text", "n_words", "n_removed"]
    )
