"""Executor-side steps of substring deduplication: extract, route and count super-k-mers.

A record represents ``windows`` consecutive windows of a document, beginning at word ``start``, and stores
their ``words`` as one string. A record with null ``words`` is resolved: all its windows are known duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from tallyloom.llm.words import Words, hash_ngrams

LOAD_SCHEMA = "bucket long, windows long"
PAYLOAD_SCHEMA = "stop long, parcel binary"
SPAN_SCHEMA = "doc_id long, text_hash long, start int, windows int"

_SPAN_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
    }
)
_RECORD_ARROW_SCHEMA = _SPAN_ARROW_SCHEMA.append(pa.field("bucket", pa.int64())).append(
    pa.field("words", pa.binary())
)
_TARGET_BATCH_BYTES = 10_000_000


@dataclass(frozen=True)
class Partitioning:
    """Assigns word windows to ``buckets``. Identical windows always map to the same bucket.

    A window's partition key is its minimiser, the minimum hash of any ``minimiser`` consecutive words in it.
    If that maps to a skewed bucket (listed in ``crowded``), the window's own hash is used instead, which
    spreads a hot minimiser across buckets.
    """

    window: int
    minimiser: int
    buckets: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def count_loads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the windows per bucket in each batch of ``text``."""
        for batch in batches:
            *_, keys = self._keyed_windows(Words(batch["text"]))
            buckets, window_counts = np.unique(self._bucket(keys), return_counts=True)
            yield pa.record_batch({"bucket": buckets, "windows": window_counts})

    def send(
        self, batches: Iterator[pa.RecordBatch], reach: int
    ) -> Iterator[pa.RecordBatch]:
        """Split documents into super-k-mers and pack them into payloads, each for a range of ``reach`` buckets.

        The input must be sorted by ``doc_id`` and ``text_hash``.
        """
        for records in _coalesce_batches(map(self._cut, batches)):
            [sender] = self._bucket(
                mix64(
                    records["doc_id"][:1].to_numpy()
                    ^ records["text_hash"][:1].to_numpy()
                )
            )
            yield _build_payloads(records, sender, reach)

    def _cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build one super-k-mer record for each run of windows with the same partition key."""
        docs = batch.take(
            find_runs(batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy())[0]
        )
        words = Words(docs["text"])
        starts, doc_indices, keys = self._keyed_windows(words)
        run_starts, window_counts = find_runs(doc_indices, keys)
        first_words = starts[run_starts]
        run_doc_indices = doc_indices[run_starts]
        data = words.data.tobytes()
        byte_starts = words.starts[first_words]
        byte_ends = words.ends[first_words + window_counts + self.window - 2]
        super_kmers = [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        ]
        columns = [
            docs["doc_id"].take(run_doc_indices),
            docs["text_hash"].take(run_doc_indices),
            first_words - words.offsets[run_doc_indices],
            window_counts,
        ]
        return pa.record_batch(
            [*columns, self._bucket(keys[run_starts]), super_kmers],
            schema=_RECORD_ARROW_SCHEMA,
        )

    def _keyed_windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = words.hashes()
        min_hashes = hash_ngrams(hashes, self.minimiser)
        width = 1
        while step := min(width, self.window - self.minimiser + 1 - width):
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        starts, doc_indices = words.grams(self.window)
        keys = min_hashes[starts]
        if len(self.crowded):
            keys = np.where(
                np.isin(self._bucket(keys), self.crowded),
                hash_ngrams(hashes, self.window)[starts],
                keys,
            )
        return starts, doc_indices, keys

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.buckets).view(np.int64)


def route_payloads(payloads: pa.Table, reach: int) -> pa.Table:
    """Repack the payloads that share a shuffle key (``stop``) into one per range of ``reach`` buckets."""
    return pa.table(
        _build_payloads(
            _decompress_payloads(payloads), payloads["stop"][0].as_py(), reach
        )
    )


def find_duplicate_spans(payloads: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in one bucket that also appear in a document with a smaller id."""
    records = _decompress_payloads(payloads)
    resolved = records.filter(records["words"].is_null())
    unresolved = records.drop_null()
    spans = [resolved.select(_SPAN_ARROW_SCHEMA.names)]
    if unresolved.num_rows:
        window_counts = unresolved["windows"].to_numpy()
        record_indices = counts_to_parent_indices(window_counts)
        candidates, content_ids = _find_candidate_windows(
            unresolved["words"], window_counts, window
        )
        duplicates = candidates[
            _has_earlier_duplicate(
                content_ids, unresolved["doc_id"].to_numpy()[record_indices[candidates]]
            )
        ]
        run_starts, run_lengths = find_runs(
            record_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
        run_record_indices = record_indices[duplicates[run_starts]]
        run_records = unresolved.select(_SPAN_ARROW_SCHEMA.names).take(
            run_record_indices
        )
        span_starts = (
            run_records["start"].to_numpy()
            + duplicates[run_starts]
            - counts_to_offsets(window_counts)[run_record_indices]
        )
        spans.append(
            pa.record_batch(
                [
                    run_records["doc_id"],
                    run_records["text_hash"],
                    span_starts,
                    run_lengths,
                ],
                schema=_SPAN_ARROW_SCHEMA,
            )
        )
    return pa.Table.from_batches(spans)


def _find_candidate_windows(
    super_kmers: pa.Array, window_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate duplicate windows, and ids that uniquely identify their content.

    Sorting by hash rules out most windows. The rest are sorted by their words, so hash collisions cannot
    cause false matches.
    """
    word_lists = pc.ascii_split_whitespace(super_kmers.view(pa.string()))
    word_ids = word_lists.values.dictionary_encode().indices.to_numpy()
    starts = concat_ranges(word_lists.offsets.to_numpy()[:-1], window_counts)
    hashes = hash_ngrams(word_ids.astype(np.uint64), window)[starts]
    order = np.argsort(hashes)
    hash_counts = find_runs(hashes[order])[1]
    candidates = np.sort(order[np.repeat(hash_counts > 1, hash_counts)])
    packed_windows = sliding_window_view(word_ids, window)[starts[candidates]].view(
        f"V{word_ids.itemsize * window}"
    )
    return candidates, np.unique(packed_windows.ravel(), return_inverse=True)[1]


def _has_earlier_duplicate(content_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose content also appears in a document with a smaller id."""
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    return doc_ids > min_doc_ids[content_ids]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches so that their payloads are large enough to compress well."""
    buffered = []
    for records in filter(len, batches):
        buffered.append(records)
        if sum(batch.nbytes for batch in buffered) >= _TARGET_BATCH_BYTES:
            combined, buffered = pa.concat_batches(buffered), []
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def _build_payloads(records: pa.RecordBatch, sender: int, reach: int) -> pa.RecordBatch:
    """Build one compressed payload per range of ``reach`` buckets, spreading senders over the range's shuffle keys.

    Among identical super-k-mers, only the earliest document's is forwarded. The rest are marked resolved and
    stay in the sender's bucket, so a very common passage reaches its bucket once per sender. Each remaining
    copy is merged into one record, however many super-k-mers it was split into.
    """
    content_ids = (
        records["words"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    is_resolved = _has_earlier_duplicate(
        content_ids, records["doc_id"].to_numpy()
    ) | records["words"].is_null().to_numpy(False)
    buckets = np.where(is_resolved, sender, records["bucket"].to_numpy())
    shuffle_keys = buckets - buckets % reach + sender % reach
    window_counts = _merge_adjacent_windows(records, is_resolved)
    order = np.argsort(shuffle_keys, kind="stable")
    order = order[window_counts[order] > 0]
    words = records["words"].take(pa.array(order, mask=is_resolved[order]))
    locations = records.select(["doc_id", "text_hash", "start"]).take(order)
    sorted_records = pa.record_batch(
        [*locations.columns, window_counts[order], buckets[order], words],
        schema=_RECORD_ARROW_SCHEMA,
    )
    starts, lengths = find_runs(shuffle_keys[order])
    payloads = [
        _compress_records(sorted_records.slice(start, length))
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.record_batch(
        [shuffle_keys[order[starts]], pa.array(payloads, pa.binary())],
        ["stop", "parcel"],
    )


def _merge_adjacent_windows(
    records: pa.RecordBatch, is_resolved: np.ndarray
) -> np.ndarray:
    """Return each record's window count after merging a document's adjacent or overlapping resolved records.

    The first record of each merged group gets the group's count, and the rest get zero.
    """
    doc_ids, text_hashes, starts, window_counts = (
        records[name].to_numpy() for name in _SPAN_ARROW_SCHEMA.names
    )
    rows = np.flatnonzero(is_resolved)
    rows = rows[np.lexsort((starts[rows], text_hashes[rows], doc_ids[rows]))]
    # Offset documents by more than the maximum document length so that spans never merge across documents.
    span_starts = (
        counts_to_parent_indices(find_runs(doc_ids[rows], text_hashes[rows])[1]) * 2**32
        + starts[rows]
    )
    span_ends = np.maximum.accumulate(span_starts + window_counts[rows])
    run_starts, run_lengths = find_runs(np.cumsum(span_starts > np.roll(span_ends, 1)))
    merged_counts = np.where(is_resolved, 0, window_counts)
    merged_counts[rows[run_starts]] = (
        span_ends[run_starts + run_lengths - 1] - span_starts[run_starts]
    )
    return merged_counts


def _compress_records(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink,
        _RECORD_ARROW_SCHEMA,
        options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False),
    ) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _decompress_payloads(payloads: pa.Table) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload, options=options)
        for payload in payloads["parcel"].to_pylist()
    )
    return pa.concat_batches([stream.read_next_batch() for stream in streams])
