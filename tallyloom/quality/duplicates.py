"""Detect duplicate ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.sources.scratch import materialize
from tallyloom.warehouse.positions import POSITION_KEY

# Two distinct movements can match on every column below except the running balance, qty_after_transaction.
_OUTPUT_COLUMNS = (*POSITION_KEY, "posting_date", "voucher_no", "actual_qty")
_DEDUP_COLUMNS = (
    *_OUTPUT_COLUMNS,
    "posting_time",
    "voucher_type",
    "batch_no",
    "qty_after_transaction",
)


def find_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Return each entry that duplicates one with a lower id, with the lowest such id as ``duplicate_of``.

    The first pass shuffles only a hash of each entry. The few entries that share a hash are then compared in full.
    """
    entries = ledger.select(
        "entry_id",
        F.struct(*_DEDUP_COLUMNS).alias("content"),
        F.xxhash64(*_DEDUP_COLUMNS).alias("digest"),
    )
    duplicate_hashes = entries.groupBy("digest").count().filter("count > 1")
    candidates = materialize(
        lookup_join(entries, duplicate_hashes, "digest", "left_semi")
    )
    originals = candidates.groupBy("content").agg(
        F.min("entry_id").alias("duplicate_of")
    )
    duplicates = lookup_join(candidates, originals, "content", "inner").filter(
        "entry_id != duplicate_of"
    )
    return duplicates.select(
        "entry_id", "duplicate_of", *(f"content.{name}" for name in _OUTPUT_COLUMNS)
    )
