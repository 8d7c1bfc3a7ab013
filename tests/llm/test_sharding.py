import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm.ordered_set import OrderedSet
from tallyloom.llm.queries import document_shards
from tallyloom.llm.sharding import (
    best_fit_decreasing,
    shard_by_capacity,
    shard_evenly,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_rows
from tests.support.spark import collect_by_key, values


def naive_bin_pack(sizes, capacity):
    """Return the group sizes per shard using best-fit decreasing, scanning every shard for each group."""
    shards = []
    for size in sorted(sizes, reverse=True):
        candidates = [shard for shard in shards if sum(shard) + size <= capacity]
        if not candidates:
            shards.append([])
        max(candidates or shards[-1:], key=sum).append(size)
    return shards


def get_shard_group_sizes(sharded_df):
    """Return each shard's group sizes, largest first. Assert that no group is split and slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    groups_by_shard = defaultdict(Counter)
    for name, weight, shard, slot in values(
        sharded_df, "name", "weight", "shard", "slot"
    ):
        slots_by_shard[shard].append(slot)
        groups_by_shard[shard][name] += max(weight or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, groups_by_shard.values())) == len(
        {name for groups in groups_by_shard.values() for name in groups}
    )
    return [
        sorted(groups_by_shard[shard].values(), reverse=True)
        for shard in range(len(groups_by_shard))
    ]


def create_weighted_df(spark, rows):
    return spark.createDataFrame(rows, "name string, weight long")


def test_ordered_set_stays_balanced_and_matches_sorted_list():
    rng = random.Random(1)
    tree = OrderedSet()
    keys = [(2 * n,) for n in range(2000)]
    for key in (*keys[:1000], *rng.sample(keys[1000:], 1000)):
        tree.add(key)
    while keys:
        bound = (rng.randrange(4100),)
        assert tree.ceiling(bound) == [*keys, None][bisect_left(keys, bound)]
        assert (
            tree.greatest() == keys[-1] and tree.height <= 1.45 * len(keys).bit_length()
        )
        tree.remove(keys.pop(rng.randrange(len(keys))))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30), max_size=60), st.integers(1, 50))
def test_histogram_packing_matches_naive_bin_packing(sizes, capacity):
    shards = defaultdict(list)
    for placement in best_fit_decreasing(Counter(sizes), capacity):
        shards[placement.shard] += [placement.size] * placement.count
    assert list(shards.values()) == naive_bin_pack(sizes, capacity)


def test_sharding_with_skewed_keys_and_sizes_matches_naive_bin_packing(spark):
    rng = random.Random(2)
    rows = [(f"g{rng.randrange(400)}", rng.randrange(90)) for _ in range(1000)]
    rows += [(f"same size {n}", 7) for n in range(1000)] + [("hot", 1)] * 1000
    totals = Counter(name for name, weight in rows for _ in range(weight))
    sizes = [totals[name] for name in {name for name, _ in rows}]
    assert get_shard_group_sizes(
        shard_by_capacity(create_weighted_df(spark, rows), "name", "weight", 700)
    ) == naive_bin_pack(sizes, 700)


def test_shards_stay_within_capacity_with_large_weights(spark):
    rng = random.Random(3)
    rows = [(str(n), rng.randrange(10**12)) for n in range(300)]
    shards = get_shard_group_sizes(
        shard_by_capacity(create_weighted_df(spark, rows), "name", "weight", 3 * 10**12)
    )
    assert max(map(sum, shards)) <= 3 * 10**12
    assert (
        len(shards)
        <= len(naive_bin_pack([weight for _, weight in rows], 3 * 10**12)) + 1
    )


@pytest.mark.parametrize(
    ("sizes", "loads"),
    [
        ([5] * 9, [10, 10, 10, 15]),
        ([1000, *[1] * 30], [10, 10, 10, 1000]),
        ([3, 4], [3, 4]),
    ],
)
def test_shard_evenly_balances_loads(spark, sizes, loads):
    df = create_weighted_df(spark, [(str(n), size) for n, size in enumerate(sizes)])
    assert (
        sorted(map(sum, get_shard_group_sizes(shard_evenly(df, "name", "weight", 4))))
        == loads
    )


def test_all_edge_case_rows_are_assigned_to_shards(spark):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    docs_df = docs_df.withColumns(
        {"name": F.col("text"), "weight": F.length("text") - 1}
    )
    sharded_df = shard_by_capacity(docs_df, "name", "weight", 100)
    assert (
        sharded_df.columns == docs_df.columns and sharded_df.count() == docs_df.count()
    )
    assert get_shard_group_sizes(sharded_df) == [[139_998], [158], [36, 16, 4, 0, 0, 0]]
    assert values(shard_evenly(docs_df.limit(0), "name", "weight", 3)) == []


def test_shard_files_are_written_in_slot_order(spark, target):
    write_shards(
        spark.range(300).selectExpr("id % 3 AS shard", "99 - id div 3 AS slot"), target
    )
    for shard in range(3):
        files = sorted(Path(target, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_sample_export_is_balanced_across_sixteen_shards(spark, sample_export):
    texts = dict(read_document_rows(sample_export))
    assignments = collect_by_key(
        document_shards(spark, sample_export), "doc_id", "size", "text_crc32", "shard"
    )
    loads = Counter()
    for doc_id, (size, checksum, shard) in assignments.items():
        assert (size - 1, checksum) == (
            len(texts[doc_id].encode()),
            zlib.crc32(texts[doc_id].encode()),
        )
        loads[shard] += size
    assert len(
        {(text, assignments[doc_id][2]) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))
    assert set(loads) == set(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
