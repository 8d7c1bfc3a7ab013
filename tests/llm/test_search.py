import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.bit_slices import SlicedBlock, build_sliced_block
from tallyloom.llm.queries import nearest_embeddings
from tallyloom.llm.search import BitSlicedIndex, quantise
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, assert_matches_duckdb
from tests.support.spark import values


def brute_force_top_k(rows, query_id, query_vector, k):
    scores = (
        (-sum(map(math.prod, zip(query_vector, vector, strict=False))), vec_id)
        for vec_id, vector in rows
    )
    ranked = sorted(pair for pair in scores if pair[1] != query_id)[:k]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(ranked, 1)
    ]


def search(spark, rows, queries, k, **index_options):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).withColumns(extra_columns)
    queries_df = spark.createDataFrame(
        queries, "query_id long, vector array<long>"
    ).withColumns(extra_columns)
    return sorted(
        values(BitSlicedIndex.build(vectors_df, **index_options).search(queries_df, k))
    )


@pytest.mark.parametrize("spread", [0, 1, 40, 2**29])
@pytest.mark.parametrize("count", [1, 63, 64, 200])
def test_block_top_k_matches_brute_force(count, spread):
    vectors = np.random.default_rng(count).integers(
        -spread, spread, (count, 6), endpoint=True
    )
    block = SlicedBlock(**build_sliced_block(np.arange(count), vectors))
    for query_id, query_vector in enumerate(vectors[:20]):
        expected = brute_force_top_k(
            enumerate(vectors.tolist()), query_id, query_vector.tolist(), 7
        )
        assert sorted(
            zip(*block.top(query_vector, 7, query_id), strict=True)
        ) == sorted(hit[2:] for hit in expected)


def test_multi_block_ranking_is_exact_with_ties_and_duplicate_vectors(spark):
    rng = random.Random(1)
    rows = [
        (n, [2, 2, 2] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(-300, 300)
    ]
    expected = [
        hit for query in rows[::23] for hit in brute_force_top_k(rows, *query, 9)
    ]
    assert search(spark, rows, rows[::23], 9, block_rows=70) == sorted(expected)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1, 5, 9]),
        (4, [0, 0]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None]), (7, [2**31, 0])]
    expected = [
        hit
        for query in (*valid_rows[:2], *valid_rows[3:])
        for hit in brute_force_top_k(valid_rows, *query, 10)
    ]
    assert search(spark, rows, rows, 10, block_rows=2) == sorted(expected)


def test_empty_index_or_queries_return_no_results(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        (None,),
        ([None],),
        ([math.nan],),
        ([1.0, -math.inf],),
    ]
    assert values(spark.createDataFrame(rows, "v array<float>"), quantise("v")) == [
        [32, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_sample_export_matches_duckdb(spark, sample_export):
    assert_matches_duckdb(spark, nearest_embeddings, sample_export)
