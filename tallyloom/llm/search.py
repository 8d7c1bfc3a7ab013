"""Exact top-k search by integer inner product, using a bit-sliced index.

Vectors and queries are both hash-partitioned into blocks of bounded size, and each task searches one index
block for one batch of queries. Neither side is broadcast, so either can be arbitrarily large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.llm.bit_slices import BLOCK_SCHEMA, SlicedBlock, build_sliced_block

_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantise(embedding: ColumnOrName, scale: float = 64) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Null if the vector or any component is null or non-finite."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    is_finite = F.forall(scaled, lambda component: F.abs(component) < math.inf)
    return F.when(is_finite, F.transform(scaled, lambda component: F.floor(component)))


@dataclass(frozen=True)
class BitSlicedIndex:
    """A vector index with one row per block in ``blocks``, with ids below ``block_count``. Persist it for reuse."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = 2**15) -> BitSlicedIndex:
        """Build an index from ``vec_id`` and integer ``vector`` columns, with about ``block_rows`` rows per block.

        A row is dropped if its id, its vector or any component is null, or if the vector's norm is at least
        2**31, where a score could overflow 64 bits. Duplicate rows count as separate candidates.
        """
        block_count = max(1, math.ceil(vectors.count() / block_rows))
        vector_counts = (
            _filter_valid_vectors(vectors, "vec_id").groupBy("vec_id", "vector").count()
        )
        bucketed = vector_counts.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(block_count))
        )
        schema = f"block long, copies binary, {BLOCK_SCHEMA}"
        return cls(
            bucketed.groupBy("block").applyInArrow(_index_block, schema), block_count
        )

    def search(self, queries: DataFrame, k: int, batch_size: int = 2**12) -> DataFrame:
        """Find up to ``k`` matches with the highest inner product for each ``query_id`` and ``vector``.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``,
        and rows with the same id as the query are excluded. The shorter of two vectors is zero-padded.
        Invalid queries are dropped by the same rules as in ``build``. Queries are deduplicated, but different
        vectors with the same id are searched separately. The result is empty if there are no rows or no queries.
        """
        min_batches = (
            queries.sparkSession.sparkContext.defaultParallelism / self.block_count
        )
        batch_count = math.ceil(max(queries.count() / batch_size, min_batches))
        valid_queries = (
            _filter_valid_vectors(queries, "query_id")
            .distinct()
            .withColumn("query_hash", F.xxhash64("query_id", "vector"))
        )
        valid_queries = valid_queries.withColumns(
            {
                "block": _explode_range(self.block_count),
                "batch": F.pmod("query_hash", F.lit(batch_count)),
            }
        )
        blocks = self.blocks.withColumn("batch", _explode_range(batch_count))
        tiles = blocks.groupBy("block", "batch").cogroup(
            valid_queries.groupBy("block", "batch")
        )
        hits = tiles.applyInArrow(
            lambda block, batch: _search_block(block, batch, k), _HIT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = hits.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    typed = rows.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    return typed.filter(F.isnotnull(id_column) & (squared_norm < 2.0**62))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is greater."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    fields = build_sliced_block(
        rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
    )
    copy_counts = rows["count"].to_numpy().tobytes()
    return pa.Table.from_pylist(
        [{"block": rows["block"][0].as_py(), "copies": copy_counts, **fields}]
    )


def _search_block(block_table: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top matches in one block, emitting up to ``k`` copies of a duplicate row."""
    hits = [np.empty((4, 0), np.int64)]
    if block_table.num_rows and queries.num_rows:
        block = SlicedBlock(
            **block_table.drop_columns(["block", "batch", "copies"]).to_pylist()[0]
        )
        copy_counts = np.minimum(
            np.frombuffer(block_table["copies"][0].as_py(), np.int64), k
        )
        vectors = _to_padded_matrix(queries["vector"], len(block.lows))[
            :, : len(block.lows)
        ]
        ids = queries["query_id"].to_numpy()
        hashes = queries["query_hash"].to_numpy()
        for query_id, query_hash, query_vector in zip(
            ids, hashes, vectors, strict=True
        ):
            rows, scores = block.top(query_vector, k, query_id)
            query_hits = np.broadcast_arrays(
                query_id, query_hash, block.ids[rows], scores
            )
            hits.append(np.repeat(query_hits, copy_counts[rows], axis=1))
    return pa.table(
        list(np.hstack(hits)), names=["query_id", "query_hash", "vec_id", "score"]
    )
