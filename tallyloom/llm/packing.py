"""Pack tokenised documents into fixed-length training sequences, splitting only documents that are too long.

Pieces shorter than a sequence are hash-partitioned into regions of bounded size. Every region has the
same length distribution, so packing them independently wastes less than one sequence per region. Each region
is packed by an island-model grouping genetic algorithm. Each epoch is one Spark stage with a group per island,
and the shuffle between epochs migrates each island's best packing to the next island in a ring topology.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import counts_to_offsets, find_runs
from tallyloom.llm.frames import get_shuffle_partitions, unwrap_rows
from tallyloom.llm.genetic import Island
from tallyloom.llm.storage import materialize
from tallyloom.llm.tokens import TOKEN_ID_DTYPE

_POPULATION_SCHEMA = "region long, island long, sizes binary, packing binary"
_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget: ``islands`` per region, each with ``population`` packings and ``children`` offspring per epoch."""

    region_pieces: int = 2**14
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def pack_sequences(
    encoded: DataFrame,
    length: int = 2048,
    end_id: int = 0,
    evolution: EvolutionConfig | None = None,
) -> DataFrame:
    """Pack binary ``ids`` into sequences of up to ``length`` tokens using ``split_into_pieces`` and ``place_pieces``."""
    return place_pieces(split_into_pieces(encoded, length, end_id), length, evolution)


def split_into_pieces(
    encoded: DataFrame, length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each document's binary ``ids`` and split into pieces of ``length`` plus a remainder.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length`` and ``ids``. Null
    ids are treated as empty, yielding only ``end_id``. Every row is processed regardless of its ``doc_id``,
    and other columns are dropped.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    )
    starts = F.expr(
        f"sequence(0L, length(ids) div {TOKEN_ID_DTYPE.itemsize} - 1, {length})"
    )
    pieces = encoded.select("doc_id", terminated_ids.alias("ids")).select(
        "*", F.posexplode(starts).alias("piece", "start")
    )
    pieces = pieces.withColumn(
        "ids",
        F.expr(
            f"substring(ids, start * {TOKEN_ID_DTYPE.itemsize} + 1, {length * TOKEN_ID_DTYPE.itemsize})"
        ),
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def place_pieces(
    pieces: DataFrame, length: int = 2048, evolution: EvolutionConfig | None = None
) -> DataFrame:
    """Assign each piece from ``split_into_pieces`` an arbitrary ``sequence_id`` and an ``offset`` in that sequence.

    Pieces are contiguous from offset 0. Existing columns with those names are replaced, and all others pass
    through. No region uses more sequences than best-fit decreasing would. Ties between equally good packings
    are broken deterministically for the same input partitions.
    """
    rows = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("number"),
        )
    )
    full_pieces = rows.filter(F.col("length") >= length).withColumns(
        {"sequence_id": F.col("number"), "offset": F.lit(0)}
    )
    short_pieces = rows.filter(F.col("length") < length)
    placements = _compute_placements(
        short_pieces.select("number", "length"), length, evolution or EvolutionConfig()
    )
    placed = full_pieces.unionByName(short_pieces.join(placements, "number"))
    return unwrap_rows(placed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    boundary_columns = F.col("parts.offset").alias("offsets"), F.col(
        "parts.doc_id"
    ).alias("doc_ids")
    return sequences.select("sequence_id", ids.alias("ids"), *boundary_columns)


def _compute_placements(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each piece, keyed by ``number``.

    No step depends on input row order, so task retries are deterministic.
    """
    region_count = max(1, math.ceil(pieces.count() / evolution.region_pieces))
    by_region = pieces.withColumn(
        "region", F.pmod(F.xxhash64("number"), F.lit(region_count))
    ).groupBy("region")
    population = by_region.applyInArrow(
        lambda region: _init_islands(region, evolution), _POPULATION_SCHEMA
    )
    for epoch in range(evolution.epochs):
        # Islands are small but CPU-intensive, so set the partition count to stop Spark coalescing them by size.
        repartitioned = population.repartition(
            get_shuffle_partitions(pieces), "region", "island"
        )
        islands = repartitioned.withColumn("epoch", F.lit(epoch)).groupBy(
            "region", "island"
        )
        population = islands.applyInArrow(
            lambda island: _evolve_island(island, capacity, evolution),
            _POPULATION_SCHEMA,
        )
    with_packings = by_region.cogroup(
        population.select("region", "packing").groupBy("region")
    )
    return with_packings.applyInArrow(
        lambda region, packings: _place_best_packing(region, packings, capacity),
        _PLACEMENT_SCHEMA,
    )


def _init_islands(pieces: pa.Table, evolution: EvolutionConfig) -> pa.Table:
    sizes = pieces.sort_by("number")["length"].to_numpy().astype(np.int32).tobytes()
    return _build_population_table(
        pieces["region"][0].as_py(),
        sizes,
        [(island_id, None) for island_id in range(evolution.islands)],
    )


def _evolve_island(
    population: pa.Table, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """Evolve an island for one epoch and migrate a copy of its best packing to the next island."""
    region, island_id, epoch, sizes = (
        population[name][0].as_py() for name in ("region", "island", "epoch", "sizes")
    )
    island = Island(
        np.frombuffer(sizes, np.int32),
        capacity,
        [evolution.seed, region, island_id, epoch],
    )
    parents = _decode_packings(population) or island.founders(evolution.population)
    survivors = island.evolve(parents, evolution.population, evolution.children)
    migrant = ((island_id + 1) % evolution.islands, survivors[0].tobytes())
    return _build_population_table(
        region,
        sizes,
        [*((island_id, packing.tobytes()) for packing in survivors), migrant],
    )


def _place_best_packing(
    pieces: pa.Table, population: pa.Table, capacity: int
) -> pa.Table:
    """Return the placements for a region's best packing. A sequence's id is the ``number`` of its first piece."""
    pieces = pieces.sort_by("number")
    best = min(
        _decode_packings(population),
        key=Island(pieces["length"].to_numpy(), capacity).cost,
    )
    order = np.argsort(best, kind="stable")
    piece_ids = pieces["number"].to_numpy()[order]
    offsets = counts_to_offsets(pieces["length"].to_numpy()[order])[:-1]
    sequence_starts = np.repeat(*find_runs(best[order]))
    return pa.table(
        {
            "number": piece_ids,
            "sequence_id": piece_ids[sequence_starts],
            "offset": offsets - offsets[sequence_starts],
        }
    )


def _build_population_table(
    region: int, sizes: bytes, packings: list[tuple[int, bytes | None]]
) -> pa.Table:
    rows = [
        {"region": region, "island": island, "sizes": sizes, "packing": packing}
        for island, packing in packings
    ]
    schema = pa.schema(
        {
            "region": pa.int64(),
            "island": pa.int64(),
            "sizes": pa.binary(),
            "packing": pa.binary(),
        }
    )
    return pa.Table.from_pylist(rows, schema)


def _decode_packings(population: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(packing, np.int32)
        for packing in sorted(population["packing"].drop_null().to_pylist())
    ]
