"""Set similarity join that emits enough links to preserve connected components, rather than every similar pair.

Sets are indexed by their prefixes, with tokens ordered by ascending frequency. All sets in a token's posting
list are assigned to the most typical one, the hub, so every candidate pair appears in some hub's family (the
hub and the sets assigned to it). Each member is first compared with its hub. Members that match are already
connected, so a cluster of near duplicates costs one comparison per set, regardless of its size. Only the
unmatched members are then compared with the rest of their family, in tiles of bounded size.

A pair is verified only if it also passes the prefix filter under every other token ordering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from tallyloom.llm.storage import materialize
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.split_window import BucketedWindow


def find_connecting_links(
    sets: DataFrame, threshold_pct: int, tile_shingles: int, scratch_dir: str
) -> DataFrame:
    """Return verified links ``(a, b)`` between materialized sets, with the same connected components as all links.

    ``sets`` has ``set_id``, ``shingles`` and ``prefixes`` for the other orderings. Intermediate tables go to ``scratch_dir``.
    """
    rare_prefixes = materialize(
        _rarest_prefixes(sets, threshold_pct, scratch_dir), scratch_dir
    )
    members = materialize(_assign_families(rare_prefixes, threshold_pct), scratch_dir)
    hub_links = materialize(
        _verify_pairs(
            members.filter("may_link").selectExpr("set_id AS a", "hub AS b"),
            sets,
            threshold_pct,
        ),
        scratch_dir,
    )
    matched_members = hub_links.selectExpr("a AS set_id", "b AS hub", "true AS joined")
    members = members.join(matched_members, ["set_id", "hub"], "left").fillna(
        {"joined": False}
    )
    tiles = _build_tiles(
        materialize(_rank_probes_and_candidates(members), scratch_dir),
        tile_shingles,
        scratch_dir,
    )
    tiles_with_sets = lookup_join(
        tiles,
        sets.join(rare_prefixes.select("set_id", "rare"), "set_id"),
        "set_id",
        "inner",
    )
    by_tile = tiles_with_sets.groupBy("hub", "probe_chunk", "index_chunk")
    return hub_links.union(
        by_tile.applyInArrow(
            lambda tile: _link_tile(tile, threshold_pct), "a long, b long"
        )
    )


def _rarest_prefixes(
    sets: DataFrame, threshold_pct: int, scratch_dir: str
) -> DataFrame:
    """Compute each set's ascending-frequency prefix as ``rare``, omitting the first ``own`` shingles unique to it."""
    tokens = sets.select(
        "set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("token")
    )
    frequencies = materialize(
        tokens.groupBy("token").count().filter("count > 1"), scratch_dir
    )
    shared_tokens = (
        tokens.join(frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id", "size")
    )
    ranked = shared_tokens.agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked")
    )
    prefixes = ranked.selectExpr(
        "set_id",
        "cast(size AS long) AS size",
        "size - size(ranked) AS own",
        f"slice(ranked.token, 1, greatest(size * {100 - threshold_pct}L div 100 + 1 - own, 0)) AS rare",
        "aggregate(ranked.count, 0D, (total, count) -> total + ln(count)) / size AS typicality",
    )
    return prefixes.filter(F.size("rare") > 0)


def _assign_families(rare_prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each set to the hubs of its prefix tokens.

    ``reach`` is the size of the largest set it could match if that token is the first they share (positional
    filtering). A set is dropped from a token's posting list if every set in the list exceeds its reach.
    """
    postings = rare_prefixes.select(
        "set_id",
        "size",
        "own",
        "typicality",
        F.posexplode("rare").alias("place", "token"),
    )
    postings = postings.withColumn(
        "reach",
        F.expr(
            f"(size - own - place) * {100 + threshold_pct} div {threshold_pct} - size"
        ),
    )
    token_stats = postings.groupBy("token").agg(
        F.max(F.struct("typicality", "set_id", "size", "reach")).alias("leader"),
        F.min("size").alias("smallest"),
    )
    members = lookup_join(postings, token_stats, "token", "inner").filter(
        "set_id != leader.set_id AND reach >= smallest"
    )
    return members.groupBy(F.col("leader.set_id").alias("hub"), "set_id", "size").agg(
        F.max("reach").alias("reach"),
        F.expr("bool_or(reach >= leader.size AND leader.reach >= size) AS may_link"),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep pairs ``(a, b)`` that meet the Jaccard threshold. Full sets are joined only after all prefix filters pass."""

    def join_both_sides(column: str, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs,
                sets.selectExpr(f"set_id AS {side}", f"{column} AS of_{side}"),
                side,
                "inner",
            )
        return pairs

    prefix_filter = "forall(zip_with(of_a, of_b, (ours, theirs) -> arrays_overlap(ours, theirs)), meet -> meet)"
    candidates = (
        join_both_sides("prefixes", pairs).filter(prefix_filter).select("a", "b")
    )
    jaccard_filter = f"{100 + threshold_pct}L * size(array_intersect(of_a, of_b)) >= {threshold_pct}L * (size(of_a) + size(of_b))"
    return (
        join_both_sides("shingles", candidates).filter(jaccard_filter).select("a", "b")
    )


def _rank_probes_and_candidates(members: DataFrame) -> DataFrame:
    """Return each family's unmatched members as probes ranked by ``reach``, and their candidates ranked by ``size``."""
    max_reach = F.max(F.when(~F.col("joined"), F.col("reach")))
    families = members.groupBy("hub").agg(
        F.count("*").alias("members"), max_reach.alias("furthest")
    )
    members = lookup_join(members, families.filter("members > 1"), "hub", "inner")
    both_sides = members.withColumn("probes", F.explode(F.lit([True, False])))
    eligible = both_sides.filter("if(probes, NOT joined, size <= furthest)")
    return eligible.selectExpr(
        "hub",
        "set_id",
        "size",
        "reach",
        "joined",
        "probes",
        "if(probes, reach, size) AS rank",
    )


def _build_tiles(
    ranked_members: DataFrame, tile_shingles: int, scratch_dir: str
) -> DataFrame:
    """Split each family's probe and index sides into chunks, and pair chunks whose reach and size allow a match."""
    window = BucketedWindow(ranked_members, ["hub", "probes"], ["rank", "set_id"])
    chunked = window.preceding(ranked_members, sums={"before": F.col("size")})
    chunked = materialize(
        chunked.withColumn("chunk", F.expr(f"before div {tile_shingles}")), scratch_dir
    )
    chunk_bounds = chunked.groupBy("hub", "probes", "chunk").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high")
    )
    opposite_chunks = chunk_bounds.selectExpr(
        "hub", "NOT probes AS probes", "chunk AS opposite", "low", "high"
    )
    paired = lookup_join(chunked, opposite_chunks, ["hub", "probes"], "inner").filter(
        "if(probes, reach >= low, size <= high)"
    )
    return paired.selectExpr(
        *("hub", "set_id", "reach", "joined", "probes"),
        "if(probes, chunk, opposite) AS probe_chunk",
        "if(probes, opposite, chunk) AS index_chunk",
    )


class _PrefixIndex:
    """Inverted index from prefix token to tile rows, for one token ordering."""

    def __init__(self, prefixes: pa.ChunkedArray) -> None:
        counts = pc.list_value_length(prefixes).to_numpy()
        self._tokens = pc.list_flatten(prefixes).to_numpy()
        self._offsets = counts_to_offsets(counts)
        order = np.argsort(self._tokens)
        self._sorted = self._tokens[order]
        self._rows = counts_to_parent_indices(counts)[order]

    def meets(self, row: int) -> np.ndarray:
        """Return a boolean mask of the rows that share a prefix token with ``row``."""
        tokens = self._tokens[self._offsets[row] : self._offsets[row + 1]]
        starts = np.searchsorted(self._sorted, tokens)
        ends = np.searchsorted(self._sorted, tokens, "right")
        return (
            np.bincount(
                self._rows[concat_ranges(starts, ends - starts)],
                minlength=len(self._offsets) - 1,
            )
            > 0
        )


def _link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Emit one link from each probe to each connected component it matches in the tile."""
    ids, max_match_sizes, matches_hub, is_probe = (
        tile[name].to_numpy() for name in ("set_id", "reach", "joined", "probes")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    offsets = counts_to_offsets(sizes)
    codes = np.unique(pc.list_flatten(tile["shingles"]), return_inverse=True)[1]
    other_prefixes = [
        pc.list_element(tile["prefixes"], ordering)
        for ordering in range(len(tile["prefixes"][0]))
    ]
    indexes = [_PrefixIndex(prefixes) for prefixes in (tile["rare"], *other_prefixes)]
    components = np.where(matches_hub, tile["hub"].to_numpy(), ids)
    links = []
    for probe in np.flatnonzero(is_probe):
        # Two unmatched sets would each probe the other, so compare them in one direction only.
        is_candidate = (
            ~is_probe
            & (matches_hub | (ids < ids[probe]))
            & (components != components[probe])
        )
        is_candidate &= (sizes <= max_match_sizes[probe]) & (
            max_match_sizes >= sizes[probe]
        )
        for index in indexes:
            is_candidate &= is_candidate.any() and index.meets(probe)
        if len(candidates := np.flatnonzero(is_candidate)):
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            hits = in_probe[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            overlaps = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                (100 + threshold_pct) * overlaps
                >= threshold_pct * (sizes[candidates] + sizes[probe])
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [
                {"a": ids[probe], "b": match_id}
                for match_id in ids[matches[first_indices]]
            ]
            components[np.isin(components, matched_components)] = components[probe]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
