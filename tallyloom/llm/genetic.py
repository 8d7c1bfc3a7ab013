"""A grouping genetic algorithm for bin packing, run on a single island (subpopulation).

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): genes represent
whole bins, not items. A packing is an array of each item's bin index, numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence

import numpy as np

Cost = tuple[int, int]

_DISPLACED = -1
_MAX_BINS_PER_OPERATION = 4


class Island:
    """Evolves packings of items with the given ``sizes`` into bins of ``capacity``. Deterministic for a given seed."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, seed: Sequence[int] = (0,)
    ) -> None:
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-self._sizes.sum() // capacity), np.sum(2 * self._sizes > capacity)
        )

    def cost(self, packing: np.ndarray) -> Cost:
        """Return the bin count and negated sum of squared loads, favouring fewer bins and then uneven loads."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best fit decreasing, then increasingly randomized item orders.

        Stops early if a packing reaches the lower bound on the bin count.
        """
        packings = []
        for disorder in np.linspace(0, 1, population_size):
            packings.append(
                self.best_fit(np.full(len(self._sizes), _DISPLACED, np.int32), disorder)
            )
            if self.cost(packings[-1])[0] == self._fewest_bins:
                break
        return packings

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, offspring_count: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population, best first.

        Each child replaces the worst packing if it has a lower cost.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(offspring_count):
            ranked = sorted(population)[:population_size]
            population = {cost: population[cost] for cost in ranked}
            if ranked[0][0] == self._fewest_bins:
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.crossover(
                population[ranked[min(rank_a, rank_b)]], population[ranked[donor_rank]]
            )
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:population_size]]

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` into ``host``, favouring items in underfilled host bins.

        Host bins that contain a duplicate of an injected item are removed, along with a few of the least
        loaded bins as a mutation. Their remaining items are reinserted using best fit.
        """
        host_loads = self._fills(host)
        donor_loads = self._fills(donor)
        weights = (donor_loads >= np.median(donor_loads))[donor] * (
            self._capacity + 1 - host_loads
        )[host]
        injection_count, mutation_count = self._random.integers(
            [1, 0], _MAX_BINS_PER_OPERATION, endpoint=True
        )
        is_injected = np.isin(
            donor,
            self._random.choice(donor, injection_count, p=weights / weights.sum()),
        )
        is_removed = np.zeros(len(host_loads), bool)
        is_removed[host[is_injected]] = is_removed[
            np.argsort(host_loads, kind="stable")[:mutation_count]
        ] = True
        child = np.where(
            is_injected,
            donor + len(host_loads),
            np.where(is_removed[host], _DISPLACED, host),
        )
        return self.best_fit(child, disorder=self._random.choice([0, 0.1, 0.5]))

    def best_fit(self, partial_packing: np.ndarray, disorder: float) -> np.ndarray:
        """Complete a packing by placing each unassigned item in the fullest bin it fits, or in a new bin.

        Items are sorted by descending size, with noise scaled by ``disorder`` to explore new combinations.
        """
        unassigned = np.flatnonzero(partial_packing == _DISPLACED)
        noisy_sizes = self._sizes[unassigned] * self._random.lognormal(
            0, disorder, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        free_space = self._capacity - self._fills(partial_packing + 1)[1:]
        open_bins = np.flatnonzero((free_space > 0) & (free_space < self._capacity))
        # Encode each bin as one integer (free space in the high bits, index in the low 32) to sort by free space.
        bin_keys = np.sort(free_space[open_bins] << 32 | open_bins).tolist()
        bin_count = len(free_space)
        assigned_keys = []
        for size_key in (self._sizes[unassigned] << 32).tolist():
            best_index = bisect_left(bin_keys, size_key)
            if best_index == len(bin_keys):
                bin_keys.append(self._capacity << 32 | bin_count)
                bin_count += 1
            assigned_keys.append(bin_keys.pop(best_index) - size_key)
            if assigned_keys[-1] >> 32:
                insort(bin_keys, assigned_keys[-1])
        packing = partial_packing.copy()
        packing[unassigned] = np.array(assigned_keys, np.int64) & 0xFFFFFFFF
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)
