"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A *packing* is an array that maps each item to its bin. Genes represent whole bins rather than items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
# Maximum number of bins injected per crossover and emptied per mutation.
_INJECTED_BINS, _EMPTIED_BINS = 12, 4


@dataclass(frozen=True)
class Island:
    """Genetic search that packs items of the given ``lengths`` into as few bins of size ``capacity`` as possible."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, with the sort order randomly perturbed by ``noise``."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * (1 + noise * self.random.random(len(unassigned))),
                kind="stable",
            )
        ]
        loads = self.loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins, assignments = len(loads), []
        for length in self.lengths[unassigned].tolist():
            index = bisect_left(free_list, (length,))
            free_space, bin_id = (
                free_list.pop(index)
                if index < len(free_list)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if free_space > length:
                insort(free_list, (free_space - length, bin_id))
        packing = packing.copy()
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask selecting a weighted random sample of 1 to ``max_bins`` bins."""
        keys = self.random.exponential(size=len(weights)) / (weights + 1e-9)
        kth = min(self.random.integers(max_bins), len(keys) - 1)
        return keys <= np.partition(keys, kth)[kth]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by injecting well-filled bins from ``donor`` into ``receiver``.

        Donor bins whose items are in underfilled receiver bins are preferred. Receiver bins that contain an
        injected item are emptied, along with a few underfilled bins as a mutation. Their remaining items are
        reinserted using best fit.
        """
        free_space = self.capacity - self.loads(receiver)
        donor_loads = self.loads(donor)
        weights = np.bincount(donor, free_space[receiver] + 1)
        injected_items = self._draw(
            weights * (donor_loads >= donor_loads.mean()), _INJECTED_BINS
        )[donor]
        emptied_bins = self._draw(free_space, _EMPTIED_BINS)
        emptied_bins[receiver[injected_items]] = True
        child = np.where(
            injected_items,
            len(free_space) + donor,
            np.where(emptied_bins[receiver], _UNASSIGNED, receiver),
        )
        return self.best_fit(child, noise=self.random.random() / 2)

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomized variants of it."""
        return [
            self.best_fit(np.full(len(self.lengths), _UNASSIGNED), noise=0.03 * i)
            for i in range(size)
        ]

    def evolve(
        self, population: Sequence[np.ndarray], size: int, n_crossovers: int
    ) -> list[np.ndarray]:
        """Run ``n_crossovers`` crossovers and return the ``size`` fittest packings with distinct costs, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_crossovers):
            best_costs = sorted(packings_by_cost)[:size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs}
            receiver, donor = sorted(self.random.integers(len(best_costs), size=2))
            child = self.cross(
                packings_by_cost[best_costs[receiver]],
                packings_by_cost[best_costs[donor]],
            )
            packings_by_cost[self.cost(child)] = child
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)[:size]]
