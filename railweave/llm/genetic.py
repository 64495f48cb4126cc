"""One island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics 2, 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0. Its genes
are whole bins, so a child inherits the combinations of items that fit well together.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 12
_MUTATED_BINS = 6


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population from best-fit decreasing and slightly perturbed item orders."""
        empty = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [self.best_fit(empty, disorder=0.005 * index) for index in range(size)]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate children by tournament selection and return the ``size`` fittest packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )
        for _ in range(n_children):
            receiver = self.random.integers(len(ranked), size=2).min()
            donor = self.random.integers(len(ranked))
            child = self.best_fit(
                self.mutate(self.cross(ranked[receiver][1], ranked[donor][1]))
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost that favours fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -float(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return each bin's load, the total length of its items."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins and empty the ``receiver`` bins that held their items."""
        donor_loads = self.fills(donor)
        receiver_loads = self.fills(receiver)
        candidates = np.unique(
            donor[
                (donor_loads[donor] > receiver_loads[receiver])
                & (donor_loads[donor] >= np.median(donor_loads))
            ]
        )
        selected_bins = self.random.permutation(candidates)[
            : self.random.integers(1, _INJECTED_BINS + 1)
        ]
        is_injected = np.isin(donor, selected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, weighted by unused capacity, then swap unplaced items into the remaining bins."""
        loads = self.fills(packing)
        waste_scores = np.where(
            loads > 0, self.capacity - loads, 0
        ) * self.random.random(len(loads))
        bins_to_empty = np.argsort(-waste_scores)[
            : self.random.integers(_MUTATED_BINS + 1)
        ]
        return self._swap_in(
            np.where(np.isin(packing, bins_to_empty), _UNPLACED, packing)
        )

    def best_fit(self, packing: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, or to a new bin if there is none."""
        packing, loads = packing.copy(), self.fills(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        priority = self.lengths[items] * self.random.normal(1, disorder, len(items))
        items = items[np.argsort(-priority, kind="stable")]
        lengths = self.lengths[items].tolist()
        open_bins = np.flatnonzero(
            (loads > 0) & (loads + min(lengths, default=0) <= self.capacity)
        )
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        for new_bin, (item, length) in enumerate(
            zip(items.tolist(), lengths), len(loads)
        ):
            best_index = bisect_left(bins_by_slack, (length, 0))
            slack, bin_id = (
                bins_by_slack.pop(best_index)
                if best_index < len(bins_by_slack)
                else (self.capacity, new_bin)
            )
            packing[item] = bin_id
            if slack > length:
                insort(bins_by_slack, (slack - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _swap_in(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with a shorter placed item, choosing the swap that leaves the least slack.

        Repeats with the evicted item until no swap fits.
        """
        slack = self.capacity - self.fills(packing)
        movable_items = np.flatnonzero(np.append(slack > 0, True)[packing])
        lengths = self.lengths[movable_items]
        bins = packing[movable_items]
        slack = np.append(slack, 0)
        for item in np.flatnonzero(bins == _UNPLACED):
            while True:
                gain = lengths[item] - lengths
                candidates = np.flatnonzero((gain > 0) & (gain <= slack[bins]))
                if not len(candidates):
                    break
                evicted = candidates[
                    np.argmin(slack[bins[candidates]] - gain[candidates])
                ]
                slack[bins[evicted]] -= gain[evicted]
                bins[item], bins[evicted], item = bins[evicted], _UNPLACED, evicted
        packing[movable_items] = bins
        return packing
