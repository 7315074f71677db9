"""Grouping genetic algorithm (Falkenauer, 1996) run by each island of the bin packing search.

An individual is an array that maps each item to a bin. Bins are numbered consecutively from 0, and
items are sorted by descending length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_BINS_INJECTED = 16
_BINS_MUTATED = 4


@dataclass(frozen=True)
class Island:
    """A bin packing instance, with items sorted longest first and a per-island random generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, bins: np.ndarray) -> np.ndarray:
        """Return the load of each bin."""
        return np.bincount(bins, weights=self.lengths).astype(np.int64)

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, to favor consolidated free space."""
        fill_ratios = self.fills(bins) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count.

        The bound uses total volume and the fact that items over half the capacity cannot share a bin.
        """
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(volume_bound, int((2 * self.lengths > self.capacity).sum()))

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: best-fit decreasing plus randomized exact-fit variants."""
        baseline = self.best_fit(np.full(len(self.lengths), -1))
        return [
            baseline,
            *(self._fill_bin_by_bin() for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted by cost, stopping early at the lower bound."""
        ranked = sorted(population, key=self.cost)[:population_size]
        lower_bound = self.fewest_bins()
        for _ in range(generations):
            if ranked[0].max() + 1 == lower_bound:
                break
            receiver_index = self.random.integers(len(ranked), size=2).min()
            donor_index = (receiver_index + self.random.integers(1, len(ranked))) % len(
                ranked
            )
            child = self.crossover(ranked[receiver_index], ranked[donor_index])
            child = min(child, self.mutate(child), key=self.cost)
            ranked = sorted([*ranked, child], key=self.cost)[:population_size]
        return ranked

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, favoring items that ``receiver`` packs poorly.

        Receiver bins that contain an injected item are removed, and their remaining items are
        reinserted using best fit.
        """
        donor_fills = self.fills(donor)
        bin_waste_by_item = (self.capacity - self.fills(receiver))[receiver]
        scores = (
            np.bincount(donor, weights=bin_waste_by_item) + 1
        ) * self.random.random(len(donor_fills))
        well_filled = np.flatnonzero(donor_fills >= np.median(donor_fills))
        num_bins = self.random.integers(1, _BINS_INJECTED + 1)
        is_injected = np.isin(
            donor, well_filled[np.argsort(-scores[well_filled])[:num_bins]]
        )

        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self.best_fit(child)

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty a few random bins, favoring underfilled ones, and reinsert their items by best fit."""
        free_space = self.capacity - self.fills(bins)
        emptied_bins = np.argsort(
            (free_space + 1) * self.random.random(len(free_space))
        )[-_BINS_MUTATED:]
        return self.best_fit(np.where(np.isin(bins, emptied_bins), -1, bins))

    def best_fit(self, bins: np.ndarray) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the tightest bin that fits it."""
        is_assigned = bins >= 0
        bins = bins.astype(np.int32)
        bins[is_assigned] = np.unique(bins[is_assigned], return_inverse=True)[1]
        free_space = self.capacity - np.bincount(
            bins[is_assigned], weights=self.lengths[is_assigned]
        ).astype(int)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        bin_count = len(free_space)
        for item, length in zip(
            np.flatnonzero(~is_assigned).tolist(), self.lengths[~is_assigned].tolist()
        ):
            best_index = bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                available, bin_id = open_bins.pop(best_index)
            else:
                available, bin_id = self.capacity, bin_count
                bin_count += 1
            bins[item] = bin_id
            if available > length:
                insort(open_bins, (available - length, bin_id))
        return bins

    def _fill_bin_by_bin(self) -> np.ndarray:
        """Fill each bin with the longest item that fits, unless two pending items fill it exactly.

        Bit n of ``length_mask`` is set while an item of length n is pending. ``reversed_mask`` holds
        the same bits in reverse order, so a single shift aligns every length with its complement.
        """
        pending_by_length = defaultdict(list)
        for item, length in enumerate(self.lengths.tolist()):
            pending_by_length[length].append(item)
        length_mask = sum(1 << length for length in pending_by_length)
        reversed_mask = sum(
            1 << (self.capacity - length) for length in pending_by_length
        )

        bins = np.empty(len(self.lengths), np.int32)
        current_bin, free_space = 0, self.capacity
        # Prefer pairs of similar length, which saves the short items for small gaps.
        for split_ratio in self.random.uniform(0.5, 0.65, len(bins)).tolist():
            if not length_mask & ((2 << free_space) - 1):
                current_bin = current_bin + 1
                free_space = self.capacity
            length = (length_mask & ((2 << free_space) - 1)).bit_length() - 1
            if length < free_space < self.capacity:
                min_length = int(free_space * split_ratio)
                if (
                    pair_mask := (
                        length_mask & (reversed_mask >> (self.capacity - free_space))
                    )
                    >> min_length
                ):
                    length = min_length + (pair_mask & -pair_mask).bit_length() - 1
            bins[pending_by_length[length].pop()] = current_bin
            free_space -= length
            if not pending_by_length[length]:
                length_mask ^= 1 << length
                reversed_mask ^= 1 << (self.capacity - length)
        return bins
