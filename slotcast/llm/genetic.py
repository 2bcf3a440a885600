"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin id, and its genes are whole bins. Items are
sorted longest first, so placing them in order is best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
_MAX_INJECTED_BINS = 24
_MAX_EMPTIED_BINS = 24


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with ``lengths`` from 1 to ``capacity``, in decreasing order."""

    lengths: np.ndarray
    capacity: int
    rng: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing plus random exact fills.

        Including best-fit decreasing guarantees that the best result is never worse than it.
        """
        empty_packing = np.full(len(self.lengths), UNPLACED)
        partial_packings = [
            empty_packing,
            *(self._fill_exactly(empty_packing) for _ in range(population_size - 1)),
        ]
        return list(map(self.best_fit, partial_packings))

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, n_iterations: int
    ) -> list[np.ndarray]:
        """Evolve for up to ``n_iterations`` and return the top ``population_size``, best first.

        In each crossover, the fitter parent receives bins from the other.
        """
        population = {self.cost(packing): packing for packing in packings}
        lower_bound = self.fewest_bins()
        for _ in range(n_iterations):
            best_costs = sorted(population)[:population_size]
            population = {cost: population[cost] for cost in best_costs}
            if best_costs[0][0] == lower_bound:
                break
            parent_ranks = np.sort(self.rng.permutation(len(best_costs))[:2])
            receiver = population[best_costs[parent_ranks[0]]]
            donor = population[best_costs[parent_ranks[-1]]]
            child = self.crossover(receiver, donor)
            for packing in (child, self.mutate(child), self.mutate(receiver)):
                population[self.cost(packing)] = packing
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then more uneven bin loads.

        Uneven loads are better because a nearly empty bin is easy to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound on the number of bins.

        The bound uses the fact that the free space beside an item cannot hold any longer item.
        """
        sizes = np.arange(self.capacity + 1)
        counts = np.bincount(self.lengths, minlength=len(sizes))
        is_large = 2 * sizes > self.capacity
        cum_small_length = np.cumsum((counts * sizes * ~is_large)[::-1])[::-1]
        cum_free_space = np.cumsum(counts * (self.capacity - sizes) * is_large)[::-1]
        return int(
            counts[is_large].sum()
            - min((cum_free_space - cum_small_length).min(), 0) // self.capacity
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop the bins that now duplicate an item, and repair.

        A donor bin is eligible if it is fuller than the ``receiver`` bin of any of its items.
        """
        is_fuller_in_donor = self._fills(donor)[donor] > self._fills(receiver)[receiver]
        candidate_bins = self.rng.permutation(
            np.flatnonzero(np.bincount(donor, is_fuller_in_donor))
        )
        is_injected = np.isin(
            donor, candidate_bins[: self.rng.integers(1, _MAX_INJECTED_BINS + 1)]
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a random sample of bins, weighted by free space, and repack their items."""
        free_space = self.capacity - self._fills(packing)
        sampled_bins = np.argsort(
            self.rng.exponential(size=len(free_space)) / (free_space + 1)
        )
        is_removed = np.isin(
            packing, sampled_bins[: self.rng.integers(2, _MAX_EMPTIED_BINS + 1)]
        )
        return self.best_fit(
            self._fill_exactly(np.where(is_removed, UNPLACED, packing))
        )

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Put each unplaced item in the fullest bin that fits it, and renumber the bins from 0."""
        packing = partial_packing.copy()
        is_placed = partial_packing != UNPLACED
        loads = np.bincount(packing[is_placed], self.lengths[is_placed]).astype(int)
        packing[is_placed] = np.cumsum(loads > 0)[packing[is_placed]] - 1
        free_space = self.capacity - loads[loads > 0]
        lengths = self.lengths[~is_placed].tolist()
        usable_bins = np.flatnonzero(free_space >= min(lengths, default=self.capacity))
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        n_bins, assigned_bins = len(free_space), []
        for length in lengths:
            index = bisect_left(open_bins, (length,))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            assigned_bins.append(bin_id)
            if remaining - length >= lengths[-1]:
                insort(open_bins, (remaining - length, bin_id))
        packing[~is_placed] = assigned_bins
        return packing

    def _fill_exactly(self, partial_packing: np.ndarray) -> np.ndarray:
        """Give each unplaced item, longest first, a new bin if one or two others fill it exactly.

        Bit s of ``length_bits`` is set if an item of length s is pending, and ``reversed_bits``
        holds the same flag at bit capacity - s, so one shift and one AND find all pairs with a
        given sum.
        """
        packing, capacity, next_bin_id = (
            partial_packing.copy(),
            self.capacity,
            partial_packing.max() + 1,
        )
        unplaced_items = np.flatnonzero(partial_packing == UNPLACED)
        pending_by_length: dict[int, list[int]] = {}
        for item, length in zip(
            unplaced_items.tolist(), self.lengths[unplaced_items].tolist()
        ):
            pending_by_length.setdefault(length, []).append(item)
        length_bits = sum(1 << length for length in pending_by_length)
        reversed_bits = sum(1 << capacity - length for length in pending_by_length)

        def pop_item(length: int) -> int:
            nonlocal length_bits, reversed_bits
            if len(pending_by_length[length]) == 1:
                length_bits, reversed_bits = (
                    length_bits ^ 1 << length,
                    reversed_bits ^ 1 << capacity - length,
                )
            return pending_by_length[length].pop()

        random_draws = iter(self.rng.random(len(unplaced_items)).tolist())
        while length_bits:
            free_space = capacity - length_bits.bit_length() + 1
            bin_items = [pop_item(capacity - free_space)]
            pair_bits = length_bits & reversed_bits >> capacity - free_space
            if (
                free_space % 2 == 0
                and len(pending_by_length.get(free_space // 2, ())) == 1
            ):
                pair_bits ^= 1 << free_space // 2
            if length_bits >> free_space & 1:
                bin_items.append(pop_item(free_space))
            elif pair_bits:
                # Bias towards pairs of similar length, to save short items for small gaps.
                min_length = int(free_space * (1 + next(random_draws) ** 4) / 2)
                candidate_bits = pair_bits >> min_length << min_length or pair_bits
                chosen_length = (candidate_bits & -candidate_bits).bit_length() - 1
                bin_items += [
                    pop_item(chosen_length),
                    pop_item(free_space - chosen_length),
                ]
            if len(bin_items) > 1:
                packing[bin_items], next_bin_id = next_bin_id, next_bin_id + 1
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)
