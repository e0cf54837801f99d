"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A packing maps each item to a bin index, with bins numbered consecutively.
"""

from bisect import bisect_left, insort

import numpy as np

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

UNPLACED = -1

# Maximum number of bins injected per crossover and removed per mutation.
INJECTED_BINS = 3
DISSOLVED_BINS = 2

# Maximum relative noise added to lengths when sorting items, for all but the first initial packing.
INITIAL_POPULATION_NOISE = 0.1


class Island:
    """A population of candidate packings for the same items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_possible = max(
            -(-int(lengths.sum()) // capacity), np.count_nonzero(2 * lengths > capacity)
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven fills.

        Uneven fills make the emptiest bin easier to eliminate.
        """
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build initial packings by best-fit decreasing, with a noisy order after the first."""
        noise = self._random.uniform(
            -INITIAL_POPULATION_NOISE,
            INITIAL_POPULATION_NOISE,
            (population_size, len(self._lengths)),
        )
        noise[0] = 0
        empty_packing = np.full(len(self._lengths), UNPLACED)
        orders = np.argsort(-self._lengths * (1 + noise), axis=1, kind="stable")
        return [self._best_fit(empty_packing, order) for order in orders]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to ``population_size`` packings, best first.

        Stops early if a packing reaches the lower bound on the number of bins.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_offspring):
            ranking = sorted(population)[:population_size]
            if ranking[0][0] <= self._fewest_possible:
                return [population[ranking[0]]]
            rank_a, rank_b, donor_rank = self._random.integers(len(ranking), size=3)
            child = self.child(
                population[ranking[min(rank_a, rank_b)]],
                population[ranking[donor_rank]],
            )
            population = {cost: population[cost] for cost in ranking} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:population_size]]

    def child(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by crossover, mutation and repair.

        Crossover injects donor bins, sampled by how much fuller they are than the recipient bins
        holding the same items. Recipient bins that now contain a duplicate are removed, and
        mutation removes a few underfilled bins. Displaced items are reinserted using best fit.
        """
        recipient_fills = self.fills(recipient)
        gain = np.maximum(self.fills(donor)[donor] - recipient_fills[recipient], 0)
        donor_bins = donor[
            self._draw(gain, self._random.integers(1, INJECTED_BINS + 1))
        ]
        is_injected = np.isin(donor, donor_bins)
        mutated_bins = self._draw(self._capacity - recipient_fills, DISSOLVED_BINS)
        is_evicted = np.isin(
            recipient, np.concatenate([recipient[is_injected], mutated_bins])
        )
        packing = np.where(
            is_injected,
            donor + len(recipient_fills),
            np.where(is_evicted, UNPLACED, recipient),
        )
        is_placed = packing != UNPLACED
        packing[is_placed] = np.unique(packing[is_placed], return_inverse=True)[1]
        self._trade_up(packing)
        return self._best_fit(packing, self._displaced(packing))

    def _draw(self, weights: np.ndarray, num_samples: int) -> np.ndarray:
        """Sample indices in proportion to integer ``weights``. Empty if all weights are 0."""
        cum_weights = np.cumsum(weights)
        samples = (
            self._random.integers(cum_weights[-1], size=num_samples)
            if cum_weights[-1]
            else []
        )
        return cum_weights.searchsorted(samples, "right")

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == UNPLACED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unplaced items with shorter placed items, which are easier to reinsert."""
        free_space = np.append(self._capacity - self.fills(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        if not len(candidates):
            return
        bins = packing[candidates]
        for item in self._displaced(packing):
            gain = self._lengths[item] - self._lengths[candidates]
            gain[gain > free_space[bins]] = 0
            best = gain.argmax()
            if gain[best] > 0:
                free_space[bins[best]] -= gain[best]
                packing[item], packing[candidates[best]] = bins[best], UNPLACED
                candidates[best] = item

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        max_bins = len(packing)
        free_space = self._capacity - self.fills(packing)
        bin_keys = np.sort(free_space * max_bins + np.arange(len(free_space))).tolist()
        assigned_bins = []
        for length in self._lengths[items].tolist():
            index = bisect_left(bin_keys, length * max_bins)
            new_bin_key = self._capacity * max_bins + len(bin_keys)
            bin_key = bin_keys.pop(index) if index < len(bin_keys) else new_bin_key
            insort(bin_keys, bin_key - length * max_bins)
            assigned_bins.append(bin_key % max_bins)
        result = packing.copy()
        result[items] = assigned_bins
        return result
