"""Solve the bin packing configuration LP (Gilmore and Gomory, 1961) over a histogram of lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences needed
to cover the histogram, allowing fractional configurations. Its size depends on the capacity, not on the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# (length, count) pairs, sorted by length in descending order.
Configuration = tuple[tuple[int, int], ...]

_LEARNING_RATE = 0.05
_STEP_FRACTION = 0.5
_INITIAL_SAMPLE_SIZE = 48
_PRICE_TOLERANCE = 1e-9
_ROUNDING_PASSES = 2


def solve_bounded_knapsack(
    lengths: np.ndarray, prices: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each length, up to `max_counts`, that maximizes the total price within `capacity`."""
    bundles = []
    for item, (length, remaining) in enumerate(
        zip(lengths.tolist(), max_counts.tolist(), strict=True)
    ):
        remaining = min(remaining, capacity // length)
        copies = 1
        while remaining:
            bundles.append((item, copies, copies * length))
            remaining -= copies
            copies = min(2 * copies, remaining)
    best_value = np.zeros(capacity + 1)
    improves = np.zeros((len(bundles), capacity + 1), bool)
    for bundle, (item, copies, size) in enumerate(bundles):
        value_with_bundle = best_value[:-size] + copies * prices[item]
        np.greater(value_with_bundle, best_value[size:], out=improves[bundle, size:])
        np.maximum(value_with_bundle, best_value[size:], out=best_value[size:])
    counts = np.zeros(len(lengths), np.int64)
    for bundle, (item, copies, size) in reversed(list(enumerate(bundles))):
        if improves[bundle, capacity]:
            counts[item] += copies
            capacity -= size
    return counts


def find_full_or_best_configuration(
    lengths: np.ndarray,
    prices: np.ndarray,
    max_counts: np.ndarray,
    capacity: int,
    core: np.ndarray,
) -> np.ndarray:
    """Return a configuration that fills `capacity` or matches the `solve_bounded_knapsack` optimum over all lengths.

    Pricing starts with the lengths at the indices in `core`. The full capacity at the best price per token is an
    upper bound, so a length whose loss against that rate exceeds the current optimality gap cannot be part of a
    better configuration. While capacity is unused, the core expands until it holds every length not pruned this way.
    """
    rates = prices / lengths
    best_rate = rates[max_counts > 0].max(initial=0)
    losses = best_rate * lengths - prices
    counts = np.zeros(len(lengths), np.int64)
    while True:
        counts[core] = solve_bounded_knapsack(
            lengths[core], prices[core], max_counts[core], capacity
        )
        is_candidate = (max_counts > 0) & (
            losses < best_rate * capacity - counts @ prices - _PRICE_TOLERANCE
        )
        if (
            counts @ lengths == capacity
            or is_candidate[core].sum() == is_candidate.sum()
        ):
            return counts
        candidates = np.flatnonzero(is_candidate)
        by_rate = candidates[np.argsort(-rates[candidates], kind="stable")]
        core = np.union1d(np.flatnonzero(counts), by_rate[: 4 * len(core) + 1])


def solve_fractional(demand: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Return fractional configuration counts that cover `demand[length]`, short by less than one item per length.

    Uses multiplicative weights for a covering LP (Plotkin, Shmoys and Tardos, 1995; Young, 2001). Each length's
    price starts at the length itself, decays exponentially as its demand is covered, and is dropped once it is.
    Each step prices configurations containing the highest-priced length, first over a sample of the lengths that
    fit alongside it, then over all of them if capacity is left unused. The best one is added until some length
    gains a fixed fraction of its demand. Prices per token differ by under 5%, so a full configuration is within
    5% of the best.
    """
    rng = np.random.default_rng(0)
    prices = np.arange(capacity + 1, dtype=np.float64)
    uncovered = demand.astype(np.float64)
    amounts: Counter[Configuration] = Counter()
    while len(active_lengths := np.flatnonzero(uncovered >= 1)):
        max_price_length = int(active_lengths[prices[active_lengths].argmax()])
        free_space = capacity - max_price_length
        candidates = active_lengths[
            : np.searchsorted(active_lengths, free_space, side="right")
        ]
        core = np.arange(len(candidates))
        if len(candidates) > _INITIAL_SAMPLE_SIZE:
            sample_keys = rng.exponential(size=len(candidates)) / (
                uncovered[candidates] * prices[candidates]
            )
            sample_keys[-1] = 0
            core = np.argpartition(sample_keys, _INITIAL_SAMPLE_SIZE)[
                :_INITIAL_SAMPLE_SIZE
            ]
        max_counts = uncovered[candidates].astype(np.int64) - (
            candidates == max_price_length
        )
        counts = find_full_or_best_configuration(
            candidates, prices[candidates], max_counts, free_space, core
        )
        selected = Counter(
            dict(zip(candidates.tolist(), counts.tolist(), strict=True))
        ) + Counter([max_price_length])
        lengths, copies = np.array(list(selected.items())).T
        amount = min(
            (uncovered[lengths] / copies).min(),
            max(1, _STEP_FRACTION * (demand[lengths] / copies).min()),
        )
        amounts[tuple(sorted(selected.items(), reverse=True))] += amount
        uncovered[lengths] -= amount * copies
        prices[lengths] *= np.exp(-_LEARNING_RATE * amount * copies / demand[lengths])
    return amounts


def _place_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray, capacity: int
) -> Counter[Configuration]:
    """Add the items left over from rounding to the plan using best-fit decreasing."""
    bins_by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    has_bins = np.zeros(capacity + 1, bool)

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(
                length * copies for length, copies in configuration
            )
            bins_by_free_space[free_space].append((configuration, count))
            has_bins[free_space] = True

    for configuration, count in [*plan.items(), ((), int(demand.sum()))]:
        add_bins(configuration, count)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = length + int(has_bins[length:].argmax())
            configuration, count = bins_by_free_space[free_space].pop()
            has_bins[free_space] = bool(bins_by_free_space[free_space])
            copies = min(remaining, free_space // length)
            n_filled = min(count, remaining // copies)
            extended = Counter(dict(configuration)) + Counter({length: copies})
            add_bins(configuration, count - n_filled)
            add_bins(tuple(sorted(extended.items(), reverse=True)), n_filled)
            remaining -= n_filled * copies
    final_plan: Counter[Configuration] = Counter()
    for bins in bins_by_free_space[:capacity]:
        for configuration, count in bins:
            final_plan[configuration] += count
    return final_plan


def plan_sequences(histogram: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Return integer configuration counts that hold exactly `histogram[length]` items of each length.

    The fractional solution is rounded down, and the LP is solved again for the residual demand.
    """
    plan: Counter[Configuration] = Counter()
    demand = histogram.copy()
    for _ in range(_ROUNDING_PASSES):
        for configuration, amount in solve_fractional(demand, capacity).items():
            count = min(
                int(amount),
                *[int(demand[length]) // copies for length, copies in configuration],
            )
            plan[configuration] += count
            for length, copies in configuration:
                demand[length] -= count * copies
    return _place_by_best_fit(plan, demand, capacity)
