"""Compute a bin packing plan for training sequences from the histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program of Gilmore and Gomory
(1961) minimises the number of sequences needed to cover the histogram. It is solved with multiplicative
weights: each length has a price that rises while it has too few slots and falls while it has too many, and a
knapsack subproblem finds the most valuable configurations at those prices. A greedy packing provides the initial
feasible solution. The solution is rounded down and the residual problem is solved again (Karmarkar and
Karp, 1982). The last few pieces are packed with best-fit decreasing.

The running time depends on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, compress

import numpy as np

from tallyhouse.llm import ragged

Configuration = tuple[int, ...]

_ROUNDING_PASSES = 3
# Optimality tolerance for each pricing round. The last round is exact.
_TOLERANCES = [*np.geomspace(0.03, 0.001, 8).tolist(), 0]
_UPDATES_PER_PRICING = 80
_PRICE_STEP = 0.015
# A configuration's initial weight and pruning threshold, as fractions of the piece count of its scarcest length.
_ENTERING_SHARE, _LEAVING_SHARE = 0.1, 0.0003


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that every piece has exactly one slot.

    ``histogram[n]`` is the number of pieces with ``n`` tokens, up to the sequence length. ``histogram[0]`` must be 0.
    """
    remaining = histogram.copy()
    partial_plan = Counter()
    candidate_plans = []
    for _ in range(_ROUNDING_PASSES):
        rounded = _round_down(solve_relaxation(remaining), remaining)
        partial_plan += rounded
        candidate_plans.append(_best_fit_decreasing(partial_plan, remaining))
        if not rounded:
            break
    return min(candidate_plans, key=Counter.total)


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation for near-optimal fractional sequence counts that approximately cover ``histogram``."""
    if not histogram.any():
        return {}
    prices = np.where(
        histogram > 0, np.arange(len(histogram)) / (len(histogram) - 1), 0
    )
    solution = {
        configuration: float(count)
        for configuration, count in _best_fit_decreasing(Counter(), histogram).items()
    }
    rng = np.random.default_rng(0)
    for tolerance in _TOLERANCES:
        solution = (
            dict.fromkeys(_solve_pricing_problem(prices, tolerance, rng), 0.0)
            | solution
        )
        offsets = ragged.sizes_to_offsets(
            [len(configuration) for configuration in solution]
        )
        lengths = np.fromiter(chain.from_iterable(solution), np.intp)
        config_indices = ragged.owners(offsets)
        fair_shares = np.minimum.reduceat(
            histogram[lengths] / np.bincount(lengths)[lengths], offsets[:-1]
        )
        weights = np.array(list(solution.values()))
        weights = np.where(weights > 0, weights, _ENTERING_SHARE * fair_shares)
        for _ in range(_UPDATES_PER_PRICING):
            slot_counts = np.bincount(lengths, weights[config_indices], len(histogram))
            demand_ratios = np.divide(
                histogram,
                slot_counts,
                out=np.ones(len(histogram)),
                where=slot_counts > 0,
            )
            weights *= np.bincount(config_indices, (prices * demand_ratios)[lengths])
            prices *= demand_ratios**_PRICE_STEP
        keep_mask = weights > _LEAVING_SHARE * np.minimum.reduceat(
            histogram[lengths], offsets[:-1]
        )
        solution = dict(
            compress(zip(solution, weights.tolist(), strict=True), keep_mask)
        )
    return solution


def _solve_pricing_problem(
    prices: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[Configuration]:
    """For each length with a nonzero price, return a near-optimal configuration that contains it.

    All lengths share one knapsack table. Choices within ``tolerance`` of the best are randomised; otherwise every
    configuration would be filled with whichever length has the highest price per token.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_configs = [()]
    noise = tolerance * rng.exponential(size=2 * capacity)
    for size, noise_offset in enumerate(
        rng.integers(capacity, size=capacity).tolist(), 1
    ):
        item_prices = prices[size:0:-1]
        remainder = int(
            np.argmax(
                item_prices
                + best_values[:size]
                + noise[noise_offset : noise_offset + size] * (item_prices > 0)
            )
        )
        best_values[size] = item_prices[remainder] + best_values[remainder]
        best_configs.append(
            (size - remainder, *best_configs[remainder])
            if item_prices[remainder]
            else best_configs[remainder]
        )
    return [
        tuple(sorted((length, *best_configs[capacity - length])))
        for length in np.flatnonzero(prices).tolist()
    ]


def _round_down(
    solution: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round sequence counts down, capped by ``remaining``, and subtract the pieces used from it in place."""
    rounded = Counter()
    for configuration in sorted(solution, key=solution.get, reverse=True):
        length_counts = Counter(configuration)
        count = int(
            min(
                solution[configuration],
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in length_counts.items()
                ),
            )
        )
        if count:
            rounded[configuration] = count
            np.subtract.at(remaining, list(configuration), count)
    return rounded


def _best_fit_decreasing(
    plan: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` plus the pieces in ``histogram``, added longest first to the fullest sequence they fit in."""
    capacity = len(histogram) - 1
    by_free_space = [Counter() for _ in histogram]
    for configuration, count in (plan + Counter({(): int(histogram.sum())})).items():
        by_free_space[capacity - sum(configuration)][configuration] = count
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            configuration, count = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            filled_count = min(count, remaining // per_sequence)
            if filled_count < count:
                by_free_space[free_space][configuration] = count - filled_count
            by_free_space[free_space - per_sequence * length][
                tuple(sorted(configuration + (length,) * per_sequence))
            ] += filled_count
            remaining -= filled_count * per_sequence
    return Counter(
        {
            configuration: count
            for bucket in by_free_space[:-1]
            for configuration, count in bucket.items()
        }
    )
