"""Build a bin-packing plan for sequences from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory linear
program minimizes the fractional number of configurations needed to cover the histogram. It is
solved with multiplicative weights, following Garg and Könemann: each length has a dual price, a
knapsack finds the highest-value configurations, a small amount of each is added to the solution,
and the prices of the covered lengths are scaled down. The running time depends only on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, with exactly one slot for every piece."""
    return round_solution(solve_relaxation(histogram, capacity), histogram, capacity)


def solve_relaxation(
    histogram: dict[int, int],
    capacity: int,
    step: float = 0.5,
    learning_rate: float = 0.05,
    tolerance: float = 0.01,
) -> dict[Configuration, float]:
    """Solve the LP relaxation for fractional configuration amounts that cover the histogram.

    Each update covers at most a ``step`` fraction of a length's pieces and multiplies its price by
    ``exp(-learning_rate * share covered)``. Each knapsack solution is reused for all of its
    configurations that are still within ``tolerance`` of the best value when they are evaluated.
    """
    uncovered = {length: float(count) for length, count in histogram.items() if count}
    prices = [
        float(length) if length in uncovered else 0.0 for length in range(capacity + 1)
    ]
    amounts: dict[Configuration, float] = {}
    while uncovered:
        knapsack = Knapsack(np.array(prices))
        min_value = (1 - tolerance) * knapsack.values[capacity]
        for length in sorted(uncovered, reverse=True):
            if prices[length] + knapsack.values[capacity - length] < min_value:
                continue
            lengths = [length, *knapsack.contents(capacity - length)]
            is_near_optimal = sum(prices[size] for size in lengths) >= min_value
            if not is_near_optimal or not all(size in uncovered for size in lengths):
                continue
            piece_counts = Counter(lengths)
            amount = min(
                min(step * histogram[size], uncovered[size]) / n_pieces
                for size, n_pieces in piece_counts.items()
            )
            configuration = tuple(sorted(lengths, reverse=True))
            amounts[configuration] = amounts.get(configuration, 0) + amount
            for size, n_pieces in piece_counts.items():
                prices[size] *= math.exp(
                    -learning_rate * amount * n_pieces / histogram[size]
                )
                uncovered[size] -= amount * n_pieces
                if uncovered[size] <= 1e-9 * histogram[size]:
                    del uncovered[size]
                    prices[size] = 0.0
    return amounts


class Knapsack:
    """Unbounded knapsack, solved by dynamic programming for every capacity up to the maximum."""

    def __init__(self, prices: np.ndarray):
        values = np.zeros(len(prices))
        self._last = [0] * len(prices)
        self._wanted = (prices > 0).tolist()
        for capacity in range(1, len(prices)):
            # Try lengths in descending order so that ties leave short pieces for filling gaps.
            candidates = values[:capacity] + prices[capacity:0:-1]
            remainder = int(candidates.argmax())
            values[capacity], self._last[capacity] = (
                candidates[remainder],
                capacity - remainder,
            )
        self.values: list[float] = values.tolist()

    def contents(self, capacity: int) -> list[int]:
        """Return the optimal lengths for ``capacity``, omitting zero-price ones (unused space)."""
        lengths = []
        while capacity:
            length = self._last[capacity]
            capacity -= length
            if self._wanted[length]:
                lengths.append(length)
        return lengths


def round_solution(
    amounts: dict[Configuration, float], histogram: dict[int, int], capacity: int
) -> Counter[Configuration]:
    """Round every amount down, then pack the remaining pieces using best-fit decreasing."""
    plan: Counter[Configuration] = Counter()
    remaining = Counter(histogram)
    for configuration, amount in amounts.items():
        piece_counts = Counter(configuration)
        available = min(
            remaining[length] // n_pieces for length, n_pieces in piece_counts.items()
        )
        if count := min(math.floor(amount + 1e-9), available):
            plan[configuration] = count
            remaining.subtract(
                {length: count * n_pieces for length, n_pieces in piece_counts.items()}
            )
    return _best_fit_decreasing(plan, +remaining, capacity)


def _best_fit_decreasing(
    plan: Counter, pieces: Counter, capacity: int
) -> Counter[Configuration]:
    """Place pieces in descending length order, batching sequences with identical contents."""
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length, remaining in sorted(pieces.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            has_fit = best_fit_index < len(groups)
            free_space, lengths, count = (
                groups.pop(best_fit_index) if has_fit else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if has_fit and n_filled < count:
                insort(groups, (free_space, lengths, count - n_filled))
            remaining -= n_filled * per_sequence
    packed: Counter[Configuration] = Counter()
    for _, lengths, count in groups:
        packed[lengths] += count
    return packed
