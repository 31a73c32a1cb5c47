"""Compute a bin-packing plan for fixed-capacity sequences from a histogram of piece lengths.

A *configuration* is a list of lengths that fit in one sequence. The configuration linear program
chooses how often to use each so that the fewest sequences cover all pieces. Its size depends on the
capacity, not the corpus, so one machine solves it in seconds for any number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# One step covers at most this fraction of a length's demand (or one sequence, if that is more).
_STEP_SIZE = 0.25
# A length's price decays at this rate times the fraction of its demand that a step covers.
_RATE = 0.002
# Initial prices are slightly superlinear in length, because long pieces are harder to place.
_START_EXPONENT = 1.01
# A knapsack table is reused while it yields configurations within this fraction of its optimum.
_PRICING_SLACK = 3e-4
_TOLERANCE = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering every piece exactly once.

    ``demand[n]`` counts the pieces of length ``n``, from 0 (which must have none) to the capacity.
    The fractional solution is rounded down, and the remaining pieces are placed by best fit.
    """
    remaining = np.array(demand, np.int64)
    plan: Counter[Configuration] = Counter()
    for configuration, fractional_count in solve_fractional(remaining).items():
        copies = Counter(configuration)
        num_sequences = min(
            int(fractional_count + _TOLERANCE),
            *(int(remaining[n]) // copies[n] for n in copies),
        )
        if num_sequences:
            plan[configuration] = num_sequences
            np.subtract.at(remaining, list(configuration), num_sequences)
    return fill_best_fit(plan, remaining)


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the linear program with the multiplicative weights method.

    Each length has a price. Each step increases the count of the highest-value configuration, then
    lowers the prices of its lengths by the fraction of demand covered, which prioritises lengths
    with less coverage. A fully covered length has price zero. There are at most
    ``capacity * (1 / _STEP_SIZE + 1)`` steps.
    """
    capacity = len(demand) - 1
    uncovered = demand.astype(float)
    prices = np.where(
        demand > 0, (np.arange(capacity + 1) / capacity) ** _START_EXPONENT, 0.0
    )
    solution: dict[Configuration, float] = {}
    best_values = build_knapsack_table(prices)
    while prices.any():
        configuration = _backtrack_configuration(prices, best_values, demand)
        if (
            prices[list(configuration)].sum()
            < (1 - _PRICING_SLACK) * best_values[capacity]
        ):
            best_values = build_knapsack_table(prices)
            configuration = _backtrack_configuration(prices, best_values, demand)
        copies = Counter(configuration)
        increment = min(
            min(max(_STEP_SIZE * demand[n], k), uncovered[n]) / k
            for n, k in copies.items()
        )
        solution[configuration] = solution.get(configuration, 0.0) + increment
        for length, count in copies.items():
            uncovered[length] -= increment * count
            is_covered = uncovered[length] <= _TOLERANCE * max(
                1, demand[length] * _TOLERANCE
            )
            prices[length] *= (
                0 if is_covered else np.exp(-_RATE * increment * count / demand[length])
            )
    return solution


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table: the maximum total price for each capacity."""
    best_values = np.zeros(len(prices))
    reversed_prices = prices[::-1].copy()
    for capacity in range(1, len(prices)):
        best_values[capacity] = (
            best_values[:capacity] + reversed_prices[-capacity - 1 : -1]
        ).max()
    return best_values


def fill_best_fit(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` with the pieces in the ``remaining`` histogram added by best-fit decreasing.

    Sequences with the same contents are processed together, and new ones are opened as needed.
    """
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(contents), contents, count) for contents, count in plan.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pieces = int(remaining[length])
        while num_pieces:
            idx = bisect_left(groups, (length,))
            free_space, contents, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), num_pieces)
            )
            copies = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    contents + (length,) * copies,
                    num_filled,
                ),
            )
            if contents and num_filled < count:
                insort(groups, (free_space, contents, count - num_filled))
            num_pieces -= copies * num_filled
    updated_plan: Counter[Configuration] = Counter()
    for _, contents, count in groups:
        updated_plan[tuple(sorted(contents, reverse=True))] += count
    return updated_plan


def _backtrack_configuration(
    prices: np.ndarray, best_values: np.ndarray, piece_counts: np.ndarray
) -> Configuration:
    """Backtrack through a knapsack table at the current prices, limited by ``piece_counts``."""
    free_space, selected = len(prices) - 1, []
    candidate_prices = np.where(prices > 0, prices, -np.inf)
    while length := int(
        np.argmax(candidate_prices[: free_space + 1] + best_values[free_space::-1])
    ):
        selected.append(length)
        free_space -= length
        if selected.count(length) >= piece_counts[length]:
            candidate_prices[length] = -np.inf
    return tuple(sorted(selected, reverse=True))
