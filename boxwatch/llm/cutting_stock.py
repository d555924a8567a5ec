"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern is a list of item sizes that fit into one sequence. The linear program (LP) determines how many
times to use each pattern to pack all items into the fewest sequences. The LP's size depends only on the
capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_DUAL_SMOOTHING_WEIGHTS = (0.002, 0.01, 0.1, 1)
_FEE = 0.3


def solve_cutting_stock(
    demand: dict[int, int], capacity: int, max_iterations: int = 48
) -> dict[Pattern, int]:
    """Return the usage count of each pattern, packing exactly `demand[size]` items of each size.

    The LP is warm-started with greedy patterns. Column generation stops once the optimality gap is below
    0.1 sequences or after `max_iterations` pricing iterations; stopping early only adds padding. The solution
    is rounded down, and the residual demand (less than one sequence per size) is packed largest first.
    """
    if not demand:
        return {}
    if min(demand) < 1 or max(demand) > capacity:
        raise ValueError("sizes must be from 1 to the capacity")
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    solver = _SimplexSolver(sizes, remaining, capacity)
    solver.solve(max_iterations)
    plan: Counter[Pattern] = Counter()
    for counts, uses in zip(solver.patterns, solver.uses):
        nonzero = np.flatnonzero(counts)
        integer_uses = min(
            int(uses + 1e-3), int((remaining[nonzero] // counts[nonzero]).min())
        )
        remaining = remaining - integer_uses * counts
        plan[_listed(counts, sizes)] += integer_uses
    for counts, uses in _greedy_patterns(sizes, remaining, capacity):
        plan[_listed(counts, sizes)] += uses
    return dict(+plan)


class _SimplexSolver:
    """Revised simplex solver that optimises over all patterns but stores only those in the basis.

    Any subset of a pattern is also a pattern, so demand constraints are equalities with no slack variables.
    """

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        self._sizes, self._capacity = sizes, capacity
        # Perturb the demand slightly to avoid stalling on degenerate pivots.
        self._wanted = demand + np.random.default_rng(0).uniform(1e-6, 2e-6, len(sizes))
        self.patterns = np.diag(capacity // sizes)
        self._inverse = np.diag(1 / (capacity // sizes))
        self.uses = self._inverse @ self._wanted
        self._prices = self._inverse.sum(axis=0)
        for counts, _ in _greedy_patterns(sizes, demand, capacity):
            self._offer(counts)

    def solve(self, max_iterations: int) -> None:
        """Run column generation with dual price smoothing.

        The LP is highly degenerate, so its duals oscillate and favour patterns with many rare items. Most
        iterations therefore smooth them towards each size's fraction of the capacity, minus a per-item penalty.
        The unsmoothed duals are used periodically, as only they can prove that no improving column remains.
        """
        size_fractions = self._sizes / self._capacity
        lower_bound = self._wanted @ size_fractions
        for weight in islice(cycle(_DUAL_SMOOTHING_WEIGHTS), max_iterations):
            prices = weight * self._prices + (1 - weight) * (
                size_fractions - _FEE / self._capacity
            )
            max_value, columns = _solve_pricing_problem(
                self._sizes, prices, self._capacity
            )
            # Any prices give a lower bound on the optimum once scaled so that no pattern's value exceeds 1.
            lower_bound = max(lower_bound, prices @ self._wanted / max_value)
            n_entered = sum(self._offer(counts) for counts in columns)
            if self.uses.sum() < lower_bound + 0.1 or (weight == 1 and not n_entered):
                return

    def _offer(self, counts: np.ndarray) -> bool:
        """Pivot a pattern into the basis if its reduced cost is negative, and return whether it entered."""
        nonzero = np.flatnonzero(counts)
        gain = self._prices[nonzero] @ counts[nonzero] - 1
        if gain <= 1e-7:
            return False
        direction = self._inverse[:, nonzero] @ counts[nonzero]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        if not len(candidate_rows):
            return False
        leaving = candidate_rows[
            np.argmin(self.uses[candidate_rows] / direction[candidate_rows])
        ]
        step_size = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.uses = np.maximum(self.uses - step_size * direction, 0)
        self._inverse[leaving], self.uses[leaving], self.patterns[leaving] = (
            pivot_row,
            step_size,
            counts,
        )
        self._prices -= gain * pivot_row
        return True


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, Iterator[np.ndarray]]:
    """Solve the unbounded knapsack problem, returning the maximum value and the best pattern containing each size."""
    max_values = np.zeros(capacity + 1)
    best_items = [-1] * (capacity + 1)
    for subcapacity, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    ):
        if n_feasible:
            candidate_values = (
                max_values[subcapacity - sizes[:n_feasible]] + prices[:n_feasible]
            )
            best_idx = int(candidate_values.argmax())
            if candidate_values[best_idx] > 0:
                max_values[subcapacity], best_items[subcapacity] = (
                    candidate_values[best_idx],
                    best_idx,
                )

    def reconstruct_pattern(item_idx: int) -> np.ndarray:
        counts = np.zeros(len(sizes), np.int64)
        remaining_capacity = capacity
        while item_idx >= 0:
            counts[item_idx] += 1
            remaining_capacity -= sizes[item_idx]
            item_idx = best_items[remaining_capacity]
        return counts

    return max_values[capacity], map(reconstruct_pattern, reversed(range(len(sizes))))


def _greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns and usage counts that meet the demand, always choosing the largest item that fits."""
    demand = demand.copy()
    while demand.any():
        counts = np.zeros(len(sizes), np.int64)
        remaining_capacity = capacity
        while len(
            feasible := np.flatnonzero(
                (demand > counts) & (sizes <= remaining_capacity)
            )
        ):
            item_idx = feasible[-1]
            counts[item_idx] = min(
                demand[item_idx], remaining_capacity // sizes[item_idx]
            )
            remaining_capacity -= counts[item_idx] * sizes[item_idx]
        nonzero = np.flatnonzero(counts)
        uses = int((demand[nonzero] // counts[nonzero]).min())
        demand -= uses * counts
        yield counts, uses


def _listed(counts: np.ndarray, sizes: np.ndarray) -> Pattern:
    return tuple(np.repeat(sizes, counts)[::-1].tolist())
