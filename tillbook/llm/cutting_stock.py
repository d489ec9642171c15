"""Solve the cutting-stock problem on a histogram by column generation (Gilmore and Gomory, 1961).

``demand[w]`` is the number of items of width ``w``, and the last index is the bin capacity.
A pattern has the same shape and gives the number of items of each width in one bin. The problem
size is independent of the number of items.
"""

import numpy as np

# Stop once the gap between the LP objective and its lower bound is within either tolerance.
RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE_BINS = 0.5
# Every basis is a feasible plan, so it is safe to stop early if the solver stalls.
MAX_PRICING_ROUNDS = 150
_EPSILON = 1e-7

Plan = list[tuple[np.ndarray, int]]


def plan_bins(demand: np.ndarray) -> Plan:
    """Return (pattern, bin count) pairs that meet the demand exactly.

    The LP solution is rounded down. The remaining items, at most one bin's worth per pattern, are
    packed with first-fit decreasing.
    """
    remaining, plan = demand.copy(), []
    for pattern, fractional_bins in zip(*solve_lp_relaxation(demand)):
        if num_bins := min(
            int(fractional_bins + 1e-6), _max_pattern_repeats(pattern, remaining)
        ):
            plan.append((pattern, num_bins))
            remaining -= num_bins * pattern
    return plan + first_fit_decreasing(remaining)


def solve_lp_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one pattern per demanded width and the fractional bin count of each pattern.

    Runs the revised simplex method over a growing set of columns, seeded with the first-fit
    decreasing patterns. Each pricing round solves a knapsack over the widths' dual prices and adds
    every pattern found whose value exceeds its cost of one bin.
    """
    capacity = len(demand) - 1
    widths = np.flatnonzero(demand)
    patterns = np.zeros((len(widths), capacity + 1), np.int64)
    if not len(widths):
        return patterns, np.zeros(0)
    nonzero_demand = demand[widths]
    basis = np.diag(capacity // widths).astype(float)
    columns = np.array(
        [pattern[widths] for pattern, _ in first_fit_decreasing(demand)], float
    )
    lower_bound = nonzero_demand @ widths / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        duals = _optimise_basis(basis, columns, nonzero_demand)
        candidates = _find_best_patterns(widths, duals, capacity)
        objective = duals @ nonzero_demand
        values = candidates @ duals
        lower_bound = max(lower_bound, objective / values.max())
        if objective - lower_bound <= max(
            RELATIVE_TOLERANCE * lower_bound, ABSOLUTE_TOLERANCE_BINS
        ):
            break
        columns = np.concatenate([columns, candidates[values > 1 + _EPSILON]])
        columns = columns[np.argsort(-(columns @ duals), kind="stable")[: 4 * capacity]]
    patterns[:, widths] = basis.T
    return patterns, np.maximum(np.linalg.solve(basis, nonzero_demand), 0)


def first_fit_decreasing(demand: np.ndarray) -> Plan:
    """Fill each bin with the widest items that fit, reusing its pattern while demand allows."""
    remaining, plan = demand.copy(), []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        while len(
            feasible_widths := np.flatnonzero((remaining - pattern)[: free_space + 1])
        ):
            width = feasible_widths[-1]
            pattern[width] = min(remaining[width], free_space // width)
            free_space -= pattern[width] * width
        plan.append((pattern, _max_pattern_repeats(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def _max_pattern_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())


def _find_best_patterns(
    widths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each width, from one unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(widths)))
    for size in range(widths[0], capacity + 1):
        num_feasible = widths.searchsorted(size, side="right")
        values = duals[:num_feasible] + best_values[size - widths[:num_feasible]]
        best = values.argmax()
        if values[best] > 0:
            best_values[size], best_patterns[size] = (
                values[best],
                best_patterns[size - widths[best]],
            )
            best_patterns[size, best] += 1
    return best_patterns[capacity - widths] + np.eye(len(widths))


def _optimise_basis(
    basis: np.ndarray, columns: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Pivot columns into the basis in place to reduce the bin count, and return the dual prices."""
    inverse = np.linalg.inv(basis)
    bins = np.maximum(inverse @ demand, 0)
    gains = columns @ inverse.sum(axis=0) - 1
    norms = np.linalg.norm(columns, axis=1)
    for _ in range(10 * len(basis)):
        entering = ((gains - _EPSILON) / norms).argmax()
        if gains[entering] <= _EPSILON:
            break
        nonzero = np.flatnonzero(columns[entering])
        direction = inverse[:, nonzero] @ columns[entering, nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[
            ((bins[candidates] + 1e-9) / direction[candidates]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = bins[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(direction)
        inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        bins = np.maximum(bins - step * direction, 0)
        inverse[leaving], bins[leaving], basis[:, leaving] = (
            pivot_row,
            step,
            columns[entering],
        )
        gains -= gains[entering] * (columns @ pivot_row)
    return inverse.sum(axis=0)
