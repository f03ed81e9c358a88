"""Cutting-stock linear program: pack items of a few sizes into the fewest sequences, at most three per sequence.

The variables are the number of sequences using each configuration (Gilmore and Gomory, 1961). A slot can be
reassigned to the next smaller size at no cost, so only configurations whose last slot is maximal are needed. There
is at most one of those per pair of sizes, so they can all be enumerated.
"""

from collections.abc import Mapping
from itertools import count

import numpy as np

# Stop once the dual bound proves the solution is within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-5

_ROUNDING_TOLERANCE = 1e-9
_PIVOTS_PER_OPTIMALITY_CHECK = 16


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return each used configuration's sizes and sequence count, rounded down."""
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    configurations = _enumerate_configurations(sizes, capacity)
    simplex = _Simplex(
        configurations, np.array([demand[size] for size in sizes], float)
    )
    volume_bound = sizes @ simplex.wanted / capacity
    for num_pivots in count(1):
        if not simplex.pivot():
            break
        if num_pivots % _PIVOTS_PER_OPTIMALITY_CHECK == 0:
            if simplex.sequences() <= max(simplex.lower_bound(), volume_bound) * (
                1 + _OPTIMALITY_GAP
            ):
                break

    rounded_counts = {
        column: int(copies + 1e-3)
        for column, copies in zip(simplex.basis, simplex.copies)
    }
    selected = (
        (configurations[column], rounded_counts[column])
        for column in rounded_counts
        if column < len(configurations)
    )
    return [
        (sizes[slots[slots >= 0]].tolist(), copies)
        for slots, copies in selected
        if copies
    ]


def _enumerate_configurations(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return configurations as rows of three ascending indices into the descending `sizes`.

    An empty slot is -1. The single-size configurations come first, one per size.
    """

    def find_largest_fit(
        remaining_capacity: np.ndarray, min_index: np.ndarray
    ) -> np.ndarray:
        indices = np.maximum(np.searchsorted(-sizes, -remaining_capacity), min_index)
        return np.where(indices < len(sizes), indices, -1)

    single_size_configs = np.where(
        np.arange(3) < capacity // sizes[:, None], np.arange(len(sizes))[:, None], -1
    )
    first, second = np.nonzero(np.triu(sizes[:, None] + sizes <= capacity))
    third = find_largest_fit(capacity - sizes[first] - sizes[second], second)
    second_is_maximal = second == find_largest_fit(
        capacity - sizes[first] - np.append(sizes, 0)[third], first
    )
    return np.concatenate(
        [
            single_size_configs,
            np.column_stack([first, second, third])[second_is_maximal],
        ]
    )


class _Simplex:
    """Revised simplex solver with steepest-edge pricing (Goldfarb and Reid, 1977).

    Each column is stored as three indices into [values, -values, 0]. Configuration columns cost one sequence each
    and are followed by zero-cost columns that reassign a slot to the next smaller size.
    """

    def __init__(self, configurations: np.ndarray, demand: np.ndarray):
        rows = np.arange(len(demand))
        substitution_columns = np.column_stack(
            [len(rows) + rows, np.append(rows[1:], -1), np.full(len(rows), -1)]
        )
        self._columns = np.concatenate([configurations, substitution_columns]).T.copy()
        self._costs = (np.arange(self._columns.shape[1]) < len(configurations)).astype(
            float
        )
        # Perturb the demands so that every pivot improves the objective, which prevents cycling.
        self.wanted = demand + 1e-7 * demand.mean() * np.random.default_rng(0).random(
            len(rows)
        )

        inverse_diagonal = 1 / (configurations[rows] >= 0).sum(axis=1)
        self.basis, self.copies, self._inverse = (
            rows,
            self.wanted * inverse_diagonal,
            np.diag(inverse_diagonal),
        )
        self._gains = self._times(inverse_diagonal) - self._costs
        entries = _signed(inverse_diagonal)[self._columns]
        same_row = self._columns[:, None] == self._columns
        self._squared_lengths = 1 + (entries[:, None] * entries * same_row).sum(
            axis=(0, 1)
        )

    def sequences(self) -> float:
        """Return the objective value: the number of sequences in the current solution."""
        return self._costs[self.basis] @ self.copies

    def lower_bound(self) -> float:
        """Return a dual lower bound on the number of sequences.

        As long as smaller sizes are not priced higher, no sequence is worth more than the best configuration.
        """
        duals = np.maximum(self._costs[self.basis] @ self._inverse, _ROUNDING_TOLERANCE)
        monotone_duals = (
            np.minimum.accumulate(duals) + np.maximum.accumulate(duals[::-1])[::-1]
        ) / 2
        return max(
            prices @ self.wanted / self._times(prices).max()
            for prices in (monotone_duals, np.ones(len(duals)))
        )

    def pivot(self) -> bool:
        """Perform one steepest-edge pivot. Return False if no column improves the objective."""
        candidates = np.flatnonzero(self._gains > 100 * _ROUNDING_TOLERANCE)
        if not len(candidates):
            return False
        entering = candidates[
            np.argmax(self._gains[candidates] ** 2 / self._squared_lengths[candidates])
        ]
        direction = _signed_columns(self._inverse, self._columns[:, entering])
        nonzero_rows = np.flatnonzero(np.abs(direction) > _ROUNDING_TOLERANCE)
        positive_rows = np.flatnonzero(direction > 100 * _ROUNDING_TOLERANCE)
        leaving = positive_rows[
            np.argmin(self.copies[positive_rows] / direction[positive_rows])
        ]

        inverse_row = self._inverse[leaving] / direction[leaving]
        squared_length = 1 + direction @ direction
        pivot_row = self._times(inverse_row)
        nonzero_columns = np.flatnonzero(np.abs(pivot_row) > _ROUNDING_TOLERANCE)
        pivot_row = pivot_row[nonzero_columns]
        dot_products = self._times(
            direction[nonzero_rows] @ self._inverse[nonzero_rows], nonzero_columns
        )
        edge_weights = self._squared_lengths[nonzero_columns] + pivot_row * (
            pivot_row * squared_length - 2 * dot_products
        )
        self._squared_lengths[nonzero_columns] = np.maximum(
            edge_weights, 1 + pivot_row**2
        )
        self._squared_lengths[self.basis[leaving]] = (
            squared_length / direction[leaving] ** 2
        )
        self._gains[nonzero_columns] -= self._gains[entering] * pivot_row

        step_size = self.copies[leaving] / direction[leaving]
        self.copies = np.maximum(self.copies - step_size * direction, 0)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], inverse_row)
        self.basis[leaving], self.copies[leaving], self._inverse[leaving] = (
            entering,
            step_size,
            inverse_row,
        )
        return True

    def _times(
        self, values: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return _signed(values)[self._columns[:, columns]].sum(axis=0)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, -values, [0]])


def _signed_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Multiply `matrix` by the sparse column encoded by the three `indices`."""
    return matrix[:, indices % len(matrix)] @ _signed(np.ones(len(matrix)))[indices]
