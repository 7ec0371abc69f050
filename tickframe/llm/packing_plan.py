"""Bin packing on a length histogram, using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large lengths into groups of equal cardinality and round each up to its group's maximum.
2. Solve a linear programme (LP) over those few sizes for each configuration's count (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with the actual lengths.
4. Pack the small lengths, and any large ones left after rounding the LP solution down, by best-fit decreasing.

Sequences with the same lengths are processed together, so the cost depends on the capacity, not the corpus size.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 30
_OPTIMALITY_GAP = 1e-4


class SequenceGroup(NamedTuple):
    """A group of ``sequences`` sequences with identical ``contents`` (piece counts by length)."""

    contents: Counter[int]
    sequences: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_ratio: float
) -> list[SequenceGroup]:
    """Build a packing plan for a length histogram. Lengths up to ``small_ratio * capacity`` are treated as small."""
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_ratio * capacity < length < capacity
    }
    queues = build_linear_groups(large_counts, num_groups)
    demands = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    plan = [
        group
        for rounded in solve_configuration_lp(demands, capacity)
        for group in _assign_actual_lengths(rounded, queues)
    ]
    remaining = Counter(histogram)
    for length_counts, num_sequences in plan:
        remaining.subtract(
            {
                length: per_sequence * num_sequences
                for length, per_sequence in length_counts.items()
            }
        )
    return pack_best_fit_decreasing(plan, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of the actual ``(length, count)`` pairs it covers, longest first."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    queues: dict[int, deque[tuple[int, int]]] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            queues.setdefault(rounded_size, deque()).append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return queues


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Solve the configuration LP by column generation and round the solution down.

    Every basis is a feasible packing, so hitting the pivot limit costs extra sequences but never drops a piece.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.linalg.inv(basis)
    # Perturb the demands, since ties would stall the simplex method. Rounding removes the perturbation.
    solution = basis_inverse @ (
        np.array(list(demands.values())) + np.sqrt(np.linspace(1e-6, 1e-4, len(sizes)))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ column
        ratios = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        solution -= ratios[leaving] * direction
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution[leaving], basis_inverse[leaving], basis[:, leaving] = (
            ratios[leaving],
            pivot_row,
            column,
        )
    configurations = (Counter(np.repeat(sizes, column).tolist()) for column in basis.T)
    return [
        SequenceGroup(config, int(count))
        for config, count in zip(configurations, solution)
        if count >= 1
    ]


def pack_best_fit_decreasing(
    plan: list[SequenceGroup], histogram: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Add each piece, longest first, to the fullest sequence it fits in, opening a new sequence if needed."""
    groups_by_free_space: list[list[SequenceGroup]] = [[] for _ in range(capacity + 1)]

    def add_group(length_counts: Counter[int], num_sequences: int) -> None:
        if length_counts and num_sequences:
            used_space = sum(
                length * per_sequence for length, per_sequence in length_counts.items()
            )
            groups_by_free_space[capacity - used_space].append(
                SequenceGroup(length_counts, num_sequences)
            )

    for group in plan:
        add_group(*group)
    for length, count in sorted(histogram.items(), reverse=True):
        free_space = length
        while count:
            free_space = next(
                (
                    space
                    for space in range(free_space, capacity)
                    if groups_by_free_space[space]
                ),
                capacity,
            )
            length_counts, num_sequences = (
                groups_by_free_space[free_space].pop()
                if free_space < capacity
                else SequenceGroup(Counter(), count)
            )
            # A sequence stays the best fit until it runs out of space, so add as many pieces as fit at once.
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            add_group(length_counts, num_sequences - num_filled)
            add_group(length_counts + Counter({length: per_sequence}), num_filled)
            count -= per_sequence * num_filled
    return [group for bucket in groups_by_free_space for group in bucket]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each size that maximises the total price of one sequence (unbounded knapsack)."""
    # The first half pads for negative capacity. Entries within a block of the smallest size are independent.
    best_values = np.concatenate(
        [np.full(capacity, -np.inf), np.zeros(capacity + sizes.min())]
    )
    windows = np.lib.stride_tricks.sliding_window_view(best_values, sizes.min())
    for start in range(capacity + sizes.min(), 2 * capacity + 1, sizes.min()):
        best_values[start : start + sizes.min()] = (
            windows[start - sizes] + prices[:, None]
        ).max(axis=0, initial=0)
    column = np.zeros(len(sizes), np.int64)
    position = 2 * capacity
    while best_values[position] > 0:
        size_index = np.argmax(best_values[position - sizes] + prices)
        column[size_index] += 1
        position -= sizes[size_index]
    return column


def _assign_actual_lengths(
    rounded: SequenceGroup, queues: dict[int, deque[tuple[int, int]]]
) -> Iterator[SequenceGroup]:
    """Replace a configuration's rounded sizes with actual lengths, consuming ``queues`` in place."""
    remaining_sequences = rounded.sequences
    while remaining_sequences:
        sequence_limits = (
            queues[size][0][1] // slots
            for size, slots in rounded.contents.items()
            if queues[size]
        )
        num_sequences = max(1, min([remaining_sequences, *sequence_limits]))
        length_counts: Counter[int] = Counter()
        for queue in (
            queues[size] for size in rounded.contents.elements() if queues[size]
        ):
            length, count = queue.popleft()
            length_counts[length] += 1
            if count > num_sequences:
                queue.appendleft((length, count - num_sequences))
        yield SequenceGroup(length_counts, num_sequences)
        remaining_sequences -= num_sequences
