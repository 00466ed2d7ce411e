"""Compute a bin-packing plan from a histogram of piece lengths, using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker (1981):

1. Sort the large lengths, split them into equal-sized groups, and round each up to its group's maximum.
2. With few distinct sizes left, solve a linear program for the number of sequences per configuration.
3. Replace the rounded lengths with the actual ones, which frees some capacity.
4. Pack the small pieces, and the few large ones left after rounding sequence counts down, by best-fit decreasing.

Sequences with identical lengths are run-length encoded, so the running time and plan size are bounded
by the capacity and do not grow with the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9
_PRICINGS_PER_SIZE = 20


class Run(NamedTuple):
    """A count of identical `sequences`, each with `free` unused tokens and `parts` as (length, piece count) pairs."""

    free: int
    sequences: int
    parts: tuple[tuple[int, int], ...]

    def with_part(self, length: int, num_pieces: int, num_sequences: int) -> "Run":
        """Return a run of `num_sequences` of these sequences, each extended by `num_pieces` pieces of `length`."""
        return Run(
            self.free - length * num_pieces,
            num_sequences,
            (*self.parts, (length, num_pieces)),
        )


def plan_sequences(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Run]:
    """Return runs that pack exactly the pieces in `counts`. Lengths up to `small_fraction` of the capacity are small."""
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_fraction * capacity < length < capacity
    }
    queues = linear_groups(large_counts, num_groups)
    sizes = list(queues)
    demands = [sum(count for _, count in queue) for queue in queues.values()]
    runs = []
    for configuration, num_sequences in optimal_configurations(
        sizes, demands, capacity
    ):
        slot_queues = [
            queues[size]
            for size, count in zip(sizes, configuration)
            for _ in range(count)
        ]
        runs += _assign_actual_lengths(
            Run(capacity, int(num_sequences + _EPSILON), ()), slot_queues
        )
    remaining_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    for queue in queues.values():
        for length, count in queue:
            remaining_counts[length] += count
    return _pack_best_fit_decreasing(runs, remaining_counts, capacity)


def linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size, largest first, to its actual (length, count) pairs. Groups sharing a rounded size merge."""
    group_size = -(-sum(counts.values()) // num_groups)
    queues, free_slots = {}, 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = group_size
            num_assigned = min(count, free_slots)
            queue.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def optimal_configurations(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return the (piece counts per size, sequence count) pairs that minimise the total number of sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): the dual prices of the
    current solution identify new configurations that would improve it.
    """
    if not sizes:
        return []
    sizes = np.array(sizes)
    demands = np.array(demands, np.float64)
    basis = np.diag(capacity // sizes)
    basis_inv, solution = np.diag(1 / basis.diagonal()), demands / basis.diagonal()
    lower_bound = sizes @ demands / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / max((candidates @ duals).max(), 1)
        )
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in sizes:
            entering = candidates[(candidates @ duals).argmax()]
            if (gain := entering @ duals - 1) <= _EPSILON:
                break
            direction = basis_inv @ entering
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[
                ((solution[eligible] + _EPSILON) / direction[eligible]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step_size = solution[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            solution, duals = (
                np.maximum(solution - step_size * direction, 0),
                duals - gain * pivot_row,
            )
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
    return [
        (configuration, count)
        for configuration, count in zip(basis.tolist(), solution.tolist())
        if count > _EPSILON
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, by solving a single unbounded knapsack."""
    # Negative remaining capacities wrap around to the -inf padding, which marks them as infeasible.
    values = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        options = values[capacities[:, None] - sizes] + duals
        best = options.max(axis=1)
        values[capacities], last_item[capacities] = np.maximum(best, 0), np.where(
            best > 0, options.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[unfilled]]
        configurations[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return configurations


def _assign_actual_lengths(
    empty_run: Run, slot_queues: list[deque[tuple[int, int]]]
) -> list[Run]:
    """Fill each slot of a configuration from its group's queue, splitting the run where the actual length changes."""
    runs = [empty_run]
    for queue in slot_queues:
        runs = [sub_run for run in runs for sub_run in _fill_from_queue(run, queue)]
    return [run for run in runs if run.parts]


def _fill_from_queue(run: Run, queue: deque[tuple[int, int]]) -> Iterator[Run]:
    remaining = run.sequences
    while remaining and queue:
        length, count = queue.popleft()
        if count > remaining:
            queue.appendleft((length, count - remaining))
        yield run.with_part(length, 1, min(count, remaining))
        remaining -= min(count, remaining)
    if remaining:
        yield run._replace(sequences=remaining)


def _pack_best_fit_decreasing(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new sequence if there is none.

    The chosen sequence remains the best fit, so it receives as many pieces of that length as it can hold.
    """
    runs = sorted(runs)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(runs, (length,))
            fits_existing = index < len(runs)
            run = runs.pop(index) if fits_existing else Run(capacity, count, ())
            num_pieces = min(run.free // length, count)
            num_sequences = min(run.sequences, count // num_pieces)
            insort(runs, run.with_part(length, num_pieces, num_sequences))
            if fits_existing and num_sequences < run.sequences:
                insort(runs, run._replace(sequences=run.sequences - num_sequences))
            count -= num_pieces * num_sequences
    return runs
