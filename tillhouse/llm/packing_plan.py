"""Build a sequence packing plan from a histogram of piece lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
the combinations of a few lengths that fill a sequence, use non-negative least squares (NNLS) to find
repeat counts that match the histogram, round them, and pack the remaining pieces greedily.
The cost depends on the sequence length, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_STEPS_PER_LENGTH = 30


class PlacementRun(NamedTuple):
    """Placement of consecutive pieces of the same ``length``, starting at piece index ``first``.

    ``place`` is a global token offset into the concatenation of all sequences.
    """

    length: int
    first: int
    place: int
    stride: int


def plan_runs(
    histogram: Mapping[int, int], window: int, max_depth: int = 3, n_bins: int = 256
) -> list[PlacementRun]:
    """Plan the placement of all pieces, given the piece count for each length.

    Lengths are rounded up to one of ``n_bins`` sizes, which keeps the NNLS problem small and
    costs less than ``window / n_bins`` padding tokens per piece. Leftover pieces are packed
    contiguously, longest first, and are the only ones that can cross a sequence boundary.
    """
    bin_width = -(-window // n_bins)
    remaining = Counter(histogram)
    runs = []
    n_sequences = 0
    lengths_by_size = defaultdict(list)
    for length in sorted(+remaining):
        if length < window:
            lengths_by_size[-(-length // bin_width)].append(length)

    def add_run(length: int, count: int, global_offset: int, stride: int) -> None:
        runs.append(
            PlacementRun(
                length, histogram[length] - remaining[length], global_offset, stride
            )
        )
        remaining[length] -= count

    def select_lengths(sizes: list[int]) -> list[int] | None:
        selected = []
        for size in sizes:
            length = next(
                (
                    candidate
                    for candidate in lengths_by_size[size]
                    if remaining[candidate] > selected.count(candidate)
                ),
                None,
            )
            if length is None:
                return None
            selected.append(length)
        return selected

    if remaining[window]:
        n_sequences = remaining[window]
        add_run(window, n_sequences, 0, window)
    capacity = window // bin_width
    combinations = np.array(
        list(_enumerate_size_combinations(capacity, max_depth, capacity))
    )
    target_counts = np.array(
        [
            sum(remaining[length] for length in lengths_by_size[size])
            for size in range(capacity + 1)
        ]
    )
    repeats = np.rint(solve_repeat_counts(combinations, target_counts)).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes, remaining_repeats = [
            size for size in combinations[index].tolist() if size
        ], int(repeats[index])
        while remaining_repeats and (lengths := select_lengths(sizes)):
            count = min(
                remaining_repeats,
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
            for slot, length in enumerate(lengths):
                add_run(
                    length, count, n_sequences * window + sum(lengths[:slot]), window
                )
            n_sequences = n_sequences + count
            remaining_repeats = remaining_repeats - count
    global_offset = n_sequences * window
    for length, count in sorted((+remaining).items(), reverse=True):
        add_run(length, count, global_offset, length)
        global_offset += length * count
    return runs


def solve_repeat_counts(
    combinations: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts of the size combinations that best match ``target_counts``.

    Size 0 marks an unused slot. Uses the Lawson-Hanson active-set method, which selects no
    more combinations than there are sizes, so rounding the solution introduces little error.
    """
    scale = max(1.0, float(target_counts.max()))
    target = np.append(0.0, target_counts[1:] / scale)
    passive_set = np.zeros(0, np.int64)
    weights = np.zeros(0)
    columns = np.zeros((len(target), 0))
    for _ in range(_STEPS_PER_LENGTH * len(target)):
        gains = (target - columns @ weights)[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] < 1e-9 or best in passive_set:
            break
        column = np.bincount(combinations[best], combinations[best] > 0, len(target))
        passive_set = np.append(passive_set, best)
        weights = np.append(weights, 0)
        columns = np.column_stack([columns, column])
        while (
            unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target)
        ).min() < 0:
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - unconstrained[negative_indices]
            )
            weights = weights + step_sizes.min() * (unconstrained - weights)
            keep_mask = (
                np.arange(len(passive_set)) != negative_indices[step_sizes.argmin()]
            )
            passive_set = passive_set[keep_mask]
            weights = weights[keep_mask]
            columns = columns[:, keep_mask]
        weights = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[passive_set] = weights * scale
    return repeats


def _enumerate_size_combinations(
    total: int, n_slots: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``n_slots`` sizes between 0 and ``max_size`` that sum to ``total``."""
    if n_slots == 1:
        yield (total,)
        return
    for size in range(-(-total // n_slots), min(total, max_size) + 1):
        for rest in _enumerate_size_combinations(total - size, n_slots - 1, size):
            yield size, *rest
