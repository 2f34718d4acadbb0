"""Plan packing from a length histogram using non-negative least squares (Krell et al., 2021).

Planning cost and plan size depend only on the window size, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many bins for the solver; the greedy step uses exact lengths.
N_SIZES = 256
DEPTH = 3


class Slot(NamedTuple):
    """The placement of ``count`` pieces of one length, starting at rank ``first``.

    Positions are token offsets into the concatenation of all sequences, including padding.
    """

    length: int
    first: int
    count: int
    position: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> list[Slot]:
    """Assign a slot to every piece in a histogram of lengths below ``window``.

    1. Enumerate all combinations of up to ``DEPTH`` binned lengths that fill a window, solve for
       their repeat counts against the histogram, and round the result.
    2. Pack the remaining pieces greedily, longest first.
    3. Concatenate any pieces whose packs would exceed the padding fraction ``max_padding``. Only
       these pieces can be split at a sequence boundary.
    """
    remaining = Counter(histogram)
    packs = [
        *_pack_with_nnls(remaining, window),
        *_pack_greedily(remaining, window, max_padding),
    ]
    slots, assigned, position = [], Counter(), 0
    for lengths, count in packs:
        offset = 0
        for length in lengths:
            slots.append(
                Slot(length, assigned[length], count, position + offset, window)
            )
            assigned[length] += count
            offset += length
        position += count * window
    for length, count in sorted((+remaining).items()):
        slots.append(Slot(length, assigned[length], count, position, length))
        position += count * length
    return slots


def combinations(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield all integer partitions of ``total`` with at most ``depth`` parts, largest part first."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part or total), (total - 1) // depth, -1):
            for rest in combinations(total - first, depth - 1, first):
                yield first, *rest


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``|matrix @ x - target|``, using Lawson-Hanson.

    The solution has at most as many nonzeros as the matrix has rows, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(matrix)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (infeasible := unconstrained < 0).any():
                solution[passive_set] = unconstrained
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = current + step_sizes.min() * (
                unconstrained - current
            )
            solution[passive_set[infeasible][step_sizes.argmin()]] = 0
            passive_set = passive_set[solution[passive_set] > 0]
    return np.maximum(solution, 0)


def _consume_packs(
    remaining: Counter, lengths: Sequence[int], max_packs: float = float("inf")
) -> int:
    """Subtract up to ``max_packs`` packs of ``lengths`` from ``remaining`` and return the count."""
    required = Counter(lengths)
    count = min(max_packs, *[remaining[length] // n for length, n in required.items()])
    remaining.subtract({length: n * count for length, n in required.items()})
    return count


def _pack_with_nnls(remaining: Counter, window: int) -> Iterator[tuple[list[int], int]]:
    bin_width = -(-window // N_SIZES)
    n_bins = window // bin_width
    lengths_by_bin = [
        range(bin_id * bin_width, (bin_id - 1) * bin_width, -1)
        for bin_id in range(n_bins + 1)
    ]
    patterns = list(combinations(n_bins, DEPTH))
    matrix = np.zeros((n_bins + 1, len(patterns)), order="F")
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], list(pattern), 1)
    target = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_bin],
        float,
    )
    repeat_counts = np.rint(nnls(matrix, target))

    for column in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        n_pending = int(repeat_counts[column])
        while n_pending:
            pack = []
            for bin_id in patterns[column]:
                pack += [
                    n for n in lengths_by_bin[bin_id] if remaining[n] > pack.count(n)
                ][:1]
            if len(pack) < len(patterns[column]):
                break
            count = _consume_packs(remaining, pack, n_pending)
            n_pending -= count
            yield pack, count


def _pack_greedily(
    remaining: Counter, window: int, max_padding: float
) -> Iterator[tuple[list[int], int]]:
    lengths = sorted(+remaining)
    while lengths:
        pack, capacity, index = [], window, len(lengths)
        while (index := bisect_right(lengths, capacity, hi=index) - 1) >= 0:
            n_pieces = min(remaining[lengths[index]], capacity // lengths[index])
            pack += [lengths[index]] * n_pieces
            capacity -= lengths[index] * n_pieces
        if capacity > max_padding * window:
            lengths.pop()
        else:
            yield pack, _consume_packs(remaining, pack)
            lengths = [length for length in lengths if remaining[length]]
