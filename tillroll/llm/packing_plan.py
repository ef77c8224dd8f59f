"""Plan sequence packing from a histogram of piece lengths (Krell, Kosec, Perez and Fitzgibbon, 2021).

The histogram has one count per length up to the window size, so planning cost is independent of corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Lengths are rounded up into at most this many buckets, which keeps the number of combinations in the thousands.
LENGTH_BUCKETS = 256

_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Pattern:
    """A packing pattern used for ``repeats`` sequences. ``pieces`` maps each length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into at most ``depth`` non-increasing parts no larger than ``max_part``."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part), (total - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to ``x >= 0`` using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(matrix.shape[1], bool)
    epsilon = _TOLERANCE * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        gradient = np.where(
            passive_set,
            0,
            (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix,
        )
        if gradient.max() <= 1e3 * epsilon:
            break
        passive_set[gradient.argmax()] = True
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            candidate = np.linalg.solve(columns.T @ columns, target @ columns)
            if (candidate > 0).all():
                solution[passive_set] = candidate
                break
            step = (current / np.maximum(current - candidate, epsilon))[
                candidate <= 0
            ].min()
            solution[passive_set] = current + step * (candidate - current)
            passive_set &= solution > epsilon
            solution[~passive_set] = 0
    return solution


def _allocate_pattern(
    remaining: np.ndarray, pieces: Counter[int], max_repeats: float
) -> Pattern:
    """Allocate up to ``max_repeats`` copies of a pattern, subtracting its pieces from ``remaining`` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in pieces.items()),
        )
    )
    for length, count in pieces.items():
        remaining[length] -= count * repeats
    return Pattern(pieces, repeats)


def _longest_available_length(
    remaining: np.ndarray, pieces: Counter[int], min_len: int, max_len: int
) -> int | None:
    lengths = (
        min_len + np.flatnonzero(remaining[min_len : max_len + 1])[::-1]
    ).tolist()
    return next(
        (length for length in lengths if remaining[length] > pieces[length]), None
    )


def _least_squares_patterns(
    remaining: np.ndarray, window: int, depth: int
) -> Iterator[Pattern]:
    """Yield patterns that fill a window, with repeat counts set by least squares and capped by the remaining pieces."""
    bucket_width = -(-window // LENGTH_BUCKETS)
    num_buckets = window // bucket_width
    # Pieces in the last bucket fill a window on their own, so the solver can skip them.
    candidates = list(integer_partitions(num_buckets, depth, num_buckets - 1))
    if not candidates:
        return
    matrix = (
        np.stack(
            [
                np.bincount(candidate, minlength=num_buckets)[1:]
                for candidate in candidates
            ]
        )
        .astype(float)
        .T
    )
    bucket_counts = (
        remaining[1 : (num_buckets - 1) * bucket_width + 1]
        .reshape(-1, bucket_width)
        .sum(axis=1)
    )
    target_repeats = non_negative_least_squares(matrix, bucket_counts.astype(float))

    for index in np.argsort(-target_repeats, kind="stable")[
        : np.count_nonzero(target_repeats)
    ]:
        repeats_left = round(target_repeats[index])
        while repeats_left:
            pieces = Counter()
            for size in candidates[index]:
                pieces[
                    _longest_available_length(
                        remaining,
                        pieces,
                        (size - 1) * bucket_width + 1,
                        size * bucket_width,
                    )
                ] += 1
            if None in pieces:
                break
            yield (pattern := _allocate_pattern(remaining, pieces, repeats_left))
            repeats_left -= pattern.repeats


def _greedy_patterns(remaining: np.ndarray, window: int) -> Iterator[Pattern]:
    """Pack all remaining pieces greedily, always adding the longest piece that still fits."""
    while remaining.any():
        pieces, capacity = Counter(), window
        while length := _longest_available_length(remaining, pieces, 1, capacity):
            pieces[length] = int(min(remaining[length], capacity // length))
            capacity -= length * pieces[length]
        yield _allocate_pattern(remaining, pieces, np.inf)


def plan_sequences(histogram: dict[int, int], window: int, depth: int) -> list[Pattern]:
    """Return packing patterns that cover the histogram exactly, each with at most ``window`` tokens."""
    remaining = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 0 < length <= window:
            raise ValueError(f"a piece must have 1 to {window} tokens, not {length}")
        remaining[length] = count
    return [
        *_least_squares_patterns(remaining, window, depth),
        *_greedy_patterns(remaining, window),
    ]
