"""Plan sequence packing from a length histogram, following Krell et al., "Efficient Sequence Packing" (2021).

The plan depends only on the histogram, so its size is bounded by the window size rather than the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Counts are rounded afterwards, so a strategy that would improve the fit by less than this is not worth adding.
_TOLERANCE = 0.25


class Slot(NamedTuple):
    """The placement of ``count`` pieces of the same ``length``, starting at rank ``first``.

    Positions are token offsets into the concatenation of all sequences. Pieces are placed in runs of ``run`` pieces.
    The first run starts at ``position``, and successive runs start ``stride`` tokens apart.
    """

    length: int
    first: int
    count: int
    position: int
    run: int
    stride: int


def enumerate_strategies(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return all combinations of two or three lengths that sum to ``window``, as ascending, zero-padded rows."""
    is_available = np.zeros(window + 1, bool)
    is_available[lengths] = True
    shortest, middle = np.meshgrid(np.append(0, lengths), lengths, indexing="ij")
    rows = np.column_stack(
        [shortest.ravel(), middle.ravel(), (window - shortest - middle).ravel()]
    )
    rows = rows[(rows[:, 0] <= rows[:, 1]) & (rows[:, 1] <= rows[:, 2])]
    return rows[is_available[rows[:, 2]]]


def solve_repeats(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the strategies' repeat counts to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method, which selects no more strategies than there are lengths, so the rounding
    error stays small. ``factor @ factor.T`` is kept equal to the inverse Gram matrix of the active strategies.
    """
    slot_lengths = np.ascontiguousarray(strategies.T)
    factor = np.zeros((np.count_nonzero(np.unique(strategies)) + 1,) * 2)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)

    def count_pieces(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            strategies[indices].ravel(), np.repeat(weights, 3), len(histogram)
        ).astype(float)
        counts[0] = 0
        return counts

    for _ in range(10 * len(factor) if len(strategies) else 0):
        gains = (histogram - count_pieces(active, repeats))[slot_lengths].sum(axis=0)
        best = gains.argmax(keepdims=True)
        size = len(active)
        column = count_pieces(best, np.ones(1))
        gram_column = column[strategies[active]].sum(axis=1)
        projected = (
            gram_column[gram_column > 0] @ factor[np.flatnonzero(gram_column), :size]
        )
        schur_complement = column @ column - projected @ projected
        if gains[best] <= _TOLERANCE or schur_complement < 1e-9:
            break
        factor[size, :size] = 0
        factor[: size + 1, size] = (
            np.append(-(factor[:size, :size] @ projected), 1) / schur_complement**0.5
        )
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        optimum = (
            repeats + factor[: size + 1, size] * gains[best] / schur_complement**0.5
        )

        while (optimum < 0).any():
            step_sizes = np.where(
                optimum < 0, repeats / np.maximum(repeats - optimum, 1e-300), np.inf
            )
            drop_idx, size = step_sizes.argmin(), len(active)
            repeats = np.maximum(
                repeats + step_sizes[drop_idx] * (optimum - repeats), 0
            )
            optimum = (
                optimum
                - _downdate_factor(factor[:size, :size], drop_idx) * optimum[drop_idx]
            )
            for values in (active, repeats, optimum):
                values[drop_idx] = values[-1]
            active = active[:-1]
            repeats = repeats[:-1]
            optimum = optimum[:-1]
        repeats = optimum
    return np.bincount(active, repeats, len(strategies))


def _downdate_factor(factor: np.ndarray, drop_idx: int) -> np.ndarray:
    """Remove a strategy from the factor in place with a Householder reflection, and move the last one into its row.

    Returns the decrease in each unconstrained count per unit decrease in the removed strategy's count.
    """
    reflector = factor[drop_idx].copy()
    reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
    first_nonzero = np.flatnonzero(reflector)[0]
    reflector = reflector[first_nonzero:]
    submatrix = factor[:, first_nonzero:]
    submatrix -= np.outer(
        submatrix @ reflector, 2 * reflector / (reflector @ reflector)
    )
    direction = factor[:, -1] / factor[drop_idx, -1]
    factor[drop_idx] = factor[-1]
    return direction


def plan_packing(
    histogram: np.ndarray, max_gap: int, max_lengths: int = 1024
) -> list[Slot]:
    """Assign every piece to a slot. ``histogram`` is indexed by piece length, and its size is the window size.

    The ``max_lengths`` most frequent lengths are combined by least squares. Pieces left over after rounding, and all
    other lengths, are packed greedily. Pieces that would still leave more than ``max_gap`` tokens of a sequence unused
    are placed contiguously at the end, to be split at sequence boundaries.
    """
    window = len(histogram)
    remaining = histogram.copy()
    top_lengths = np.argsort(-histogram, kind="stable")[
        : min(np.count_nonzero(histogram), max_lengths)
    ]
    strategies = enumerate_strategies(np.sort(top_lengths), window)
    repeats = np.rint(solve_repeats(strategies, histogram)).astype(np.int64)
    patterns = [
        _allocate_pieces(remaining, strategies[i].tolist(), repeats[i])
        for i in np.flatnonzero(repeats)
    ]
    patterns += _pack_greedily(remaining)

    slots, assigned, position = [], Counter(), 0
    for lengths, n_repeats in patterns:
        if n_repeats and window - sum(lengths) <= max_gap:
            start = position
            for length, run in Counter(lengths).items():
                slots.append(
                    Slot(length, assigned[length], run * n_repeats, start, run, window)
                )
                assigned[length] += run * n_repeats
                start += run * length
            position += n_repeats * window
    for length, total in enumerate(histogram.tolist()):
        if count := total - assigned[length]:
            slots.append(Slot(length, assigned[length], count, position, 1, length))
            position += count * length
    return slots


def _allocate_pieces(
    remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> tuple[list[int], int]:
    """Repeat a combination up to ``max_repeats`` times, as ``remaining`` allows, and deduct its pieces in place."""
    n_repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in Counter(lengths).items()),
        )
    )
    np.subtract.at(remaining, lengths, n_repeats)
    return lengths, n_repeats


def _pack_greedily(remaining: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack all remaining pieces longest first, repeating each combination as many times as the counts allow."""
    while remaining.any():
        lengths = []
        capacity = len(remaining)
        max_length = len(remaining)
        while len(
            candidates := np.flatnonzero(remaining[: min(capacity, max_length) + 1])
        ):
            length = int(candidates[-1])
            count = min(int(remaining[length]), capacity // length)
            lengths += [length] * count
            capacity = capacity - length * count
            max_length = length - 1
        yield _allocate_pieces(remaining, lengths, remaining.max())
