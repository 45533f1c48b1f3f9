"""Vantage-point trees over 64-bit fingerprints, with overlapping branches so that every near pair shares a leaf.

By the triangle inequality, if two points are within distance ``r`` of each other, their distances to a vantage point
differ by at most ``r``. So if the inner branch extends ``r - 1`` past the start of the outer branch, every near pair
falls within one of them, and no cross-branch comparisons are needed.

This prunes little on all 64 bits, because nearly all Hamming distances are within a few bits of 32. Each tree therefore
measures distance on one of three bit bands. A pair within ``r`` is within ``r // 3`` on at least one band, so each band
gets a tree with this narrower overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BANDS = 3

_LEAF_POINTS, _TRIAL_POINTS, _TRIAL_VANTAGES = 512, 512, 12
_MAX_BRANCH_SHARE = 0.7
_MAX_CELLS_PER_BATCH = 1 << 18
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Branch(NamedTuple):
    """The points whose Hamming distance to ``vantage``, under the bitmask ``band``, is in ``[low, high]``."""

    band: int
    vantage: int
    low: int
    high: int

    def select(self, points: np.ndarray) -> np.ndarray:
        """Return the points that belong to this branch."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.band)
        )
        return points[(self.low <= distances) & (distances <= self.high)]


# A tree is either a leaf id or a list of (branch, subtree) pairs.
type Tree = int | list[tuple[Branch, Tree]]


def split(points: np.ndarray, band: int | None, radius: int) -> list[Branch]:
    """Return branches that co-locate every pair that is near on ``band``, or on all bits if ``band`` is None.

    When a band no longer separates the points, the bits are sorted by variance and assigned round-robin to new bands.
    Returns no branches if the points are still too dense to split.
    """
    sample = points[:: len(points) // _TRIAL_POINTS + 1]
    if band is not None and (
        branches := _find_best_split(sample, band, radius // BANDS)
    ):
        return branches
    sorted_bits = _BITS[
        np.argsort(
            np.abs((sample[:, None] & _BITS != 0).mean(axis=0) - 0.5), kind="stable"
        )
    ]
    splits = [
        _find_best_split(sample, int(sorted_bits[offset::BANDS].sum()), radius // BANDS)
        for offset in range(BANDS)
    ]
    return [branch for branches in splits for branch in branches] if all(splits) else []


def _find_best_split(points: np.ndarray, band: int, overlap: int) -> list[Branch]:
    """Return the inner and outer branches for the vantage point and boundary that minimize the larger branch."""
    vantages = points[:: len(points) // _TRIAL_VANTAGES + 1]
    distances = np.bitwise_count((vantages[:, None] ^ points) & np.uint64(band))
    bins = (distances + 65 * np.arange(len(vantages))[:, None]).ravel()
    cumulative_counts = (
        np.bincount(bins, minlength=65 * len(vantages)).reshape(-1, 65).cumsum(axis=1)
    )
    max_branch_sizes = np.maximum(
        cumulative_counts[:, overlap:],
        len(points) - cumulative_counts[:, : 65 - overlap],
    )
    best_idx, boundary = divmod(
        int(max_branch_sizes.argmin()), max_branch_sizes.shape[1]
    )
    if max_branch_sizes[best_idx, boundary] > _MAX_BRANCH_SHARE * len(points):
        return []
    vantage = int(vantages[best_idx])
    return [
        Branch(band, vantage, 0, boundary + overlap),
        Branch(band, vantage, boundary + 1, 64),
    ]


def build_tree(sample: np.ndarray, leaf_size: float, radius: int) -> Tree:
    """Build a tree with about ``leaf_size`` sample points per leaf. It is also exact for points outside the sample."""
    num_leaves = 0

    def build_subtree(points: np.ndarray, band: int | None) -> Tree:
        nonlocal num_leaves
        if len(points) > leaf_size and (branches := split(points, band, radius)):
            return [
                (branch, build_subtree(branch.select(points), branch.band))
                for branch in branches
            ]
        num_leaves += 1
        return num_leaves - 1

    return build_subtree(sample, None)


def route_to_leaves(
    tree: Tree, points: np.ndarray, band: int | None = None
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield (leaf id, band of the parent branch, points) for each leaf that receives points."""
    if isinstance(tree, int):
        yield tree, band, points
        return
    for branch, subtree in tree:
        if len(selected := branch.select(points)):
            yield from route_to_leaves(subtree, selected, branch.band)


def find_component_roots(
    points: np.ndarray, band: int | None, radius: int
) -> np.ndarray:
    """Map sorted, distinct points to the smallest point in their connected component of near pairs.

    With a ``band``, a pair is guaranteed to be found only if it is near on that band; the other bands' trees find the
    rest. Pairs are merged incrementally with union-find, so dense clusters need no extra memory.
    """
    parents = np.arange(len(points))
    stack = [(points, band)]
    while stack:
        node, band = stack.pop()
        if len(node) > _LEAF_POINTS and (branches := split(node, band, radius)):
            stack += [(branch.select(node), branch.band) for branch in branches]
            continue
        batch_size = _MAX_CELLS_PER_BATCH // (len(node) + 1) + 1
        for start in range(0, len(node), batch_size):
            is_near = (
                np.bitwise_count(node[start : start + batch_size, None] ^ node[start:])
                <= radius
            )
            if np.count_nonzero(is_near) > len(is_near):
                point_idx = np.searchsorted(points, node[start:])
                _union(
                    parents,
                    *(point_idx[local_idx] for local_idx in np.nonzero(is_near)),
                )
    return points[_find_roots(parents, np.arange(len(points)))]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
