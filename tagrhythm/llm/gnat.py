"""Exact nearest-neighbour search over integer vectors using a geometric near-neighbour access tree (Brin, 1995).

Each node has a few *split points*, and every other entry is assigned to the child of its nearest split point.
The node stores the range of distances from each split point to the entries of each child. Given a query's
distances to the split points, the triangle inequality allows entire subtrees to be pruned.

The search uses floating point, rounds every bound outwards and prunes only entries strictly outside the search
radius. The candidates therefore always include the nearest entries and any ties, and exact integer arithmetic
selects the final result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tagrhythm.llm.arrays import run_bounds

DEGREE = 16

# Up to this magnitude, the sum of a million squared differences fits in int64.
_MAX_SAFE_MAGNITUDE = 2**20


def to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Convert integral values to int64, or to Python ints if their sums of squares could overflow."""
    return (
        values.astype(np.int64)
        if np.abs(values).max(initial=0) <= _MAX_SAFE_MAGNITUDE
        else np.frompyfunc(int, 1, 1)(values)
    )


def distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise Euclidean distances between rows of ``left`` and ``right``.

    The tolerance is several times the worst-case rounding error, so it also covers a later subtraction of two bounds.
    """
    norms = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    sq_distances = norms - 2 * (left @ right.T)
    tolerance = norms * ((left.shape[1] + 8) * 2.0**-49)
    return np.sqrt(np.maximum(sq_distances - tolerance, 0)), np.sqrt(
        sq_distances + tolerance
    )


@dataclass(frozen=True)
class _Node:
    """A tree node with the distance ranges from its split points to its children.

    ``low[i, j]`` and ``high[i, j]`` bound the distance from entry ``splits[i]`` to any entry under ``children[j]``.
    ``owners[j]`` is the index of the split point nearest to those entries.
    """

    splits: np.ndarray
    owners: np.ndarray
    children: list[_Node]
    low: np.ndarray
    high: np.ndarray


def _build_tree(points: np.ndarray, members: np.ndarray, degree: int) -> _Node:
    """Recursively build a tree over ``members``, choosing split points by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(members), np.inf)
    for _ in range(min(degree, len(members))):
        selected.append(int(min_distances.argmax()))
        min_distances = np.fmin(
            min_distances,
            distance_bounds(points[members[selected[-1:]]], points[members])[1][0],
        )
        min_distances[selected] = -1
    splits = members[selected]
    remaining = np.delete(members, selected)
    lower, upper = distance_bounds(points[splits], points[remaining])
    owners, child_ids = np.unique(upper.argmin(axis=0), return_inverse=True)
    low, high = np.zeros((2, len(splits), len(owners)))
    for child in range(len(owners)):
        low[:, child], high[:, child] = lower[:, child_ids == child].min(axis=1), upper[
            :, child_ids == child
        ].max(axis=1)
    children = [
        _build_tree(points, remaining[child_ids == child], degree)
        for child in range(len(owners))
    ]
    return _Node(splits, owners, children, low, high)


class Gnat:
    """Nearest-neighbour index over ``entries``, a non-empty array of integer row vectors of any magnitude."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        self._entries = to_exact_integers(entries)
        self._points = entries.astype(float)
        # Deduplicate entries, since ties always resolve to the first occurrence.
        first_indices = {
            entry: i
            for i, entry in reversed(
                list(enumerate(map(tuple, self._entries.tolist())))
            )
        }
        with np.errstate(over="ignore", invalid="ignore"):
            self._root = _build_tree(
                self._points, np.sort(list(first_indices.values())), degree
            )

    def contenders(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the query and entry indices of nearest-neighbour candidates, and the number of distances computed."""
        radii, candidates, n_distances = np.full(len(queries), np.inf), [], 0

        def visit(node: _Node, rows: np.ndarray) -> None:
            nonlocal n_distances
            lower, upper = distance_bounds(self._points[node.splits], queries[rows])
            radii[rows], n_distances = (
                np.fmin(radii[rows], upper.min(axis=0)),
                n_distances + lower.size,
            )
            # Negate ">" instead of using "<=" so that NaN bounds caused by overflow never prune a candidate.
            splits, positions = np.nonzero(~(lower > radii[rows]))
            candidates.append(
                (rows[positions], node.splits[splits], lower[splits, positions])
            )
            if not node.children:
                return
            child_lower = np.zeros((len(node.children), len(rows)))
            for split, (low, high) in enumerate(zip(node.low, node.high)):
                np.fmax(
                    child_lower,
                    np.fmax(lower[split] - high[:, None], low[:, None] - upper[split]),
                    out=child_lower,
                )
            # Visit the closest child first to shrink the search radius for the others.
            closest_child = upper[node.owners].argmin(axis=0)
            for is_first_pass in (True, False):
                for i, child in enumerate(node.children):
                    should_visit = ((closest_child == i) == is_first_pass) & ~(
                        child_lower[i] > radii[rows]
                    )
                    if should_visit.any():
                        visit(child, rows[should_visit])

        with np.errstate(over="ignore", invalid="ignore"):
            visit(self._root, np.arange(len(queries)))
        rows, entries, lower = map(np.concatenate, zip(*candidates))
        in_radius = ~(lower > radii[rows])
        return rows[in_radius], entries[in_radius], n_distances

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each integer query's nearest entry index and squared distance. Ties resolve to the lowest index."""
        rows, entries, _ = self.contenders(np.ascontiguousarray(queries, float))
        order = np.lexsort((entries, rows))
        rows, entries = rows[order], entries[order]
        sq_distances = (
            (to_exact_integers(queries[rows]) - self._entries[entries]) ** 2
        ).sum(axis=1)
        min_sq_distances = np.minimum.reduceat(sq_distances, run_bounds(rows)[:-1])
        best_indices = np.flatnonzero(sq_distances == min_sq_distances[rows])
        return (
            entries[best_indices[run_bounds(rows[best_indices])[:-1]]],
            min_sq_distances,
        )
