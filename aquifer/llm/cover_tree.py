"""Cover trees over a block of integer vectors, and dual-tree maximum inner product search (MIPS).

Each node has one of its points as its centre, and a covering radius that contains all its points. Its
children form an epsilon-net at the next smaller scale: the first shares the parent's centre, their
centres are separated by more than that scale, and each point is assigned to the nearest (Izbicki and
Shelton, "Faster Cover Trees", 2015). Fan-out is capped by the number of leaves a node's points can fill,
so each pair of leaves justifies a matrix product. Radii are computed from the data, so bounds are exact.

The search follows Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import io
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from aquifer.llm.arrays import concat_ranges

SCALE_BASE = 1.3
MAX_LEAF_POINTS = 64
MAX_CHILDREN = 32

# Size of the first batch of points scanned for a query leaf. It doubles after each batch, with pruning in between.
INITIAL_SCAN_POINTS = 256

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. Each node is a contiguous range of points, centre first. Node 0 is the root."""

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_points: int = MAX_LEAF_POINTS
    ) -> Self:
        floats = points.astype(np.float64)
        order = np.arange(len(points))
        ranges, nodes = [(0, len(points))], []
        while len(nodes) < len(ranges):
            start, size = ranges[len(nodes)]
            members = order[start : start + size]
            radius, assignments = _build_epsilon_net(
                floats[members], min(MAX_CHILDREN, 2 * size // (leaf_points + 1))
            )
            sizes = np.bincount(assignments) if assignments.any() else []
            nodes.append((start, size, radius, len(ranges), len(sizes)))
            ranges += zip(start + np.cumsum(sizes) - sizes, sizes)
            members[:] = members[np.argsort(assignments, kind="stable")]
        min_dtype = np.min_scalar_type(-1 - int(np.abs(points).max(initial=0)))
        return cls(
            ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def floats(self) -> np.ndarray:
        return self.points.astype(np.float64)

    @cached_property
    def centre_norm(self) -> np.ndarray:
        return np.linalg.norm(self.floats[self.start], axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


class TopKSearch:
    """Tracks the running top-``k`` ``scores`` and ``ids`` for each query in a tree as data trees are visited."""

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool = True):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_compared = 0

    def visit(self, data: CoverTree) -> None:
        """Traverse both trees together, expanding the larger-radius node of each pair that cannot be pruned."""
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            is_leaf = not self.queries.n_children[node]
            min_radius = 0 if is_leaf else self.queries.radius[node]
            while True:
                frontier = self._promising(node, data, frontier)
                should_expand = (data.n_children[frontier] > 0) & (
                    data.radius[frontier] >= min_radius
                )
                if not should_expand.any():
                    break
                frontier = np.concatenate(
                    [frontier[~should_expand], data.children(frontier[should_expand])]
                )
            if is_leaf:
                self._scan(node, data, frontier)
            elif len(frontier):
                stack += [
                    (child, frontier)
                    for child in self.queries.children(np.array([node]))
                ]

    def _rows(self, node: int) -> slice:
        return slice(
            self.queries.start[node], self.queries.start[node] + self.queries.size[node]
        )

    def _promising(
        self, node: int, data: CoverTree, frontier: np.ndarray
    ) -> np.ndarray:
        """Prune data nodes whose upper bound is below the query node's lowest kth score; return the rest, best first."""
        queries = self.queries
        n_dims = min(self.queries.points.shape[1], data.points.shape[1])
        centre_scores = (
            data.floats[data.start[frontier], :n_dims]
            @ queries.floats[queries.start[node], :n_dims]
        )
        norm_products = queries.centre_norm[node] * data.centre_norm[frontier]
        max_norm_products = (queries.centre_norm[node] + queries.radius[node]) * (
            data.centre_norm + data.radius
        )[frontier]
        # The tolerance exceeds any floating-point rounding error, so ties are never pruned.
        bounds = centre_scores + max_norm_products * (1 + 1e-9) - norm_products
        order = np.argsort(-bounds)
        return frontier[order[bounds[order] >= self.scores[self._rows(node), -1].min()]]

    def _scan(self, node: int, data: CoverTree, leaves: np.ndarray) -> None:
        n_points = INITIAL_SCAN_POINTS
        while len(leaves):
            batch, remaining = np.split(
                leaves, [np.searchsorted(np.cumsum(data.size[leaves]), n_points) + 1]
            )
            self._compare(
                self._rows(node),
                data,
                concat_ranges(data.start[batch], data.size[batch]),
            )
            leaves = self._promising(node, data, remaining)
            n_points = 2 * n_points

    def _compare(self, rows: slice, data: CoverTree, indices: np.ndarray) -> None:
        queries = self.queries
        n_dims = min(self.queries.points.shape[1], data.points.shape[1])
        if (queries.centre_norm[0] + queries.radius[0]) * (
            data.centre_norm[0] + data.radius[0]
        ) < 2**52:
            scores = (
                queries.floats[rows, :n_dims] @ data.floats[indices, :n_dims].T
            ).astype(np.int64)
        else:
            scores = (
                queries.points[rows, :n_dims].astype(np.int64)
                @ data.points[indices, :n_dims].astype(np.int64).T
            )
        self.n_compared += scores.size
        ids = data.ids[indices]
        best_scores = self.scores[rows]
        best_ids = self.ids[rows]
        row, column = np.divmod(
            np.flatnonzero(scores >= best_scores[:, -1:]), len(indices)
        )
        scores, ids = scores[row, column], ids[column]
        is_better = (scores > best_scores[row, -1]) | (ids < best_ids[row, -1])
        if self.skip_own_id:
            is_better &= ids != queries.ids[rows][row]
        if is_better.any():
            all_rows = np.arange(len(best_ids))
            row = np.concatenate([np.repeat(all_rows, self.k), row[is_better]])
            scores = np.append(best_scores, scores[is_better])
            ids = np.append(best_ids, ids[is_better])
            order = np.lexsort((ids, ~scores, row))
            top_k = order[
                np.searchsorted(row[order], all_rows)[:, None] + np.arange(self.k)
            ]
            best_scores[:], best_ids[:] = scores[top_k], ids[top_k]


def _build_epsilon_net(
    points: np.ndarray, max_centres: int
) -> tuple[float, np.ndarray]:
    """Return the covering radius around the first point, and each point's nearest centre index at the next scale."""
    distances = np.linalg.norm(points - points[0], axis=1)
    radius = float(distances.max())
    assignments = np.zeros(len(points), np.int64)
    for centre in range(1, max_centres):
        is_uncovered = distances > radius / SCALE_BASE
        if not is_uncovered.any():
            break
        centre_distances = np.linalg.norm(
            points - points[is_uncovered.argmax()], axis=1
        )
        assignments[centre_distances < distances] = centre
        np.minimum(distances, centre_distances, out=distances)
    return radius, assignments
