"""A kd-tree for incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np


class KdCells:
    """The 2^depth cells formed by recursively splitting points at the median of their highest-variance axis.

    The cells cover the entire space, so a tree fitted on a sample can assign a cell to any point.
    """

    def __init__(self, points: np.ndarray, depth: int):
        # Binary heap layout: node 1 is the root, and node n has children 2n and 2n + 1.
        self.depth = depth
        n_cells = 2**depth
        self._axes = np.zeros(n_cells, np.int64)
        self._cuts = np.full(n_cells, np.inf)
        lows, highs = (
            np.full((2 * n_cells, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        points_by_node = {1: points}
        for node in range(1, n_cells):
            subset = points_by_node.pop(node)
            children = slice(2 * node, 2 * node + 2)
            if len(subset):
                self._axes[node] = subset.var(axis=0).argmax()
                self._cuts[node] = np.median(subset[:, self._axes[node]])
            axis, split = self._axes[node], self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axis] = lows[2 * node + 1, axis] = split
        self._lows = lows[n_cells:]
        self._highs = highs[n_cells:]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        row_indices = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[row_indices, self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes - 2**self.depth

    def squared_gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from the point to each cell."""
        axis_distances = np.maximum(
            np.maximum(self._lows - point, point - self._highs), 0
        )
        return np.einsum("ij,ij->i", axis_distances, axis_distances)


class KdTree:
    """A kd-tree that stores points grouped by cell. `order` maps storage indices to input indices."""

    def __init__(self, points: np.ndarray, leaf_size: int = 32):
        self._cells = KdCells(
            points, depth=(len(points) // (2 * leaf_size)).bit_length()
        )
        leaf_ids = self._cells.cell_of(points)
        self.order = np.argsort(leaf_ids, kind="stable")
        self._points = points[self.order]
        self._squared_norms = np.einsum("ij,ij->i", self._points, self._points)
        self._sizes = np.bincount(leaf_ids, minlength=2**self._cells.depth)

    def neighbours(
        self, point: np.ndarray, max_sq_distance: float = np.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of storage indices and squared distances up to `max_sq_distance`, nearest first.

        Ties are never split across batches. Leaves are visited nearest first, and a point is yielded
        once no unvisited leaf can contain a closer one. Without a distance limit, the required leaves
        aren't known in advance, so only a few are visited at a time.
        """
        leaf_distances = self._cells.squared_gaps(point)
        leaves = np.argsort(leaf_distances)[
            : np.count_nonzero(leaf_distances <= max_sq_distance)
        ]
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaves):
            leaf_batch = (
                leaves[n_visited : 8 * n_visited + 16]
                if max_sq_distance == np.inf
                else leaves
            )
            n_visited += len(leaf_batch)
            leaf_mask = np.zeros(len(leaf_distances), bool)
            leaf_mask[leaf_batch] = True
            new_indices = np.flatnonzero(leaf_mask.repeat(self._sizes))
            cross_terms = np.einsum(
                "ij,j->i", self._points.take(new_indices, axis=0), -2 * point
            )
            indices = np.concatenate([indices, new_indices])
            distances = np.concatenate(
                [
                    distances,
                    self._squared_norms[new_indices] + cross_terms + point @ point,
                ]
            )
            is_ready = (
                distances < leaf_distances[leaves[n_visited]]
                if n_visited < len(leaves)
                else distances <= max_sq_distance
            )
            if len(ready := np.flatnonzero(is_ready)):
                ready = ready[np.argsort(distances[ready])]
                yield indices[ready], distances[ready]
                indices = indices[~is_ready]
                distances = distances[~is_ready]
