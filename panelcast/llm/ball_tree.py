"""Exact maximum inner product search using a ball tree (Ram and Gray, KDD 2012).

Every point ``x`` in a node lies within radius ``R`` of the centroid ``c``, so its score for a query
``q`` is at most ``dot(q, c) + |q| R``. Vectors are sparse and non-negative. A dimension that is
zero in the centroid is zero in all of the node's points, so it is excluded from ``|q|``.

Upper bounds are floating-point numbers and always rounded up. Scores are exact integers.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from panelcast.llm.arrays import sizes_to_offsets, expand_ranges, offsets_to_row_indices

# Exceeds the relative rounding error of any sum of up to 2**31 non-negative terms.
BOUND_TOLERANCE = 2.0**-20

_CLOSED_SENTINEL = -1.0


class SparseRows(NamedTuple):
    """Sparse vectors of positive integers in CSR format, with ``bounds`` as the row offsets."""

    bounds: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = expand_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.dimensions[entries], self.values[entries]
        )


class SearchHits(NamedTuple):
    """Matching (query, point) pairs with their scores, and the total number of pairs scored."""

    queries: np.ndarray
    points: np.ndarray
    scores: np.ndarray
    n_scored: int


class _TreeLevel:
    """The nodes at one depth, each holding an equal-sized contiguous slice of ``order``.

    A cell is a (node, dimension) pair for which some point in the node is non-zero.
    """

    def __init__(
        self, points: SparseRows, n_dimensions: int, order: np.ndarray, depth: int
    ):
        self._order = order
        self._values = points.values.astype(float)
        self.rows = offsets_to_row_indices(points.bounds)
        self.bounds = len(order) * np.arange(2**depth + 1) >> depth
        self.node_of = np.empty_like(order)
        self.node_of[order] = offsets_to_row_indices(self.bounds)
        cell_keys = (
            2**depth + self.node_of[self.rows]
        ) * n_dimensions + points.dimensions
        self.cell_of, self.cells = pd.factorize(cell_keys)
        node_sizes = np.diff(self.bounds)[self.cells // n_dimensions - 2**depth]
        self.centroids = np.bincount(self.cell_of, self._values) / node_sizes
        self._node_of_cell = self.cells // n_dimensions - 2**depth
        self._squares = np.bincount(self.rows, self._values**2, len(order))
        self._from_centre = self._squared_distances(self.centroids)
        self.radii = np.sqrt(
            np.maximum.reduceat(self._from_centre[order], self.bounds[:-1])
        )

    def _squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its node's cell-indexed vector, rounded up."""
        dots = np.bincount(
            self.rows, self._values * vectors[self.cell_of], len(self._order)
        )
        sq_norms = np.bincount(self._node_of_cell, vectors**2, len(self.bounds) - 1)
        return (self._squares + sq_norms[self.node_of]) * (
            1 + BOUND_TOLERANCE
        ) - 2 * dots

    def _sorted_by(self, sort_key: np.ndarray) -> np.ndarray:
        return np.lexsort((sort_key, self.node_of))

    def _from_farthest(self, distances: np.ndarray) -> np.ndarray:
        is_pivot = np.zeros(len(self._order), bool)
        is_pivot[self._sorted_by(distances)[self.bounds[1:] - 1]] = True
        entries = np.flatnonzero(is_pivot[self.rows])
        pivots = np.zeros(len(self.cells))
        pivots[self.cell_of[entries]] = self._values[entries]
        return self._squared_distances(pivots)

    def next_order(self) -> np.ndarray:
        """Order each node's points by their projection onto the line between two distant pivots."""
        pivot_distances = self._from_farthest(self._from_centre)
        return self._sorted_by(pivot_distances - self._from_farthest(pivot_distances))


@dataclass(frozen=True)
class BallTree:
    """A balanced binary tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    ``cells`` maps a (node, dimension) key to its index in ``centroids``. For a leaf, the same index
    in ``posting_bounds`` locates the dimension's posting list, which identifies points by leaf slot.
    """

    n_dimensions: int
    cells: pd.Index
    centroids: np.ndarray
    radii: np.ndarray
    order: np.ndarray
    leaf_bounds: np.ndarray
    posting_bounds: np.ndarray
    posting_slots: np.ndarray
    posting_values: np.ndarray

    @classmethod
    def of(cls, points: SparseRows, n_dimensions: int, leaf_size: int) -> Self:
        """Build a tree by bisecting the points until no leaf has more than ``leaf_size``.

        Requires ``leaf_size >= 2`` and at least one non-zero point.
        """
        order = np.arange(len(points.bounds) - 1)
        cells = []
        centroids = []
        radii = [[0.0]]
        for depth in count():
            level = _TreeLevel(points, n_dimensions, order, depth)
            cells.append(level.cells)
            centroids.append(level.centroids)
            radii.append(level.radii)
            if len(order) <= leaf_size << depth:
                break
            order = level.next_order()

        slots = np.argsort(order) - level.bounds[level.node_of]
        posting_order = np.argsort(level.cell_of)
        n_postings = np.pad(np.bincount(level.cell_of), (sum(map(len, cells[:-1])), 0))
        return cls(
            n_dimensions,
            pd.Index(np.concatenate(cells)),
            np.concatenate(centroids),
            np.concatenate(radii),
            order,
            level.bounds,
            sizes_to_offsets(n_postings),
            slots[level.rows[posting_order]],
            points.values[posting_order],
        )

    def _shared(self, queries: SparseRows, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, value and cell of every dimension shared by a query and its node."""
        rows = offsets_to_row_indices(queries.bounds)
        cells = self.cells.get_indexer(
            nodes[rows] * self.n_dimensions + queries.dimensions
        )
        shared = np.flatnonzero(cells >= 0)
        return rows[shared], queries.values[shared], cells[shared]

    def upper_bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return, for each query, an upper bound on the score of any point in its node."""
        rows, values, cells = self._shared(queries, nodes)
        centroid_scores = np.bincount(rows, values * self.centroids[cells], len(nodes))
        query_norms = np.sqrt(np.bincount(rows, values.astype(float) ** 2, len(nodes)))
        return (centroid_scores + query_norms * self.radii[nodes]) * (
            1 + BOUND_TOLERANCE
        )

    def _leaf_scores(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return, for each query, the exact scores of the points in its leaf, indexed by slot."""
        rows, values, cells = self._shared(queries, nodes)
        sizes = self.posting_bounds[cells + 1] - self.posting_bounds[cells]
        postings = expand_ranges(self.posting_bounds[cells], sizes)
        width = np.diff(self.leaf_bounds).max()
        scores = np.zeros(len(nodes) * width, np.int64)
        flat_indices = np.repeat(rows * width, sizes) + self.posting_slots[postings]
        np.add.at(
            scores,
            flat_indices,
            np.repeat(values, sizes) * self.posting_values[postings],
        )
        return scores.reshape(len(nodes), width)

    def search(self, queries: SparseRows, top_scores: np.ndarray) -> SearchHits:
        """Return each query's top-k points with a positive score, including ties.

        ``top_scores`` has one row of k scores per query: those already found elsewhere, padded with
        zeros. The search is best-first: each query expands the node with the highest upper bound
        and stops when no bound reaches its k-th best score. All queries advance in lockstep.
        """
        n_leaves = len(self.leaf_bounds) - 1
        top_scores = top_scores.copy()
        active = np.arange(len(top_scores))
        thresholds = np.maximum(top_scores.min(axis=1), 1)
        frontier = np.full((len(top_scores), 2 * n_leaves), _CLOSED_SENTINEL)
        frontier[:, 1] = self.upper_bounds(queries, np.ones_like(active))
        hits, n_scored = [np.empty((3, 0), np.int64)], 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            meets_threshold = frontier[active, nodes] >= thresholds[active]
            active = active[meets_threshold]
            nodes = nodes[meets_threshold]
            frontier[active, nodes] = _CLOSED_SENTINEL

            query_ids = np.repeat(active[nodes < n_leaves], 2)
            children = (2 * nodes[nodes < n_leaves, None] + (0, 1)).ravel()
            frontier[query_ids, children] = self.upper_bounds(
                queries.take(query_ids), children
            )

            query_ids = active[nodes >= n_leaves]
            leaves = nodes[nodes >= n_leaves] - n_leaves
            scores = self._leaf_scores(queries.take(query_ids), leaves + n_leaves)
            top_scores[query_ids] = np.sort(np.hstack((top_scores[query_ids], scores)))[
                :, -top_scores.shape[1] :
            ]
            thresholds[query_ids] = np.maximum(top_scores[query_ids, 0], 1)
            rows, slots = np.nonzero(scores >= thresholds[query_ids, None])
            point_ids = self.order[self.leaf_bounds[leaves[rows]] + slots]
            hits.append(np.stack((query_ids[rows], point_ids, scores[rows, slots])))
            n_scored += np.diff(self.leaf_bounds)[leaves].sum()
        query_ids, _, scores = hits = np.hstack(hits)
        return SearchHits(*hits[:, scores >= thresholds[query_ids]], n_scored)
