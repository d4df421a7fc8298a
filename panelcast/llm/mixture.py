"""Nested deficit round-robin over token queues (after Shreedhar and Varghese, SIGCOMM 1995).

Each round fills one window. The queues are the leaves of a balanced binary tree, and every node
serves its two children in order. The left child adds its share of the node's capacity to its
deficit, takes as many whole tokens as the deficit covers, and carries the fraction to the next
round. The right child takes the remaining capacity, so every window is full.

A child's token count is therefore the floor of its cumulative credit, and its deficit is the
remainder. Both can be derived from the number of tokens scheduled. A task can thus resume the
schedule at any window with exactly the deficits a sequential pass would have produced, and for one
queue it needs only the node sizes on that queue's root-to-leaf path. The rounding error is under
one token per level, so a queue's running total deviates from its target by less than the tree depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from panelcast.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)


def _exact_mul_div(
    values: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Compute ``values * numerator // denominator`` exactly, even if the product overflows int64.

    A floating-point estimate is corrected using its remainder, which is small enough to stay exact
    when both products wrap around.
    """
    denominator = np.maximum(denominator, 1)
    estimate = (values * (numerator / denominator)).astype(np.int64)
    return estimate + (values * numerator - estimate * denominator) // denominator


class QueuePlacements(NamedTuple):
    """Locations of a batch of queues in the scheduling tree.

    The upper tree has one leaf per weighted queue and a final leaf for the pool of unweighted
    queues; ``leaves`` holds these leaf indices. The pool is a subtree in which each queue has a leaf
    rank and a row of ``routes``: the token count of each node on the path from the pool's root to
    that queue. A weighted queue has rank 0 and a route of all ones.
    """

    leaves: np.ndarray
    ranks: np.ndarray
    routes: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the placements at the given row indices."""
        return QueuePlacements(*(column[indices] for column in self))


class QueueSegments(NamedTuple):
    """Segments of the input ranges in ``rows``: ``lengths`` tokens from queue ``positions``."""

    rows: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def _descend_tree(
    sizes: Sequence[np.ndarray], leaf_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (parent size, child size, is right child) for each level from the root to the leaves."""
    for height, (parent_size, child_size) in zip(
        reversed(range(len(sizes) - 1)), pairwise(sizes)
    ):
        yield parent_size, child_size, leaf_indices >> height & 1


@dataclass(frozen=True)
class WeightedRoundRobin:
    """Round-robin schedule that drains queues of ``sizes`` tokens; the last queue is the pool.

    All other queues have positive ``weights``. A phase ends when one of them is exhausted, and its
    share is redistributed proportionally among the rest. The pool is scheduled in the last phase,
    in proportion to its queue sizes.
    """

    window: int
    sizes: Sequence[int]
    weights: Sequence[float]

    @cached_property
    def _sent(self) -> np.ndarray:
        """Prefix sums over leaves of the tokens sent by each phase boundary, including the end."""
        weighted_sizes = np.array(self.sizes[:-1], np.int64)
        drain_times = weighted_sizes / self.weights
        times = np.unique(np.append(drain_times, 0))[:, None]
        quotas = np.minimum(times * self.weights, weighted_sizes).astype(np.int64)
        sent = np.pad(
            np.where(times >= drain_times, weighted_sizes, quotas), ((0, 0), (1, 1))
        )
        return np.vstack((sent, [0, *self.sizes])).cumsum(axis=1)

    @cached_property
    def quota_bounds(self) -> np.ndarray:
        """Prefix sums over leaves of the tokens sent within each phase."""
        return np.diff(self._sent, axis=0)

    def _levels(
        self, placements: QueuePlacements, phases: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        def get_subtree_sizes(height: int) -> np.ndarray:
            low = placements.leaves >> height << height
            high = np.minimum(low + (1 << height), len(self.sizes))
            return self.quota_bounds[phases, high] - self.quota_bounds[phases, low]

        upper_sizes = [
            get_subtree_sizes(height)
            for height in range(len(self.weights).bit_length(), -1, -1)
        ]
        return [
            *_descend_tree(upper_sizes, placements.leaves),
            *_descend_tree(placements.routes.T, placements.ranks),
        ]

    def _sent_before(
        self, placements: QueuePlacements, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens sent before the given window by each queue and by all preceding queues."""
        phase_starts = self._sent[:, -1]
        n_scheduled = np.minimum(windows * self.window, phase_starts[-1])
        phases = np.searchsorted(phase_starts[:-1], n_scheduled, "right") - 1
        capacity = n_scheduled - phase_starts[phases]
        preceding = self._sent[phases, placements.leaves]
        prior_phase_tokens = self._sent[phases, placements.leaves + 1] - preceding
        for parent_size, child_size, is_right in self._levels(placements, phases):
            left_share = _exact_mul_div(
                capacity,
                np.where(is_right, parent_size - child_size, child_size),
                parent_size,
            )
            capacity = np.where(is_right, capacity - left_share, left_share)
            preceding = preceding + is_right * left_share
        return prior_phase_tokens + capacity, preceding

    def _windows_of(
        self, placements: QueuePlacements, positions: np.ndarray
    ) -> np.ndarray:
        """Return the window that holds each queue position; the inverse of ``_sent_before``."""
        phases = np.empty_like(positions)
        required = np.empty_like(positions)
        for leaf in np.unique(placements.leaves):
            mask = placements.leaves == leaf
            starts = self._sent[:, leaf + 1] - self._sent[:, leaf]
            phases[mask] = np.searchsorted(starts, positions[mask], "right") - 1
            required[mask] = positions[mask] - starts[phases[mask]] + 1
        for parent_size, child_size, is_right in reversed(
            self._levels(placements, phases)
        ):
            capacity = _exact_mul_div(
                np.where(is_right, required - 1, -required), parent_size, child_size
            )
            required = np.where(is_right, capacity + 1, -capacity)
        return (self._sent[phases, -1] + required - 1) // self.window

    def turns(
        self, placements: QueuePlacements, lows: np.ndarray, highs: np.ndarray
    ) -> QueueSegments:
        """Split each queue's token range ``[low, high)`` into one segment per window."""
        first_windows = self._windows_of(placements, lows)
        n_windows = self._windows_of(placements, highs - 1) - first_windows + 1
        n_steps = np.minimum(n_windows, highs - lows)
        rows, steps = offsets_to_row_indices(sizes_to_offsets(n_steps)), expand_ranges(
            np.zeros_like(lows), n_steps
        )
        windows = first_windows[rows] + steps
        # For sparse queues, which skip most rounds, step through tokens instead of windows.
        sparse = np.flatnonzero((n_windows > n_steps)[rows])
        windows[sparse] = self._windows_of(
            placements.take(rows[sparse]), lows[rows[sparse]] + steps[sparse]
        )
        distinct = find_run_offsets(rows, windows)[:-1]
        rows, windows = rows[distinct], windows[distinct]

        (sent_before, preceding), (sent_after, next_preceding) = (
            self._sent_before(placements.take(rows), windows + step) for step in (0, 1)
        )
        starts = np.maximum(sent_before, lows[rows])
        ends = np.minimum(sent_after, highs[rows])
        columns = (
            rows,
            starts,
            ends - starts,
            windows,
            next_preceding - preceding + starts - sent_before,
        )
        return QueueSegments(*(column[ends > starts] for column in columns))
