"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that start with the same repeated string form an interval of the suffix array, and these
longest common prefix (LCP) intervals nest as a tree. Their strings are right-maximal: they cannot
be extended to the right without losing an occurrence. A string is also left-maximal if its
occurrences are not all preceded by the same symbol.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from panelcast.llm.arrays import sizes_to_offsets, find_run_offsets

ROOT = 0


def enhanced_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which compares each suffix with the previous one.

    The last symbol must be a unique sentinel. Uses prefix doubling, re-sorting only the suffixes
    whose ranks are still tied.
    """
    ranks_by_level = [symbols.astype(np.int64)]
    alphabet_size = int(symbols.max()) + 1
    while alphabet_size**2 < 2**63:
        ranks_by_level.append(
            ranks_by_level[-1] * alphabet_size
            + np.roll(ranks_by_level[-1], -(1 << len(ranks_by_level) - 1))
        )
        alphabet_size = max(alphabet_size**2, 2)

    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    suffixes = sa_indices = np.arange(size)
    keys = ranks_by_level.pop()
    while len(suffixes):
        sort_order = np.argsort(keys)
        suffix_array[sa_indices] = suffixes = suffixes[sort_order]
        run_offsets = find_run_offsets(keys[sort_order])
        run_sizes = np.diff(run_offsets)
        ranks[suffixes] = new_ranks = np.repeat(sa_indices[run_offsets[:-1]], run_sizes)
        is_tied = np.repeat(run_sizes > 1, run_sizes)
        suffixes = suffixes[is_tied]
        sa_indices = sa_indices[is_tied]
        keys = new_ranks[is_tied] * size + ranks[suffixes + (1 << len(ranks_by_level))]
        ranks_by_level.append(ranks.copy())

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level in reversed(range(len(ranks_by_level) - 1)):
        step = (ranks_by_level[level][left] == ranks_by_level[level][right]).astype(
            np.int64
        ) << level
        left += step
        right += step
    return suffix_array, np.append(0, left - suffix_array[:-1])


def _build_lcp_intervals(
    run_starts: list[int], lcp_values: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the LCP interval tree with a single stack, from the indices where the LCP changes.

    Returns one (length, low, high, parent) row per interval, and the deepest open interval after
    each change.
    """
    intervals = [[0, 0, 1, ROOT]]
    deepest_intervals = []
    stack = [ROOT]
    top = intervals[ROOT]
    for index, lcp in zip(run_starts, lcp_values):
        last_closed = None
        while lcp < top[0]:
            last_closed = top
            stack.pop()
            last_closed[2:] = index, stack[-1]
            top = intervals[stack[-1]]
        if lcp > top[0]:
            stack.append(len(intervals))
            top = [lcp, last_closed[1] if last_closed else index - 1, 0, ROOT]
            intervals.append(top)
            if last_closed:
                last_closed[3] = stack[-1]
        deepest_intervals.append(stack[-1])
    return np.array(intervals), np.array(deepest_intervals, np.int64)


@dataclass(frozen=True)
class RepeatTree:
    """A tree of repeats of a minimum length, each a child of its longest repeated prefix.

    Repeat ``r`` has length ``lengths[r]`` and occurs at ``positions[lows[r]:highs[r]]``. ``longest``
    holds the index of the longest repeat at each position. Node 0 is the root and has length 0.
    ``window_counts`` holds the occurrence count of the minimum-length window starting at each symbol.
    """

    positions: np.ndarray
    longest: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    parents: np.ndarray
    is_maximal: np.ndarray
    window_counts: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, min_length: int) -> Self:
        """Build the tree of all maximal repeats, pruning subtrees with no left-maximal repeat."""
        suffix_array, lcp = enhanced_suffix_array(symbols)
        lcp[lcp < min_length] = 0
        prev_symbols = symbols[suffix_array - 1]
        left_differs = np.append(False, prev_symbols[1:] != prev_symbols[:-1]) & (
            lcp > 0
        )
        subtree_ids = np.cumsum(lcp == 0)
        window_counts = np.empty_like(suffix_array)
        window_counts[suffix_array] = np.bincount(subtree_ids)[subtree_ids]
        is_left_diverse = np.bincount(subtree_ids, left_differs)[subtree_ids] > 0
        suffix_array = suffix_array[is_left_diverse]
        lcp = lcp[is_left_diverse]
        left_differs = left_differs[is_left_diverse]

        lcp = np.append(lcp, 0)
        run_offsets = find_run_offsets(lcp)
        intervals, deepest_intervals = _build_lcp_intervals(
            run_offsets[:-1].tolist(), lcp[run_offsets[:-1]].tolist()
        )
        lengths, lows, highs, parents = intervals.T
        interval_ids = np.repeat(deepest_intervals, np.diff(run_offsets))
        longest = np.where(lcp[:-1] >= lcp[1:], interval_ids[:-1], interval_ids[1:])
        cumulative_changes = sizes_to_offsets(np.append(left_differs, False))
        is_maximal = cumulative_changes[highs] > cumulative_changes[lows + 1]
        return cls(
            suffix_array,
            longest,
            lengths,
            lows,
            highs,
            parents,
            is_maximal,
            window_counts,
        )

    def distinctive(self, min_length: int) -> np.ndarray:
        """Return the maximal repeats containing a ``min_length`` window that occurs nowhere else."""
        repeats = np.flatnonzero(self.is_maximal)
        repeats = repeats[np.argsort(self.positions[self.lows[repeats]])]
        starts = self.positions[self.lows[repeats]]
        window_ranges = np.stack(
            (starts, starts + self.lengths[repeats] - min_length + 1), axis=1
        )
        min_window_counts = np.minimum.reduceat(
            self.window_counts, window_ranges.ravel()
        )[::2]
        return repeats[min_window_counts == (self.highs - self.lows)[repeats]]

    def shared_with_smaller(self, labels: np.ndarray) -> np.ndarray:
        """Return the length of the longest maximal repeat shared with a smaller label, per position.

        Uses one bottom-up and one top-down tree traversal instead of enumerating the occurrences of
        all repeats, whose number is quadratic in periodic text.
        """
        min_labels = np.full(len(self.lengths), np.iinfo(np.int64).max)
        np.minimum.at(min_labels, self.longest, labels)
        min_labels = min_labels.tolist()
        parents = self.parents.tolist()
        top_down_order = np.argsort(self.lengths).tolist()
        for repeat in reversed(top_down_order):
            if min_labels[repeat] < min_labels[parents[repeat]]:
                min_labels[parents[repeat]] = min_labels[repeat]

        # Match lengths per repeat: for its later labels, and (via ancestors) for its smallest label.
        later_lengths = (self.lengths * self.is_maximal).tolist()
        first_lengths = [0] * len(parents)
        for repeat in top_down_order:
            parent = parents[repeat]
            later_lengths[repeat] = later_lengths[repeat] or later_lengths[parent]
            parent_has_smaller_label = min_labels[parent] < min_labels[repeat]
            first_lengths[repeat] = (
                later_lengths[parent]
                if parent_has_smaller_label
                else first_lengths[parent]
            )
        min_labels, later_lengths, first_lengths = np.array(
            [min_labels, later_lengths, first_lengths]
        )[:, self.longest]
        return np.where(labels > min_labels, later_lengths, first_lengths)
