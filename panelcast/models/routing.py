"""Route each row of a block to its node in a decision tree.

Each bin value excludes some nodes, regardless of the row's other columns. With one bit per node,
ANDing one bitmask lookup per column bundle leaves only the bit of the row's node, at any depth.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import batched
from operator import and_
from typing import NamedTuple

import numpy as np

from panelcast.models.bundles import get_bundles

NODES_PER_LOOKUP = 64
# Above this many nodes, tree traversal is faster than bitmask lookups.
MOST_NODES_LOOKED_UP = 2 * NODES_PER_LOOKUP
# A node with less than this fraction of a block's rows uses row indices instead of a boolean mask.
LISTED_SHARE = 1 / 32


class TreeRules(NamedTuple):
    """A tree keyed by node ID. The root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.

    A split is a column index and the highest bin that goes left. Only leaves have an output.
    """

    splits: dict[int, tuple[int, int]]
    outputs: dict[int, float]


def _rows_by_node(
    bins: Sequence, row_mask: np.ndarray, rules: TreeRules, nodes: Iterable[int]
) -> dict[int, np.ndarray]:
    """Traverse the tree with the rows in ``row_mask`` and return the row indices for each node."""
    node_rows = dict.fromkeys(nodes, np.arange(0))
    get_bins = cache(bins.__getitem__)
    path_nodes = {
        node >> shift for node in node_rows for shift in range(node.bit_length())
    }
    stack = [(1, row_mask)]
    while stack:
        node, rows = stack.pop()
        split = rules.splits.get(node)
        if rows.dtype == bool and not (
            split and np.count_nonzero(rows) > LISTED_SHARE * len(rows)
        ):
            rows = np.flatnonzero(rows)
        if not split:
            node_rows[node] = rows
        elif len(rows):
            column, split_bin = split
            if rows.dtype == bool:
                left = rows & (get_bins(column) <= split_bin)
                children = left, rows ^ left
            else:
                goes_left = get_bins(column).take(rows) <= split_bin
                children = rows.compress(goes_left), rows.compress(~goes_left)
            stack += [
                child
                for child in enumerate(children, 2 * node)
                if child[0] in path_nodes
            ]
    return node_rows


def _compute_node_bitmask(
    bins: Sequence, n_rows: int, rules: TreeRules, nodes: Sequence[int]
) -> np.ndarray:
    """Return a bitmask per row, where bit ``i`` is set if the row reaches ``nodes[i]``."""
    all_bits = 2 ** len(nodes) - 1
    dtype = np.min_scalar_type(all_bits)
    n_bins = max((split_bin for _, split_bin in rules.splits.values()), default=0) + 2
    bin_masks = defaultdict(lambda: np.full(n_bins, all_bits, dtype))
    for node_idx, node in enumerate(nodes):
        while node > 1:
            node, goes_right = divmod(node, 2)
            column, split_bin = rules.splits[node]
            excluded_bins = (
                slice(split_bin + 1) if goes_right else slice(split_bin + 1, None)
            )
            bin_masks[column][excluded_bins] &= all_bits ^ (1 << node_idx)
    bitmask = np.full(n_rows, all_bits, dtype)
    for columns, codes, table in get_bundles(bins):
        decoded = zip(columns, [np.arange(n_bins)] if table is None else table)
        if code_masks := [
            bin_masks[col].take(col_bins, mode="clip")
            for col, col_bins in decoded
            if col in bin_masks
        ]:
            bitmask &= reduce(and_, code_masks).take(codes, mode="clip")
    return bitmask


def route_to_nodes(
    bins: Sequence, n_rows: int, rules: TreeRules, nodes: Sequence[int]
) -> np.ndarray:
    """Return each row's index into the unsplit ``nodes``, or ``len(nodes)`` if it reaches none."""
    dtype = np.min_scalar_type(len(nodes))
    if len(nodes) > MOST_NODES_LOOKED_UP:
        node_indices = np.full(n_rows, len(nodes), dtype)
        node_rows = _rows_by_node(bins, np.ones(n_rows, bool), rules, nodes)
        for node_idx, rows in enumerate(node_rows.values()):
            node_indices[rows] = node_idx
        return node_indices
    node_indices = np.zeros(n_rows, dtype)
    unassigned = np.ones(n_rows, bool)
    for node_batch in batched(nodes, NODES_PER_LOOKUP):
        bitmask = _compute_node_bitmask(bins, n_rows, rules, node_batch)
        node_indices += unassigned * np.bitwise_count(
            (bitmask - 1) & (2 ** len(node_batch) - 1)
        )
        unassigned &= bitmask == 0
    return node_indices
