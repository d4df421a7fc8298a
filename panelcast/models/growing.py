"""Level-wise growth of boosted trees, with one Spark pass over the cached blocks per level."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice

import numpy as np
from pyspark import StorageLevel

from panelcast.models.blocks import (
    MANY_ROWS,
    ROWS_PER_BLOCK,
    TreeRules,
    histograms,
    with_trees,
)
from panelcast.models.draws import sample_node_columns, row_sample_mask
from panelcast.models.parameters import TreeParameters
from panelcast.models.training_data import TrainingSet

# Wider levels are split into several passes to bound each task's histogram memory.
PARENTS_PER_PASS = 256


def variance(sums: np.ndarray) -> np.ndarray:
    """Compute the variance from a count, sum and sum of squares; 0 if there are no rows."""
    count = np.maximum(sums[0], 1)
    total = sums[1]
    squares = sums[2]
    return (squares - total * total / count) / count


@dataclass
class Node:
    """A tree node. ``sums`` holds the count, sum and sum of squares of its rows' targets."""

    number: int
    sums: np.ndarray | None = None
    split: tuple[int, int] | None = None
    gain: float = -1.0
    children: Sequence["Node"] = ()

    @property
    def mean(self) -> float:
        """The node's prediction, or 0 if no rows were sampled."""
        return float(self.sums[1] / max(self.sums[0], 1))

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def rules(self, weight: float = 1.0) -> TreeRules:
        """Convert the current tree to the :class:`TreeRules` that executors apply."""
        nodes = [node for node in self.walk() if node.sums is not None]
        return TreeRules(
            {node.number: node.split for node in nodes if node.children},
            {node.number: node.mean * weight for node in nodes if not node.children},
        )

    def divide(
        self, histogram: np.ndarray, widths: np.ndarray, columns: Sequence[int]
    ) -> None:
        """Apply the split among ``columns`` with the largest variance reduction, if positive."""
        columns = [column for column in columns if widths[column] > 1] or columns[:1]
        padded_histogram = np.zeros((3, len(widths), widths.max()))
        padded_histogram[:, np.arange(widths.max()) < widths[:, None]] = histogram
        left = padded_histogram[:, columns].cumsum(axis=2)
        right = left[:, :, -1:] - left
        if self.sums is None:
            self.sums = left[:, 0, 0] + right[:, 0, 0]
        n_rows = max(self.sums[0], 1)
        gains = variance(self.sums) - left[0] / n_rows * variance(left)
        gains -= right[0] / n_rows * variance(right)
        gains[(left[0] == 0) | (right[0] == 0)] = 0
        best_idx, best_bin = divmod(int(gains.argmax()), gains.shape[1])
        if gains[best_idx, best_bin] > 0:
            self.split, self.gain = (columns[best_idx], best_bin), float(
                gains[best_idx, best_bin]
            )
            self.children = [
                Node(2 * self.number + side, sums[:, best_idx, best_bin].copy())
                for side, sums in enumerate((left, right))
            ]

    def prune(self) -> None:
        """Remove splits whose two leaves have equal predictions, an artifact of rounding error."""
        for child in self.children:
            child.prune()
        leaf_means = [child.mean for child in self.children if not child.children]
        if len(leaf_means) == 2 and leaf_means[0] == leaf_means[1]:
            self.split, self.gain, self.children = None, -1.0, ()


def _select_nodes_to_aggregate(
    siblings: Sequence[Node], parent_histogram: np.ndarray | None
) -> Sequence[Node]:
    return (
        siblings
        if parent_histogram is None
        else [min(siblings, key=lambda node: node.sums[0])]
    )


def _subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    return np.where(parent[0] > child[0], parent - child, 0)


def _should_cache_histogram(node: Node, root: Node) -> bool:
    """Return whether to cache a node's histogram for its children.

    The thresholds bound the number of histograms cached per level.
    """
    if root.sums[0] > MANY_ROWS and node.number < 2 * PARENTS_PER_PASS:
        return True
    return node.sums[0] > max(ROWS_PER_BLOCK, root.sums[0] / PARENTS_PER_PASS)


def _grow_tree(
    compute_histograms: Callable,
    widths: np.ndarray,
    max_depth: int,
    draws: Iterator,
    pool: ThreadPoolExecutor,
) -> Node:
    """Grow one tree level by level, using histogram subtraction for large nodes.

    Only the smaller child of a large node is aggregated; its sibling's histogram is derived from
    the parent's. ``pool`` samples the nodes' columns while the executors build the histograms.
    """
    root = Node(1)
    level = [([root], None)]
    for _ in range(max_depth):
        rules, next_level = root.rules(), []
        for sibling_groups in batched(level, PARENTS_PER_PASS):
            subsets_future = pool.submit(
                list, islice(draws, sum(len(nodes) for nodes, _ in sibling_groups))
            )
            node_histograms = compute_histograms(
                rules,
                [
                    node.number
                    for group in sibling_groups
                    for node in _select_nodes_to_aggregate(*group)
                ],
            )
            column_subsets = iter(subsets_future.result())
            for siblings, parent_histogram in sibling_groups:
                for node in siblings:
                    if (histogram := node_histograms.get(node.number)) is None:
                        histogram = _subtract_histogram(
                            parent_histogram, node_histograms[node.number ^ 1]
                        )
                    node.divide(histogram, widths, next(column_subsets))
                    impure_children = [
                        child
                        for child in node.children
                        if abs(variance(child.sums)) >= np.spacing(1)
                    ]
                    should_cache = len(
                        impure_children
                    ) == 2 and _should_cache_histogram(node, root)
                    if impure_children:
                        next_level.append(
                            (impure_children[::-1], histogram if should_cache else None)
                        )
        level = next_level[::-1]
    root.prune()
    return root


def tree_weight(tree_idx: int, parameters: TreeParameters) -> float:
    """Return a tree's weight in the ensemble.

    The first tree has no shrinkage. Later trees fit twice the residual at half the learning rate.
    """
    return parameters.learning_rate / 2 if tree_idx else 1.0


def grow_trees(
    training_set: TrainingSet,
    parameters: TreeParameters,
    seed: int,
    previous_trees: Sequence[Node],
    n_trees: int,
) -> list[Node]:
    """Reload the stored blocks and grow the next ``n_trees`` trees (at most 31)."""
    spark = training_set.examples.sparkSession
    tree_indices = range(len(previous_trees), len(previous_trees) + n_trees)
    widths = [len(col_edges) + 1 for col_edges in training_set.bin_edges(seed)]
    blocks = training_set.blocks(
        seed, row_sample_mask(tree_indices, parameters.subsample, seed)
    )
    pending_rules = [
        tree.rules(tree_weight(i, parameters)) for i, tree in enumerate(previous_trees)
    ]
    trees = []
    cached_rdds = []
    max_depth = parameters.depth_limit
    pool = ThreadPoolExecutor(1)
    try:
        for bit, tree_idx in enumerate(tree_indices):
            blocks = blocks.map(partial(with_trees, pending_rules))
            # Cache deserialized: serialized blocks would have to be decompressed on every pass.
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            compute_histograms = partial(
                histograms, blocks, widths, 2 if tree_idx else 1, bit
            )
            column_subsets = sample_node_columns(
                spark, len(widths), parameters.colsample_bytree, seed + tree_idx
            )
            trees.append(
                _grow_tree(
                    compute_histograms,
                    np.array(widths),
                    max_depth,
                    column_subsets,
                    pool,
                )
            )
            pending_rules = [trees[-1].rules(tree_weight(tree_idx, parameters))]
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        pool.shutdown()
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees
