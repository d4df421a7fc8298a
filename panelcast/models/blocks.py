"""Cached blocks of binned training examples, and the Spark passes that tree training runs on them.

Each row takes 20 to 40 bytes with no per-row object, so a large history fits in executor memory.
Tasks aggregate their blocks by node, column and bin, and return only those aggregates.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from math import ceil
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.models.bundles import BundledBins, get_bundles, downcast_unsigned
from panelcast.models.chunks import Batches, Chunks, rebatch, unpack
from panelcast.models.routing import TreeRules, route_to_nodes
from panelcast.operators.matrix import MatrixLayout
from panelcast.sources.workspace import checkpoint, ship_library_to_executors

# Large enough to give each week of the year and each common department its own bin.
HISTOGRAM_BINS = 256
# Approximate sample size for the quantiles used as bin edges. The edges then apply to all rows.
ROWS_FOR_EDGES = HISTOGRAM_BINS**2
# Values are first mapped to a uniform grid. Only cells containing an edge need a binary search.
GRID_CELLS = 64 * HISTOGRAM_BINS
# With this few edges (flags, types, months), direct comparison is faster than the grid lookup.
FEW_EDGES = 12
ROWS_PER_BLOCK = 100_000
# Above this row count, sums are regrouped for speed, which only affects floating-point rounding.
MANY_ROWS = 1_000_000
# Pre-aggregate runs of consecutive rows in the same bin when the mean run length exceeds this.
LONG_RUN = 12
# Every task adds overhead to every pass, so use one task per core, within these bounds.
FEWEST_TASKS = 8
MOST_ROWS_PER_TASK = 4_000_000
# Above this total size, partial histograms are reduced on the executors before being collected.
MOST_COLLECTED_BYTES = 32 * 1024**2
# Upper bound on the size of the temporary arrays allocated while aggregating one block.
WORKING_BYTES = 30 * 1024**2

_STORED_SCHEMA = "block BINARY, n_rows BIGINT"


class Block(NamedTuple):
    """A batch of rows with their columnar ``bins``, sales, predictions and subsample bitmasks.

    If ``fitted`` is None, the predictions have already been subtracted from ``sales``. If ``draws``
    is None, every tree trains on every row.
    """

    bins: Sequence[np.ndarray]
    sales: np.ndarray
    fitted: np.ndarray | None
    draws: np.ndarray | None = None

    def drawn(self, bit: int) -> np.ndarray:
        """Return a boolean mask of the rows sampled for the tree at position ``bit``."""
        if self.draws is None:
            return np.ones(len(self.sales), bool)
        return ((self.draws >> bit) & 1) != 0

    def residuals(self) -> np.ndarray:
        """Return sales minus the predictions of the trees applied so far."""
        return self.sales if self.fitted is None else self.sales - self.fitted


def _compute_column_edges(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that split a column into approximately equal-frequency bins.

    The sample is padded with zeros up to ``n_expected``. A larger sample may get a few extra bins.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 0.5:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(1.0 * counts, zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges, cum_counts = [], np.cumsum(counts).tolist()
    target = stride = n_expected / n_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints.tolist(), cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def find_bin_edges(
    examples: Chunks, layout: MatrixLayout, n_rows: int, seed: int
) -> list[np.ndarray]:
    """Estimate each column's inclusive upper bin edges. The last bin is unbounded."""
    fraction = min(ROWS_FOR_EDGES / n_rows, 1.0)
    n_bins = min(HISTOGRAM_BINS, n_rows)
    sample = (
        examples.sample(layout.features, fraction, seed)
        .select(*layout.columns())
        .toArrow()
    )
    return [
        _compute_column_edges(column.to_numpy(), fraction * n_rows, n_bins)
        for column in sample.columns
    ]


@np.errstate(all="ignore")
def _bin_values(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of edges below it."""
    if len(edges) <= FEW_EDGES:
        bins = np.full(len(values), len(edges), np.uint8)
        for edge in edges:
            bins -= (values <= edge).view(np.uint8)
        return bins
    scale = GRID_CELLS / (edges[-1] - edges[0]) if len(edges) else 0
    if not 0 < scale < np.inf:
        return np.searchsorted(edges, values).astype(np.min_scalar_type(len(edges)))
    value_cells, edge_cells = (
        np.fmax(np.fmin((x - edges[0]) * scale, GRID_CELLS), 0).astype(np.intp)
        for x in (values, edges)
    )
    edges_per_cell = np.bincount(edge_cells, minlength=GRID_CELLS + 1)
    bins = downcast_unsigned(np.append(0, edges_per_cell.cumsum())).take(value_cells)
    ambiguous_idx = np.flatnonzero((edges_per_cell > 0).take(value_cells))
    bins[ambiguous_idx] = np.searchsorted(edges, values[ambiguous_idx])
    return bins


def _leaf_indices(block: Block, rules: TreeRules) -> np.ndarray:
    return route_to_nodes(block.bins, len(block.sales), rules, list(rules.outputs))


def with_trees(trees: Sequence[TreeRules], block: Block) -> Block:
    """Return the block with the predictions of completed trees subtracted from its residuals."""
    fitted = np.zeros(len(block.sales)) if block.fitted is None else block.fitted.copy()
    for rules in trees:
        fitted += np.array([*rules.outputs.values(), 0.0]).take(
            _leaf_indices(block, rules)
        )
    if block.fitted is None:
        return block._replace(sales=block.sales - fitted)
    return block._replace(fitted=fitted)


def _pack_blocks(
    edges: Sequence[np.ndarray],
    size: int,
    is_compact: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, size):
        sales, *columns = table.columns
        bins = [
            _bin_values(column.to_numpy(), col_edges)
            for column, col_edges in zip(columns, edges)
        ]
        block = Block(bins, sales.to_numpy(), np.zeros(len(table)))
        if is_compact:
            block = block._replace(bins=BundledBins(bins), fitted=None)
        yield pa.record_batch({"block": [pickle.dumps(block)], "n_rows": [len(table)]})


def _pack_sample_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        encoded = batch["draws"].to_numpy()
        block_ends = np.flatnonzero(encoded < 0) + 1
        *block_tails, remainder = np.split(np.maximum(encoded, ~encoded), block_ends)
        for tail in block_tails:
            masks = downcast_unsigned(np.concatenate([*buffer, tail]))
            buffer = []
            yield pa.record_batch({"draws": [pickle.dumps(masks)]})
        buffer.append(remainder)


def _attach_sample_masks(pair: tuple[Block, np.ndarray]) -> Block:
    block, masks = pair
    return block._replace(draws=masks)


def _unpickle_column(values: DataFrame) -> RDD:
    """Read a pickled column as an RDD of objects; ``values.rdd`` would serialize them again."""
    spark = values.sparkSession
    binary_ds = getattr(values._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return RDD(binary_ds.javaRDD(), spark.sparkContext, CPickleSerializer())


def store_blocks(
    examples: DataFrame, feature_array: Column, edges: Sequence, n_rows: int
) -> DataFrame:
    """Bin the examples and checkpoint them as blocks, preserving partitioning and row order."""
    ship_library_to_executors(examples.sparkSession)
    feature_cols = (feature_array[i].alias(f"column_{i}") for i in range(len(edges)))
    matrix_df = examples.select(F.col("weekly_sales").cast("double"), *feature_cols)
    pack = partial(_pack_blocks, edges, ROWS_PER_BLOCK, n_rows > MANY_ROWS)
    return checkpoint(matrix_df.mapInArrow(pack, _STORED_SCHEMA))


def _pack_chunks(layout: MatrixLayout, pack: Callable, chunks: Batches) -> Batches:
    def to_matrix_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sales = batch["weekly_sales"].cast(pa.float64(), safe=False)
        return pa.record_batch(
            [sales, *layout.arrays(batch)], ["weekly_sales", *layout.names]
        )

    return pack(
        map(to_matrix_batch, unpack(["weekly_sales", *layout.features], chunks))
    )


def store_blocks_from_chunks(
    examples: Chunks, layout: MatrixLayout, edges: Sequence, n_rows: int
) -> DataFrame:
    """Like :func:`store_blocks`, but read chunks directly without converting them to Spark rows."""
    pack = partial(
        _pack_chunks,
        layout,
        partial(_pack_blocks, edges, ROWS_PER_BLOCK, n_rows > MANY_ROWS),
    )
    chunks_df = examples.columns(["weekly_sales", *layout.features])
    return checkpoint(chunks_df.mapInArrow(pack, _STORED_SCHEMA))


def read_blocks(blocks_df: DataFrame, draws: Column | None, n_rows: int) -> RDD:
    """Load the stored blocks, evaluating any subsample masks (``draws``) before coalescing.

    A mask depends only on a row's partition and position, so the block sizes are enough to
    generate the masks without reading the rows.
    """
    blocks = _unpickle_column(blocks_df.select("block"))
    if draws is not None:
        rows_df = blocks_df.select(
            F.explode(F.sequence("n_rows", F.lit(1))).alias("n_left")
        )
        # Mark the end of a block by inverting its last mask; an extra column would cost time per row.
        masks_df = rows_df.select(
            draws.bitwiseXOR(-(F.col("n_left") == 1).cast("int")).alias("draws")
        )
        blocks = blocks.zip(
            _unpickle_column(masks_df.mapInArrow(_pack_sample_masks, "draws BINARY"))
        )
    n_cores = blocks.context.defaultParallelism
    n_tasks = max(FEWEST_TASKS, n_cores * ceil(n_rows / (n_cores * MOST_ROWS_PER_TASK)))
    blocks = blocks.coalesce(n_tasks)
    return blocks if draws is None else blocks.map(_attach_sample_masks)


def build_block_rdd(
    examples: DataFrame,
    feature_array: Column,
    edges: Sequence,
    draws: Column | None,
    n_rows: int,
) -> RDD:
    """Convert the examples to an RDD of blocks that can be reused across passes."""
    return read_blocks(
        store_blocks(examples, feature_array, edges, n_rows), draws, n_rows
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after every task.

    Scanning them takes longer than a short pass, and a fit runs hundreds of passes. Allocating and
    freeing one large array also makes the C allocator retain working memory between blocks.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()
        np.empty(WORKING_BYTES, np.uint8)


def _scatter_add(
    totals: Sequence[np.ndarray], indices: np.ndarray, updates: Sequence[np.ndarray]
) -> None:
    for total, update in zip(totals, updates):
        np.add.at(total, indices, update)


def _take_rows(values: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    return values if indices is None else values.take(indices)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _build_histograms(
    rules: TreeRules,
    nodes: Sequence[int],
    widths: list[int],
    scale: int,
    bit: int,
    blocks: Iterable,
) -> Iterator[tuple[int, np.ndarray]]:
    def init_accumulators(width: int) -> tuple[np.ndarray, np.ndarray]:
        # Pack the count and sum into one complex number so a single pass accumulates both.
        return np.zeros(len(nodes) * width, complex), np.zeros(len(nodes) * width)

    def to_flat_index(node_idx: np.ndarray, width: int, bins: np.ndarray) -> np.ndarray:
        if len(nodes) == 1:
            return bins.astype(np.intp)
        dtype = np.min_scalar_type(len(nodes) * width)
        return (node_idx.astype(dtype) * dtype.type(width) + bins).astype(np.intp)

    _freeze_worker_gc()
    totals = [init_accumulators(width) for width in widths]
    for block in blocks:
        is_full_block = len(block.sales) >= ROWS_PER_BLOCK
        assignments = route_to_nodes(block.bins, len(block.sales), rules, nodes)
        is_selected = (assignments < len(nodes)) & block.drawn(bit)
        row_idx = None if is_selected.all() else np.flatnonzero(is_selected)
        row_node_idx = _take_rows(assignments, row_idx)
        is_node_start = _is_run_start(row_node_idx)
        target = scale * _take_rows(block.residuals(), row_idx)
        count_and_sum = np.ones(len(target), complex)
        squared = (target * target).view(float)
        count_and_sum.imag = target
        for bundle in get_bundles(block.bins):
            node_idx, codes, stats = (
                row_node_idx,
                _take_rows(bundle.codes, row_idx),
                (count_and_sum, squared),
            )
            is_run_start = is_node_start | _is_run_start(codes)
            if is_full_block and LONG_RUN * np.count_nonzero(is_run_start) < len(
                target
            ):
                run_starts = np.flatnonzero(is_run_start)
                stats = [np.add.reduceat(stat, run_starts) for stat in stats]
                node_idx, codes = node_idx[run_starts], codes[run_starts]
            if bundle.table is not None:
                code_totals = init_accumulators(n_codes := bundle.table.shape[1])
                _scatter_add(
                    code_totals, to_flat_index(node_idx, n_codes, codes), stats
                )
                nonempty_idx = np.flatnonzero(code_totals[0].real > 0)
                stats = [stat.take(nonempty_idx) for stat in code_totals]
                node_idx, codes = np.divmod(nonempty_idx, n_codes)
            for column in bundle.columns:
                bins = bundle.decode(column, codes)
                _scatter_add(
                    totals[column], to_flat_index(node_idx, widths[column], bins), stats
                )
    sums, squares = (
        np.hstack([x.reshape(len(nodes), -1) for x in arrays])
        for arrays in zip(*totals)
    )
    return zip(nodes, np.stack([sums.real, sums.imag, squares], axis=1))


def histograms(
    blocks: RDD,
    widths: Sequence[int],
    scale: int,
    bit: int,
    rules: TreeRules,
    nodes: Sequence[int],
) -> dict[int, np.ndarray]:
    """Compute the count, sum and sum of squares of ``scale * residual`` per node and bin.

    The bins of all columns are concatenated, and ``widths`` gives each column's bin count. Only
    rows with ``bit`` set in their subsample mask are included.
    """
    partials_rdd = blocks.mapPartitions(
        partial(_build_histograms, rules, nodes, widths, scale, bit)
    )
    n_bytes = blocks.getNumPartitions() * len(nodes) * np.zeros((3, sum(widths))).nbytes
    if n_bytes > MOST_COLLECTED_BYTES:
        partials_rdd = partials_rdd.reduceByKey(
            add, min(len(nodes), blocks.context.defaultParallelism)
        )
    totals = dict.fromkeys(nodes, 0)
    for node, histogram in partials_rdd.collect():
        totals[node] = totals[node] + histogram
    return totals


def _sum_over_blocks(
    blocks: RDD, map_func: Callable[[Block], np.ndarray]
) -> np.ndarray:
    return blocks.map(map_func).treeReduce(add)


def _squared_errors(trees: Sequence[TreeRules], block: Block) -> np.ndarray:
    sums = [len(block.sales)]
    for rules in trees:
        block = with_trees([rules], block)
        sums.append(np.square(block.residuals()).sum())
    return np.array(sums)


def errors_by_tree_count(
    blocks: RDD, trees: Sequence[TreeRules]
) -> tuple[int, list[float]]:
    """Return the row count and the RMSE after each boosting iteration."""
    sums = _sum_over_blocks(blocks, partial(_squared_errors, trees))
    return int(sums[0]), np.sqrt(sums[1:] / sums[0]).tolist()


def _leaf_counts(trees: Sequence[TreeRules], block: Block) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_leaf_indices(block, rules), minlength=len(rules.outputs))
            for rules in trees
        ]
    )


def count_leaf_rows(blocks: RDD, trees: Sequence[TreeRules]) -> list[int]:
    """Count the rows in each leaf, ordered by tree and then by the tree's ``outputs``."""
    return _sum_over_blocks(blocks, partial(_leaf_counts, trees)).tolist()
