"""Test the compact block encoding used for large sales histories."""

import pickle

import numpy as np
import pyarrow as pa

from panelcast.models import blocks
from panelcast.models.bundles import BundledBins


def make_feature_columns(n_rows: int) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    week = rng.integers(0, 156, n_rows)
    flags = rng.integers(0, 2, (5, n_rows))
    store = np.arange(n_rows) // 500
    covariate = rng.integers(0, 258, n_rows)
    return [
        store,
        store % 3,
        covariate,
        week // 52,
        week % 52 // 4,
        week % 52,
        week,
        *flags,
    ]


def pack_block(columns: list[np.ndarray], is_compact: bool) -> blocks.Block:
    sales = np.arange(len(columns[0])) % 17
    batch = pa.record_batch({str(i): 1.0 * x for i, x in enumerate([sales, *columns])})
    bin_edges = [np.arange(column.max()) + 0.5 for column in columns]
    (packed_batch,) = blocks._pack_blocks(bin_edges, len(sales), is_compact, [batch])
    return pickle.loads(packed_batch["block"][0].as_py())


def test_correlated_columns_are_bundled_losslessly():
    columns = make_feature_columns(20_000)
    bins = BundledBins(columns)
    assert np.array_equal(list(bins), columns) and len(bins) == len(columns)
    assert len(bins.bundles) == 4


def test_compact_block_halves_size_and_preserves_histograms():
    columns = make_feature_columns(blocks.ROWS_PER_BLOCK)
    plain_block = pack_block(columns, False)
    compact_block = pack_block(columns, True)
    assert len(pickle.dumps(compact_block)) < len(pickle.dumps(plain_block)) / 2

    previous_tree = blocks.TreeRules({1: (4, 5)}, {2: 3.0, 3: -2.0})
    current_tree = blocks.TreeRules({1: (2, 3), 2: (5, 20), 3: (1, 0), 4: (8, 0)}, {})
    n_bins = [column.max() + 1 for column in columns]
    nodes = [9, 5, 7]
    expected, actual = (
        dict(
            blocks._build_histograms(
                current_tree,
                nodes,
                n_bins,
                2,
                0,
                [blocks.with_trees([previous_tree], block)],
            )
        )
        for block in (plain_block, compact_block)
    )
    assert all(np.array_equal(actual[node], expected[node]) for node in nodes)
    node_mask = (columns[2] <= 3) & (columns[5] <= 20) & (columns[8] > 0)
    assert actual[9][0].sum() == len(columns) * node_mask.sum()
