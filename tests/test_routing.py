"""Tests that lookup-based routing of rows to nodes matches a plain tree traversal."""

import numpy as np
import pytest

from panelcast.models import routing
from panelcast.models.bundles import BundledBins
from tests.test_bundled_bins import make_feature_columns


@pytest.mark.parametrize("hold", [list, BundledBins])
@pytest.mark.parametrize("step", [1, 3])
@pytest.mark.parametrize("depth", [0, 1, 3, 6, 7, 8])
def test_routing_matches_tree_traversal(monkeypatch, depth, step, hold):
    columns = make_feature_columns(2000)
    rng = np.random.default_rng(depth)
    split_features = enumerate(
        rng.integers(0, len(columns), 2**depth - 1).tolist(), start=1
    )
    splits = {
        node: (idx, int(rng.choice(columns[idx]))) for node, idx in split_features
    }
    nodes = list(range(2**depth, 2 ** (depth + 1), step))[::-1]
    if len(nodes) <= routing.MOST_NODES_LOOKED_UP:
        monkeypatch.delattr(routing, "_rows_by_node")

    def traverse(row: tuple) -> int:
        node = 1
        while node in splits:
            node = 2 * node + int(row[splits[node][0]] > splits[node][1])
        return nodes.index(node) if node in nodes else len(nodes)

    node_indices = routing.route_to_nodes(
        hold(columns), 2000, routing.TreeRules(splits, {}), nodes
    )
    assert node_indices.tolist() == [traverse(row) for row in zip(*columns)]
