"""Tests for binning boolean and other low-cardinality columns."""

import numpy as np
import pytest

from panelcast.models import blocks


@pytest.mark.parametrize("n_edges", [0, 1, 2, 11])
def test_bins_low_cardinality_column_without_binary_search(monkeypatch, n_edges):
    edges = np.arange(n_edges) + 0.5
    values = np.array([*np.arange(-1, 13, 0.25), np.nan, np.inf, -np.inf])
    expected = np.searchsorted(edges, values)
    monkeypatch.delattr(np, "searchsorted")
    assert blocks._bin_values(values, edges).tolist() == expected.tolist()
