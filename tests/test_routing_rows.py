"""Tests for routing examples to nodes during tree training."""

import numpy as np
import pytest

from quotemill.forests import histograms
from quotemill.forests.binning import BinnedPartition


@pytest.mark.parametrize("depth", [0, 3, 7, 9])
def test_vectorized_routing_of_sampled_rows_matches_tree_traversal(monkeypatch, depth):
    monkeypatch.setattr(histograms, "_BYTE_STEP_ROWS", 64)
    rng = np.random.default_rng(depth)
    first_leaf = 2**depth - 1
    bins = rng.integers(0, 8, (5, 500), np.uint8)
    sample_counts = rng.poisson(1, 500)
    nodes = histograms._make_leaves(0, 2 * first_leaf + 1)
    is_summed = np.arange(first_leaf + 1) % 3 != 1
    nodes["feature"][:first_leaf], nodes["cut"][:first_leaf] = rng.integers(
        0, 5, first_leaf
    ), rng.integers(0, 7, first_leaf)
    nodes["left"][:first_leaf] = 2 * np.arange(first_leaf) + 1

    expected = []
    for row in np.flatnonzero(sample_counts):
        node = 0
        while node < first_leaf:
            node = nodes["left"][node] + (
                bins[nodes["feature"][node], row] > nodes["cut"][node]
            )
        if is_summed[node - first_leaf]:
            expected.append((row, node - first_leaf))
    tree = histograms._PartialTree(
        nodes, first_leaf, is_summed, is_summed, np.zeros(first_leaf + 1)
    )
    assert (
        list(
            zip(
                *histograms._route_rows_to_nodes(
                    BinnedPartition(0, bins, np.zeros(500), [sample_counts]),
                    sample_counts,
                    tree,
                    depth,
                )
            )
        )
        == expected
    )
