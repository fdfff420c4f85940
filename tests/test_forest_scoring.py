"""Check tree traversal for a forest stored as a table."""

import numpy as np
import pytest
from coilwatch.models.row_sets import RowSets
from coilwatch.models.trees import Trees

pytestmark = pytest.mark.models


@pytest.mark.parametrize("large_share", [0, 0.9, 1])
def test_set_based_traversal_matches_row_wise_traversal(large_share):
    rng = np.random.default_rng(1)
    tree = Trees.single_leaves(np.zeros(1))
    for _ in range(14):
        leaves = np.flatnonzero(tree.children[:, 0] == np.arange(len(tree.feature)))
        leaves = leaves[-(3 * len(leaves) // 4 + 1) :]
        features = rng.integers(0, 30, len(leaves))
        thresholds = rng.integers(0, 9, len(leaves))
        tree = tree.split(leaves, features, thresholds, np.zeros(2 * len(leaves)))
    binned_features = rng.integers(0, 10, (40_003, 30), np.uint8)
    frontier_nodes = tree.descend_top(
        RowSets(binned_features.T), rng.random(len(tree.feature)) < large_share
    )
    np.testing.assert_array_equal(
        tree.descend_one(binned_features, frontier_nodes),
        tree.descend(binned_features)[:, 0],
    )
