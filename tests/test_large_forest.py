"""Tests for table-backed forests, with limits lowered so that small inputs exercise every training step."""

import numpy as np
import pyarrow as pa
import pytest
from coilwatch.models.forest_splits import SplitRule
from coilwatch.models.sharded_forest import ShardedForest

pytestmark = pytest.mark.models


def collect_sorted_nodes(model: ShardedForest) -> pa.Table:
    return model.nodes.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])


@pytest.mark.parametrize("class_weights", [[], [0.5, 1, 4]])
def test_subtree_nodes_have_best_split_and_weighted_mean(class_weights):
    rng = np.random.default_rng(0)
    rule = SplitRule(4, 9, 2, 5, 3, np.array(class_weights))
    rows = np.zeros(300, [("label", "f8"), ("weight", "u1"), ("codes", "u1", (4,))])
    rows["label"], rows["weight"] = rng.integers(0, 3, 300), rng.integers(1, 4, 300)
    rows["codes"], root = rng.integers(0, 9, (300, 4)), rule.new_nodes(1, rng)
    root["is_open"] = True
    nodes = rule.finish(root, rows, np.zeros(300, int), rng)

    def mean_and_impurity(node_rows: np.ndarray) -> tuple[np.ndarray, float]:
        labels = node_rows["label"].astype(int)
        values = np.eye(3)[labels] if class_weights else labels[:, None]
        weights = node_rows["weight"] * (
            rule.class_weights[labels] if class_weights else 1.0
        )
        mean = np.average(values, axis=0, weights=weights)
        return mean, weights @ ((values - mean) ** 2).sum(axis=1)

    def split_rows(
        node_rows: np.ndarray, feature: int, threshold: int
    ) -> list[np.ndarray]:
        return [
            node_rows[(node_rows["codes"][:, feature] > threshold) == is_right]
            for is_right in (False, True)
        ]

    rows_by_node = {0: rows}
    for node_id, node in enumerate(nodes):
        mean, impurity = mean_and_impurity(node_rows := rows_by_node[node_id])
        assert node["rows"] == node_rows["weight"].sum() >= 3 and node[
            "value"
        ] == pytest.approx(mean)
        splits = [
            split_rows(node_rows, feature, threshold)
            for feature in node["tried"]
            for threshold in range(9)
            if node["depth"] < 5
        ]
        splits = [
            split
            for split in splits
            if min(child["weight"].sum() for child in split) >= 3
        ]
        best_gain = max(
            (
                impurity - sum(mean_and_impurity(child)[1] for child in split)
                for split in splits
            ),
            default=0,
        )
        assert node["gain"] == pytest.approx(best_gain, abs=1e-6)
        if node["child"]:
            rows_by_node.update(
                enumerate(
                    split_rows(node_rows, node["feature"], node["cut"]), node["child"]
                )
            )
    assert nodes["depth"].max() == 5


@pytest.mark.parametrize("class_weights", [[], [0.5, 1, 4]])
def test_large_inputs_aggregate_features_in_pairs_with_identical_histograms(
    class_weights, monkeypatch
):
    rng = np.random.default_rng(0)
    rule = SplitRule(5, 20, 5, 5, 1, np.array(class_weights))
    columns = rng.integers(0, 20, (5, 4000), np.uint8)
    labels = rng.integers(0, 3, 4000).astype(float)
    weights = rng.integers(1, 4, 4000, np.uint8)
    targets = rule.targets(labels, weights.astype(float), 0.0, 2.0)
    expected = [
        rule.tally(codes, 20, targets, weights.astype(float)) for codes in columns
    ]
    calls, original_tally = [], SplitRule.tally
    monkeypatch.setattr(
        SplitRule, "tally", lambda *args: calls.append(1) or original_tally(*args)
    )
    np.testing.assert_array_equal(
        rule.histograms(list(columns), labels, weights, 0.0, 2.0), expected
    )
    assert len(calls) == 3
