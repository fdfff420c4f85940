"""Test the conversation trie and centroid rollup against brute-force references. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.llm import centroids
from coilwatch.llm.prefix_trie import build_trie
from coilwatch.operators import ordered
from coilwatch.storage.scratch import Workspace
from tests.compare import assert_same, rows
from tests.llm.made_up import with_clashing_columns

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns_frame(spark, turns: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in turns], SCHEMA
    )
    return spark.createDataFrame(with_clashing_columns(table)).repartition(3)


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[dict]:
    ids_by_path = defaultdict(list)
    children_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    nodes = []
    for path in sorted(ids_by_path, key=len, reverse=True):
        ids, children = ids_by_path[path], children_by_path[path]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        node = {
            "conv_id": ids[0],
            "depth": len(path),
            "parent_conv_id": ids_by_path[path[:-1]][0] if path else None,
        }
        node |= {
            "n_convs": len(ids),
            "n_children": len(children),
            "n_leaves": sum(n["n_leaves"] for n in children) or 1,
        }
        node["saved_tokens"] = sum(n["saved_tokens"] for n in children) + (
            len(ids) - 1
        ) * len(path and path[-1][1])
        nodes.append(
            node | {"ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest()}
        )
        children_by_path[path[:-1] if path else None].append(node)
    return nodes


def random_forest(
    n_nodes: int, backtrack_steps: list[int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return depths and subtree sizes in preorder, backtracking by one of `backtrack_steps` before each node."""
    rng = random.Random(seed)
    path = []
    depths = np.zeros(n_nodes, int)
    sizes = np.zeros(n_nodes, int)
    for node in range(n_nodes):
        path = [*path[: max(0, len(path) - rng.choice(backtrack_steps))], node]
        depths[node] = len(path) - 1
        sizes[path] += 1
    return depths, sizes


def test_trie_handles_skewed_prefix_duplicates_and_long_chain(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 100)
    rng = random.Random(0)
    texts = [None, "", "yes", "no 😀", "b"]
    chats = [
        [
            (rng.choice([None, "", "a"]), rng.choice(texts))
            for _ in range(rng.randrange(6))
        ]
        for _ in range(300)
    ]
    chain = [("user", "again")] * 400
    chats += [
        *150 * [[("system", "Be brief."), ("user", "Hello")]],
        chain[:120],
        chain,
        [*chain[:300], ("a", "b")],
    ]
    chats += [
        [("ab", "")],
        [("a", "b" * 1_000_000)],
        [("x", "1"), ("y", "2")],
        [("y", "2"), ("x", "1")],
    ]
    conversations = dict(zip(rng.sample(range(-50_000, 50_000), len(chats)), chats))
    turns = [
        (conv_id, 3 * i or None, *turn)
        for conv_id, chat in conversations.items()
        for i, turn in enumerate(chat)
    ]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, None]], "conv_id BIGINT"
    )
    result = build_trie(
        turns_frame(spark, [*turns, (None, 0, "a", "b")]), conv_ids_df, task_nodes=64
    )
    assert_same(result, build_reference_trie(conversations), "conv_id depth")


def test_tied_turns_sort_deterministically_and_duplicate_rows_count_as_turns(spark):
    tied_turns = [
        (1, 0, "a", "x"),
        (1, 0, "b", "y"),
        (2, 7, "b", "y"),
        (2, 7, "a", "x"),
        *2 * [(3, 0, "c", "z")],
    ]
    expected = build_reference_trie(
        {1: [("a", "x"), ("b", "y")], 2: [("a", "x"), ("b", "y")], 3: 2 * [("c", "z")]}
    )
    assert_same(build_trie(turns_frame(spark, tied_turns)), expected, "conv_id depth")


def test_empty_input_produces_no_nodes(spark):
    assert rows(build_trie(turns_frame(spark, []))) == []


@pytest.mark.parametrize("climbs", [[0], [0, 1], [0, 0, 1, 3], [1], [0, 0, 0, 50]])
def test_rollup_takes_logarithmic_steps_for_any_tree_shape(climbs):
    _, sizes = random_forest(2000, climbs, seed=1)
    values = np.random.default_rng(1).integers(-(2**40), 2**40, (2000, 2))
    totals, steps = centroids.decomposed_totals(sizes, values)
    np.testing.assert_array_equal(
        totals, [values[i : i + size].sum(axis=0) for i, size in enumerate(sizes)]
    )
    assert steps <= math.log2(sizes.max()) + 1


def test_subtree_totals_with_fully_distributed_decomposition(spark):
    depths, sizes = random_forest(90, [0, 0, 0, 1, 5], seed=2)
    nodes = np.arange(90)
    roots = np.maximum.accumulate(np.where(depths == 0, nodes, 0))
    columns = {
        "depth": depths,
        "size": sizes,
        "component": roots,
        "place": nodes - roots,
        "span": sizes[roots],
    }
    with Workspace(spark) as workspace:
        df = spark.createDataFrame(pa.table({"id": nodes} | columns))
        result = rows(
            centroids.subtree_totals(
                df, {"squares": "id * id"}, workspace, task_nodes=1
            )
        )
    assert {row["id"]: row["squares"] for row in result} == {
        i: (nodes[i:][: sizes[i]] ** 2).sum() for i in nodes
    }
