"""Compute subtree totals for a forest using centroid decomposition.

A component's centroid is the deepest node whose subtree contains more than half of the component. That subtree's total
is added to every node on the path from the centroid to the component's root, as these are exactly the nodes whose
subtrees contain it. The centroid is then removed, and the process repeats on the remainder above it and on each child
subtree. Each new component is at most half the size, so a million-node chain needs no more steps than a balanced tree.

Spark splits the trees, and keeps splitting any component that is too large for one task. The small components are then
batched into tasks, which decompose them locally with the same algorithm.

Nodes are numbered in depth-first order within their component, so a subtree is a contiguous range of positions. A
component's ID is its start offset in the concatenation of all components. A detached subtree moves to the end of its
former component's range.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.llm.corpus import restore_input_columns, nest_input_columns
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.joins import join_stored_groups
from coilwatch.storage.scratch import Workspace

TASK_NODES = 4096


def subtree_totals(
    nodes: DataFrame,
    values: Mapping[str, str],
    work: Workspace,
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """Add a column for each named integer expression in `values`, summed over the node and all its descendants.

    Each node must have `depth`, `place` (its depth-first position in its tree), `size` (the size of its subtree),
    `span` (the size of its tree) and `component` (the number of nodes in all preceding trees).
    """
    topology = {
        name: f"bigint({name})"
        for name in ("component", "span", "depth", "place", "size")
    }
    own_values = {f"own_{name}": f"bigint({sql})" for name, sql in values.items()}
    large = work.table(
        nest_input_columns(
            nodes,
            **topology,
            **own_values,
            **{f"total_{name}": "0L" for name in values},
        ),
        "components",
    )
    small = []
    while not small or large.count():
        components = work.table(
            _split_at_centroids(large, list(values), task_nodes, work), "components"
        )
        small.append(components.where(f"span <= {task_nodes}"))
        work.release(large)
        large = components.where(f"span > {task_nodes}")

    batches = with_columns(union_by_name(small), batch=f"component DIV {task_nodes}")
    totals = batches.groupBy("batch").applyInArrow(
        lambda batch: _decompose_locally(list(values), batch), batches.schema
    )
    return restore_input_columns(totals, **{name: f"total_{name}" for name in values})


def decomposed_totals(sizes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the subtree totals and step count for complete components in depth-first order. Runs on executors."""
    totals = np.zeros_like(values)
    nodes = np.arange(len(sizes))
    steps = 0
    while len(nodes):
        indices = np.arange(len(nodes))
        ends = indices + sizes
        is_root = indices >= np.maximum.accumulate(np.append(0, ends[:-1]))
        roots = np.flatnonzero(is_root)
        component = np.cumsum(is_root) - 1
        centroid = np.maximum.reduceat(
            np.where(2 * sizes > sizes[roots][component], indices, 0), roots
        )[component]
        is_cut = (centroid <= indices) & (indices < ends[centroid])
        on_path = (indices <= centroid) & (centroid < ends)
        totals[nodes[on_path]] += np.add.reduceat(
            values[nodes] * is_cut[:, None], roots
        )[component[on_path]]

        order = np.append(indices[~is_cut], indices[is_cut & ~on_path])
        nodes = nodes[order]
        sizes = (sizes - on_path * sizes[centroid])[order]
        steps = steps + 1
    return totals, steps


def _split_at_centroids(
    nodes: DataFrame, names: Sequence[str], bucket_size: int, work: Workspace
) -> DataFrame:
    """Split every component once. Each centroid becomes a singleton component whose value is its subtree's sum."""

    def join_summary(summary: DataFrame) -> DataFrame:
        return join_stored_groups(
            nodes, work.table(summary, "centroids"), ["component"], "place"
        )

    is_cut = "place BETWEEN cut_place AND cut_place + cut_size - 1"
    centroid_aggs = {
        "cut_place": "max(place)",
        "cut_size": "min(size)",
        "cut_depth": "max(depth)",
    }
    centroids = aggregate(
        nodes.where("2 * size > span"), ["component"], **centroid_aggs
    )
    sums = {f"cut_{name}": f"sum(own_{name})" for name in names}
    joined = join_summary(
        aggregate(
            join_summary(centroids).where(is_cut), ["component", *centroid_aggs], **sums
        )
    )

    on_path = "cut_place BETWEEN place AND place + size - 1"
    remaining = with_columns(
        joined.where(f"NOT ({is_cut})"),
        **{
            f"total_{name}": f"total_{name} + IF({on_path}, cut_{name}, 0)"
            for name in names
        },
        size=f"size - IF({on_path}, cut_size, 0)",
        place="place - IF(place > cut_place, cut_size, 0)",
        span="span - cut_size",
    )
    detached = with_columns(
        joined.where(is_cut),
        **{
            f"own_{name}": f"IF(place = cut_place, cut_{name}, own_{name})"
            for name in names
        },
        size="IF(place = cut_place, 1, size)",
        place="component + span - cut_size + place - cut_place",
        is_top="depth <= cut_depth + 1",
    )
    return remaining.select(*nodes.columns).union(
        _assign_components(detached, bucket_size).select(*nodes.columns)
    )


def _assign_components(nodes: DataFrame, bucket_size: int) -> DataFrame:
    """Assign each node to the component of the nearest root at or before it. `place` must be a global position.

    Each root is replicated to every position bucket that its subtree overlaps, so the window can partition by bucket.
    """
    buckets = f"sequence(place DIV {bucket_size}, IF(is_top, place + size - 1, place) DIV {bucket_size})"
    window = "OVER (PARTITION BY stretch ORDER BY place ROWS UNBOUNDED PRECEDING)"
    assigned = with_columns(
        nodes.selectExpr("*", f"explode({buckets}) AS stretch"),
        component=f"last(IF(is_top, place, NULL), true) {window}",
        span=f"last(IF(is_top, size, NULL), true) {window}",
    )
    return with_columns(
        assigned.where(f"stretch = place DIV {bucket_size}"), place="place - component"
    )


def _decompose_locally(names: Sequence[str], nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by([("component", "ascending"), ("place", "ascending")])
    own_values = np.column_stack([nodes[f"own_{name}"].to_numpy() for name in names])
    for name, subtotals in zip(
        names, decomposed_totals(nodes["size"].to_numpy(), own_values)[0].T
    ):
        column = f"total_{name}"
        nodes = nodes.drop_columns(column).append_column(
            column, pa.array(nodes[column].to_numpy() + subtotals)
        )
    return nodes
