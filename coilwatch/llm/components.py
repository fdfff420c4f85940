"""Connected components of a document graph. Duplicate graphs are mostly stars and converge in one or two iterations."""

from pyspark.sql import DataFrame

from coilwatch.operators.frames import aggregate
from coilwatch.storage.scratch import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Return one edge (doc_id, other) per non-root document, pointing to its component's root (the minimum ID).

    Each iteration hooks a document's lower-ID neighbours to the lowest of them, then applies pointer jumping to every
    edge (Liu and Tarjan 2019). The edge count never grows, chains halve in length with each iteration, and no task
    has to hold an entire component.
    """
    edges = edges.where("doc_id != other").selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
    )
    edges = work.table(edges.distinct(), "links")
    while not _is_star_forest(edges):
        # Materialise first: AQE does not split skewed partitions when joining directly to the aggregate.
        min_neighbours = work.table(
            aggregate(edges, ["doc_id"], lowest="min(other)"), "lowest"
        )
        hooked = edges.join(min_neighbours, "doc_id").selectExpr(
            "IF(other = lowest, doc_id, other) AS doc_id", "lowest AS other"
        )
        shortcuts = hooked.join(
            min_neighbours.withColumnRenamed("doc_id", "other"), "other", "left"
        )
        previous_edges = edges
        edges = shortcuts.selectExpr("doc_id", "coalesce(lowest, other) AS other")
        edges = work.table(edges.distinct(), "links")
        work.release(previous_edges, min_neighbours)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, other, false) AS (doc_id, is_leaf)"
    )
    degrees = aggregate(
        endpoints, ["doc_id"], is_leaf="bool_or(is_leaf)", links="count(1)"
    )
    return degrees.where("is_leaf AND links > 1").count() == 0
