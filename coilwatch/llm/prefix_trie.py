"""Build a trie of conversation prefixes to measure the savings from a shared prefix cache or tree-packed training.

A node's id is derived from a running sum of 120-bit hashes of (depth, role, text), so texts are read once and never
shuffled, and no row holds a whole conversation. Each node is owned by the smallest conv_id that passes through it. The
nodes owned by a conversation form a chain from a `head` down to its last turn. These chains determine each node's
position in depth-first order, which `centroids` uses to decompose the trie and compute subtree totals.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.llm.centroids import TASK_NODES, subtree_totals
from coilwatch.llm.corpus import join_skewed
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.ordered import with_row_number, running_totals
from coilwatch.storage.scratch import Workspace, materialize

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_HASH_COLUMNS = ("hash_a", "hash_b", "hash_c")
_ID_BITS_PER_RUN = 12


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    token_count_expr: str = "length(text)",
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """Return one row per distinct prefix of (role, text) turns, including the empty prefix at `depth` 0.

    A node's members are the conversations that start with its prefix. Each row has `conv_id` (the smallest member id),
    `parent_conv_id`, `n_convs`, `n_children` and `ends_sha256`, the digest of the sorted, comma-joined ids of members
    that end at the node. `n_leaves` and `saved_tokens` are subtree totals, where each node saves its token count times
    `n_convs - 1`. The token count comes from `token_count_expr`, a SQL expression over role and text.

    `turns` must have conv_id, turn, role and text; other columns are not read. A null role or text is treated as empty,
    and rows with a null conv_id are ignored. Null turns sort first, ties are broken by a hash of role and text, and a
    duplicate row counts as an extra turn. The conv_ids in `conversations` are included even if they have no turns. The
    result is empty if there are no conversations.
    """
    with Workspace(turns.sparkSession) as workspace:
        steps = _steps(turns, conversations, token_count_expr, workspace)
        metrics = {
            "n_leaves": "int(n_children = 0)",
            "saved_tokens": "(n_convs - 1) * tokens",
        }
        nodes = subtree_totals(
            _with_dfs_order(_build_nodes(steps, workspace), steps, workspace),
            metrics,
            workspace,
            task_nodes,
        )
        nodes_with_digests = nodes.join(
            _digest_end_ids(steps.where("depth = turns")), "node", "left"
        )
        trie = nodes_with_digests.selectExpr(
            *NODE_COLUMNS, "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
        )
        return materialize(trie, "trie")


def _steps(
    turns: DataFrame,
    conversations: DataFrame | None,
    token_count_expr: str,
    workspace: Workspace,
) -> DataFrame:
    """Return each conversation's `node` and `parent` at every `depth`, along with its total number of `turns`."""

    def node_id_expr(hash_sums: Iterable[str]) -> str:
        return f"unhex(md5(concat_ws(':', {', '.join(hash_sums)})))"

    messages = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    digest_expr = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    messages = messages.selectExpr(
        "conv_id",
        "turn",
        f"{digest_expr} AS digest",
        f"bigint({token_count_expr}) AS tokens",
    )
    ordered = with_row_number(messages, ["conv_id"], ["turn", "digest"]).selectExpr(
        *("conv_id", "place AS depth", "group_size AS turns", "tokens"),
        *(
            f"shiftright(xxhash64('{name}', place, digest), 24) AS {name}"
            for name in _HASH_COLUMNS
        ),
    )
    steps = running_totals(ordered, ["conv_id"], ["depth"], _HASH_COLUMNS).selectExpr(
        *("conv_id", "depth", "turns", "tokens"),
        f"{node_id_expr(f'running_{name}' for name in _HASH_COLUMNS)} AS node",
        f"{node_id_expr(f'running_{name} - {name}' for name in _HASH_COLUMNS)} AS parent",
    )
    steps = workspace.table(steps, "steps")
    turn_counts = steps.where("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        default_counts = conversations.where("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS turns"
        )
        turn_counts = workspace.table(
            aggregate(
                turn_counts.union(default_counts), ["conv_id"], turns="max(turns)"
            ),
            "conversations",
        )
    return union_by_name(
        [
            steps,
            with_columns(
                turn_counts,
                depth="0L",
                tokens="0L",
                node=node_id_expr("0" for _ in _HASH_COLUMNS),
            ),
        ]
    )


def _build_nodes(steps: DataFrame, workspace: Workspace) -> DataFrame:
    """Aggregate steps into nodes with counts. A node's subtree consists of its members' chains from its depth down."""
    owners = aggregate(steps, ["node", "depth"], conv_id="min(conv_id)")
    steps_with_heads = join_skewed(
        steps,
        aggregate(owners, ["conv_id"], head="min(depth)"),
        ["conv_id"],
        workspace,
        "left",
    )
    nodes = aggregate(
        steps_with_heads,
        ["node", "parent", "depth", "tokens"],
        conv_id="min(conv_id)",
        n_convs="count(1)",
        n_children="count_if(depth < turns AND head <= depth + 1)",
        size="sum(IF(head IS NULL, 0, turns + 1 - greatest(depth, head)))",
        is_head="bool_or(head = depth)",
    )
    return workspace.table(nodes, "nodes")


def _with_dfs_order(
    nodes: DataFrame, steps: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add `parent_conv_id` and `place`, the node's position in a DFS that finishes each chain before its branches.

    A chain head's `delay` is its offset from the position right after its parent. A node's position is therefore its
    depth plus the delays of all heads on its conversation's path.
    """
    heads = nodes.where("is_head AND depth > 0").select(
        "node", "parent", "conv_id", "size"
    )
    parents = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS branches_off", "size AS parent_size"
    )
    heads = running_totals(
        heads.join(parents, "parent"), ["parent"], ["conv_id"], ["size"]
    )
    head_offsets = heads.selectExpr(
        "node",
        "conv_id AS owner",
        "branches_off",
        "parent_size - 1 - running_size AS delay",
    )
    chains = aggregate(
        join_skewed(steps.select("conv_id", "node"), head_offsets, ["node"], workspace),
        ["conv_id"],
        delay="sum(delay)",
        branches_off="max(IF(owner = conv_id, branches_off, NULL))",
    )
    return join_skewed(nodes, chains, ["conv_id"], workspace, "left").selectExpr(
        *("node", "conv_id", "depth", "tokens", "n_convs", "n_children", "size"),
        "IF(is_head, branches_off, conv_id) AS parent_conv_id",
        "depth + coalesce(delay, 0) AS place",
        "0L AS component",
        f"{nodes.count()}L AS span",
    )


def _digest_end_ids(final_steps: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the sorted ids of the conversations that end at each node.

    Partial digests cannot be merged, so chunks of ids are serialized in parallel and then streamed through the hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 4096):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), names=["node", "ends_sha256"]
            )

    ids_expr = "binary(array_join(sort_array(collect_list(conv_id)), ','))"
    chunks = aggregate(
        final_steps,
        ["node", f"shiftright(conv_id, {_ID_BITS_PER_RUN}) AS run"],
        ids=ids_expr,
    )
    ordered = chunks.repartition("node").sortWithinPartitions("node", "run")
    return ordered.mapInArrow(hash_partition, "node BINARY, ends_sha256 STRING")
