"""Window functions over ordered groups that may each be too large for one task.

A standard window sends a whole group to one task. Here a large group is first range-partitioned into blocks of
consecutive rows, with sampled keys as boundaries, and the window runs over (group, block). Sampling only affects the
block boundaries; the results are always exact.

Throughout, `group` names non-null columns, and `order` lists ascending expressions that are unique within a group.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import double, struct
from coilwatch.functions.numeric import seeded_uniform
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    num_sort_partitions,
)
from coilwatch.storage.scratch import materialize

MIN_BLOCK_ROWS = 32_768
MAX_BLOCK_ROWS = 250_000
MAX_SAMPLED_KEYS = 4_000_000
TOP_N_SALTS = 64

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_sliding_windows(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: dict[str, str],
    before: int,
    after: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Add window expressions that read at most `before` preceding and `after` following rows in their group.

    Expressions use `{window}` as a placeholder for the PARTITION BY and ORDER BY clauses. Rows near a boundary are
    replicated into the adjacent block to complete its window frames, so the rows are shuffled only once.
    """
    partitioned_df, partition_cols = _repartition_with_overlap(
        frame, group, order, before, after, block_rows
    )
    return _drop_overlap_rows(
        with_columns(
            partitioned_df, **_bind_window_spec(columns, partition_cols, order)
        ),
        partition_cols,
    )


def trailing_batches(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], dict[str, pa.Array]],
    schema: str,
    before: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Like `with_sliding_windows`, but add the columns in `schema` by applying `compute` to sorted Arrow batches.

    `compute` also receives a mask of the rows that have `before` preceding rows in the same group. A task holds one
    batch in memory at a time.
    """
    partitioned_df, partition_cols = _repartition_with_overlap(
        frame, group, order, before, 0, block_rows
    )

    def append_computed_columns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback = []
        for batch in batches:
            rows = pa.concat_batches([*lookback, batch])
            key_codes = np.array(
                [
                    rows[name].dictionary_encode("encode").indices
                    for name in partition_cols
                ]
            )
            has_full_window = np.zeros(len(rows), bool)
            has_full_window[before:] = (
                key_codes[:, before:] == key_codes[:, : max(len(rows) - before, 0)]
            ).all(axis=0)
            for name, column in compute(rows, has_full_window).items():
                batch = batch.append_column(name, column[len(rows) - len(batch) :])
            lookback = [rows.slice(max(len(rows) - before, 0))]
            yield batch

    sorted_df = partitioned_df.sortWithinPartitions(
        *partition_cols, *map(F.expr, order)
    )
    return _drop_overlap_rows(
        sorted_df.mapInArrow(
            append_computed_columns,
            f"{partitioned_df.schema.toNullable().toDDL()}, {schema}",
        ),
        partition_cols,
    )


def running_totals(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    counts: Sequence[str],
    block_rows: int | None = None,
) -> DataFrame:
    """For each count column, add its inclusive cumulative sum `running_<name>` and its group total `total_<name>`.

    Sums are computed within each block, then offset using the subtotals of the group's other blocks.
    """
    if not group:
        return running_totals(
            with_columns(frame, _all="0"), ["_all"], order, counts, block_rows
        ).drop("_all")
    frame = materialize(frame, "running-totals")
    sum_exprs = {}
    for name in counts:
        sum_exprs[f"running_{name}"] = (
            f"sum({name}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)"
        )
        sum_exprs[f"total_{name}"] = f"sum({name}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    blocks_df = _assign_range_blocks(
        frame, frame.count(), group, order, 0, 0, block_rows
    )
    if blocks_df is None:
        return with_columns(frame, **_bind_window_spec(sum_exprs, group, order))

    block_keys = [*group, "_home"]
    block_sums_df = aggregate(
        blocks_df.where("_cuts IS NOT NULL"),
        block_keys,
        **{name: f"sum({name})" for name in counts},
    )
    offsets_df = block_sums_df.selectExpr(
        *block_keys,
        *(
            f"{sql} - {name.partition('_')[2]} AS _{name}"
            for name, sql in _bind_window_spec(sum_exprs, group, ["_home"]).items()
        ),
    )
    local_sums_df = with_columns(
        blocks_df.drop("_key", "_cuts"),
        **_bind_window_spec(sum_exprs, block_keys, order),
    )
    # Safe to broadcast: one row per block of each split group, so at most twice the number of boundaries.
    joined_df = local_sums_df.join(F.broadcast(offsets_df), block_keys, "left")
    return joined_df.selectExpr(
        *frame.columns,
        *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in sum_exprs),
    )


def with_row_number(
    frame: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within the group, and `group_size`."""
    numbered_df = running_totals(with_columns(frame, one="1"), group, order, ["one"])
    return numbered_df.drop("one").withColumnsRenamed(
        {"running_one": "place", "total_one": "group_size"}
    )


def top_n_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[str], key: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with their 1-based `position`. Here `order` may include DESC.

    The top rows per salt are selected first, so no task sorts a whole group.
    """
    position_expr = {"position": "row_number() OVER ({window})"}
    for partition_cols in ([*group, f"pmod(xxhash64({key}), {TOP_N_SALTS})"], group):
        frame = with_columns(
            frame, **_bind_window_spec(position_expr, partition_cols, order)
        ).where(f"position <= {int(limit)}")
    return frame


def _bind_window_spec(
    columns: dict[str, str], group: Sequence[str], order: Sequence[str]
) -> dict[str, str]:
    window_spec = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
    return {name: sql.replace("{window}", window_spec) for name, sql in columns.items()}


def _repartition_with_overlap(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    before: int,
    after: int,
    block_rows: int | None,
) -> tuple[DataFrame, list[str]]:
    """Repartition by block, replicating rows near boundaries. Return the DataFrame and its partition columns."""
    num_rows = frame.count()
    num_partitions = num_sort_partitions(frame, num_rows)
    blocks_df = _assign_range_blocks(
        frame, num_rows, group, order, before, after, block_rows
    )
    if blocks_df is None:
        return frame.repartition(num_partitions, *group), list(group)
    target_blocks = """array(
        _home,
        IF(_key >= get(_cuts, _home).lead_in, _home + 1, NULL),
        IF(_key < get(_cuts, _home - 1).lead_out, _home - 1, NULL))"""
    replicated_df = (
        blocks_df.selectExpr("*", f"explode({target_blocks}) AS _block")
        .where("_block IS NOT NULL")
        .drop("_key", "_cuts")
    )
    return replicated_df.repartition(num_partitions, *group, "_block"), [
        *group,
        "_block",
    ]


def _drop_overlap_rows(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    return (
        df.where("_block = _home").drop("_block", "_home") if "_block" in parts else df
    )


def _assign_range_blocks(
    frame: DataFrame,
    rows: int,
    group: Sequence[str],
    order: Sequence[str],
    before: int,
    after: int,
    block_rows: int | None,
) -> DataFrame | None:
    """Add the sort key `_key`, the group's boundaries `_cuts` and the block index `_home`.

    Returns None if all rows fit in one block. Each boundary holds a block's first key and the sampled keys `before`
    positions earlier and `after` positions later. Sampled keys come from actual rows, so at least that many rows lie
    between those keys and the boundary.
    """
    if block_rows is None:
        target_block_rows = rows // (
            16 * frame.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(max(target_block_rows, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    if rows <= block_rows:
        return None
    stride = max(min(block_rows, 16 * max(before, after, 4)), before, after)
    sample_rate = min(stride / block_rows, MAX_SAMPLED_KEYS / rows, 1.0)
    search_steps = math.ceil(2 * rows * sample_rate / stride).bit_length()

    keyed_df = with_columns(
        frame, _key=struct({f"part_{index}": sql for index, sql in enumerate(order)})
    )
    sample_df = keyed_df.where(
        f"{seeded_uniform(0, 'cuts', *group, '_key')} < {double(sample_rate)}"
    )
    boundary_expr = f"struct(keys[i] AS first_key, keys[i - {before}] AS lead_in, keys[i + {after}] AS lead_out)"
    boundary_indices = f"slice(sequence({stride}, size(keys) - {after + 1}, {stride}), 1, {2**search_steps - 1})"
    boundaries_df = (
        aggregate(sample_df, group, keys="sort_array(collect_list(_key))")
        .where(f"size(keys) > {stride + after}")
        .selectExpr(
            *group, f"transform({boundary_indices}, i -> {boundary_expr}) AS _cuts"
        )
    )
    # Safe to broadcast: the sample is capped at MAX_SAMPLED_KEYS, and only one key in `stride` becomes a boundary.
    search_df = keyed_df.join(
        F.broadcast(boundaries_df), list(group), "left"
    ).selectExpr("*", "0 AS _at")
    for step in (2**power for power in reversed(range(search_steps))):
        search_df = with_columns(
            search_df,
            _at=f"IF(_key >= get(_cuts, _at + {step - 1}).first_key, _at + {step}, _at)",
        )
    # If inlined into a downstream filter, these binary search steps would expand to an expression of exponential size.
    return with_columns_no_inline(search_df, _home="_at").drop("_at")
