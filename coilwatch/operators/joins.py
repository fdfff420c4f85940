"""Bringing rows together with data about their group, when one group may hold much of the table."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.frames import with_columns, union_by_name
from coilwatch.storage.scratch import materialize

MAX_BROADCAST_GROUPS = 200_000
NUM_SALTS = 64

# Gets a block's hosts and returns the function that answers each batch of its guests.
BatchProcessorFactory = Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    limit: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join rows to a narrow table with one row per group, which is computed once."""
    return join_stored_groups(rows, materialize(groups, "groups"), keys, salt_by, limit)


def join_stored_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    limit: int = MAX_BROADCAST_GROUPS,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a stored, narrow table about their groups.

    Up to `limit` groups are broadcast. More are repeated once per salt, and the rows of a large group spread over the
    salts by the `salt_by` expression.
    """
    if groups.count() <= limit:
        return rows.join(F.broadcast(groups), list(keys), how)
    salted_rows = with_columns(
        rows, _salt=f"int(pmod(xxhash64({salt_by}), {NUM_SALTS}))"
    )
    salted_groups = groups.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    )
    return salted_rows.join(salted_groups.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join_keys(
    rows: DataFrame, listed: DataFrame, limit: int = MAX_BROADCAST_GROUPS
) -> DataFrame:
    """The rows whose key is in a stored table of keys. Up to `limit` keys are broadcast, so wide rows stay put."""
    return rows.join(broadcast_if_small(listed, limit), listed.columns, "left_semi")


def anti_join_keys(
    rows: DataFrame, listed: DataFrame, limit: int = MAX_BROADCAST_GROUPS
) -> DataFrame:
    """The rows that `only_listed` leaves out."""
    return rows.join(broadcast_if_small(listed, limit), listed.columns, "left_anti")


def streaming_cogroup(
    hosts: DataFrame,
    guests: DataFrame,
    block: Sequence[str],
    receive: BatchProcessorFactory,
    schema: str,
    tasks: int,
) -> DataFrame:
    """Send guests to the hosts of their block, and return what `receive` answers.

    Unlike a cogroup, a task holds only a block's hosts, whose number the caller keeps small. Any number of guests
    streams past them. Guests of a block without hosts get no answer.
    """

    def serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(
            _split_batches_by_key(batches, [*block, "_is_guest"]),
            key=lambda piece: piece[0][:-1],
        ):
            present, answer = [], None
            for (*_, is_guest), batch in pieces:
                if not is_guest:
                    present.append(batch)
                elif present:
                    answer = answer or receive(pa.Table.from_batches(present))
                    yield answer(batch)

    everyone = union_by_name(
        [with_columns(hosts, _is_guest="false"), with_columns(guests, _is_guest="true")]
    )
    return (
        everyone.repartition(tasks, *block)
        .sortWithinPartitions(*block, "_is_guest")
        .mapInArrow(serve, schema)
    )


def broadcast_if_small(keys: DataFrame, limit: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """A stored, narrow table without a hot key, to be broadcast in a join if it has no more than `limit` rows."""
    return F.broadcast(keys) if keys.count() <= limit else keys


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted batches cut wherever a key changes, each piece with its key values."""
    for batch in batches:
        values = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        changes = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in values], axis=0)
            )
            + 1
        )
        for start, end in zip([0, *changes], [*changes, batch.num_rows]):
            yield tuple(column[start] for column in values), batch.slice(
                start, end - start
            )
