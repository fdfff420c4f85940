"""Pack documents into training sequences with the sum-of-squares bin packing algorithm (Csirik et al. 2006).

Each piece is placed so as to minimize the sum, over all remaining capacities, of the squared number of open sequences
with that capacity. This keeps a sequence available for pieces of any length, so most sequences are filled exactly. The
algorithm only needs a histogram of remaining capacities, regardless of how many sequences are open.

Pieces are hash-partitioned into shards of bounded size. Each shard has the corpus's length distribution and is packed
independently. Only lengths are sent to the packer; the other columns are shuffled once, in the join with the placements.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.llm.batches import map_chunks, sizes_to_offsets, concat_ranges
from coilwatch.llm.corpus import restore_input_columns, nest_input_columns
from coilwatch.llm.tokens import Vocabulary, ids_to_binary
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.operators.ordered import with_row_number
from coilwatch.storage.scratch import materialize

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 1
SHARD_PIECES = 65_536

_PLACEMENT_SCHEMA = "key BIGINT, copy BIGINT, sequence_id BIGINT, offset BIGINT"


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    context: int = CONTEXT_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split those longer than `context` into pieces of that length.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and ids (binary, little-endian
    uint32). Null or empty text yields one piece containing only `eos_token_id`. Each row is treated as a separate
    document, so duplicate rows yield duplicate pieces, and a null doc_id stays null. Other columns are not read.
    """

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = vocabulary.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // context)
        row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * context, context
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * context,
            "length": lengths,
            "ids": ids_to_binary(
                np.insert(token_ids, offsets[1:], eos_token_id),
                sizes_to_offsets(lengths),
            ),
        }

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_chunks(
        texts,
        split_batch,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame, context: int = CONTEXT_LENGTH, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that no sequence's total `length` exceeds `context`.

    Pieces are contiguous within a sequence, and sequence ids are unique but not consecutive. Duplicate rows are all
    packed and numbered from 0 in `copy`, so (doc_id, copy, piece) identifies a piece of a duplicated document. The
    result is independent of row order and partitioning. Existing columns with these three names are overwritten, and
    empty input returns no rows. Raises InputError if a length is null, below 1 or above `context`.
    """
    rows = nest_input_columns(
        pieces, key="monotonically_increasing_id()", length="bigint(length)"
    )
    materialized = materialize(
        with_columns(rows, hash="xxhash64(row)", check="xxhash64('check', row)"),
        "pieces",
    )
    num_pieces, num_invalid = materialized.selectExpr(
        "count(1)", f"count_if((length BETWEEN 1 AND {context}) IS NOT TRUE)"
    ).first()
    if num_invalid:
        raise InputError(f"{num_invalid} pieces have no length from 1 to {context}")

    num_shards = max(1, math.ceil(num_pieces / shard_pieces))
    numbered = with_row_number(materialized.drop("row"), ["hash", "check"], ["key"])
    hashed = numbered.selectExpr(
        "key", "length", "place - 1 AS copy", "xxhash64(hash, check, place) AS turn"
    )
    placements = (
        with_columns(hashed, shard=f"pmod(turn, {num_shards})")
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, context), _PLACEMENT_SCHEMA)
    )
    return restore_input_columns(
        materialized.join(placements, "key"),
        sequence_id="sequence_id",
        offset="offset",
        copy="copy",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its `ids` and `length` and the doc_ids and offsets of its pieces."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        length="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(parts.ids, X'', (before, more) -> concat(before, more))"
    return grouped.selectExpr(
        "sequence_id",
        "length",
        f"{ids_expr} AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def sum_of_squares_bins(lengths: np.ndarray, context: int) -> np.ndarray:
    """Assign each piece to a bin, in input order. Ties prefer the tightest fit, with a new bin as the last choice."""
    gap_counts = np.zeros(context + 1, np.int32)
    open_bins: list[list[int]] = [[] for _ in range(context)]
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    infeasible_cost = np.iinfo(np.int32).max
    for index, length in enumerate(lengths.tolist()):
        # Decrementing a gap count n changes the sum by 1 - 2n, and incrementing m by 2m + 1. Full bins are excluded.
        candidate_counts = gap_counts[length:]
        cost_deltas = np.where(
            candidate_counts > 0,
            2 * (gap_counts[: len(candidate_counts)] - candidate_counts + 1),
            infeasible_cost,
        )
        cost_deltas[-1] = 2 * gap_counts[context - length] + 1
        cost_deltas[0] -= 1
        gap = int(cost_deltas.argmin())
        if gap + length < context:
            gap_counts[gap + length] -= 1
            bins[index] = open_bins[gap + length].pop()
        else:
            gap, bins[index], num_bins = context - length, num_bins, num_bins + 1
        if gap:
            gap_counts[gap] += 1
            open_bins[gap].append(bins[index])
    return bins


def _pack_shard(pieces: pa.Table, context: int) -> pa.Table:
    """Pack a shard in random order, then repack longest first: once for all bins and twice for underfilled bins.

    The algorithm reserves capacity for future pieces, and the repacking passes reclaim what went unused. A pass is
    accepted only if it does not increase the bin count. The upper 32 bits of a sequence id hold the shard number.
    """
    pieces = pieces.sort_by("turn")
    lengths = pieces["length"].to_numpy()
    bins = sum_of_squares_bins(lengths, context)
    for min_gap in (0, context // 256, context // 32):
        repack_indices = np.flatnonzero(
            context - np.bincount(bins, lengths)[bins] >= min_gap
        )
        repack_indices = repack_indices[
            np.argsort(-lengths[repack_indices], kind="stable")
        ]
        repacked_bins = sum_of_squares_bins(lengths[repack_indices], context)
        if len(np.unique(repacked_bins)) <= len(np.unique(bins[repack_indices])):
            bins[repack_indices] = bins.max() + 1 + repacked_bins

    order = np.argsort(bins, kind="stable")
    start_offsets = sizes_to_offsets(lengths[order])[:-1]
    first_in_bin = np.searchsorted(bins[order], bins[order])
    placements = {
        "sequence_id": pieces["shard"].to_numpy() << 32 | first_in_bin,
        "offset": start_offsets - start_offsets[first_in_bin],
    }
    return pa.table(
        {name: pieces[name].take(order) for name in ("key", "copy")} | placements
    )
