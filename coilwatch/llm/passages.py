"""Deduplicate passages across documents, finding repeats by doubling the window length at each level.

A window can only repeat if all of its subwindows do. Short windows are therefore counted first, and only repeated ones
are extended to twice their length, until no candidates remain or they reach the full window length.

Each full window is represented by its minimizer, the short subwindow with the smallest hash. Identical windows have
the same minimizer, so no repeat is missed. Adjacent windows usually share one, so the only level that scans the whole
corpus shuffles about one row per twenty words. A window is keyed by its 64-bit hash plus 32 bits of the hash of the
parent window it was extended from.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions.literals import bind
from coilwatch.llm.batches import (
    to_list_array,
    hash_values,
    map_chunks,
    concat_ranges,
    run_starts,
    split_words,
    window_hashes,
)
from coilwatch.llm.corpus import (
    SPACE_PATTERN,
    WORD_PATTERN,
    join_skewed,
    extract_matches,
    deduplicate_by_id,
    restore_input_columns,
    nest_input_columns,
)
from coilwatch.operators.frames import aggregate, with_columns, with_columns_no_inline
from coilwatch.storage.scratch import Workspace, materialize

WINDOW_WORDS = 50
MAX_SEED_WORDS = 16

# A posting represents `size` consecutive full windows of a document, starting at word index `first`.
_POSTINGS_SCHEMA = "doc_id BIGINT, digest BINARY, postings ARRAY<STRUCT<parent: INT, hash: BIGINT, first: INT, size: INT>>"
_ALL_WINDOWS = f"array(named_struct('first', 0, 'size', {2**31 - 1}))"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_seed_words: int = MAX_SEED_WORDS,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs in a document with a smaller doc_id.

    Windows are matched on the original input, and repeats within a single document are kept. Adds `n_words` (before
    removal), `n_removed` and `removed`, the (start, end) ranges of removed word indices. Remaining words keep their
    trailing whitespace. Text with nothing to remove, including null, empty or short text, is unchanged.

    Rows are deduplicated by doc_id, keeping the lexicographically greatest text. Rows with a null doc_id are excluded
    from matching and returned intact.
    """
    documents = deduplicate_by_id(documents)
    passages = _find_repeated_passages(
        documents, window_lengths(window_words, max_seed_words)
    )
    joined = nest_input_columns(documents, doc_id="doc_id").join(
        passages, "doc_id", "left"
    )
    joined = with_columns_no_inline(
        joined, spaced=extract_matches("row.text", f"{WORD_PATTERN}{SPACE_PATTERN}*")
    )
    retained_segments = """zip_with(
        concat(array(0), removed.end), concat(removed.start, array(size(spaced))),
        (start, end) -> slice(spaced, start + 1, end - start))"""
    return restore_input_columns(
        joined,
        text=f"IF(removed IS NULL, row.text, array_join(flatten({retained_segments}), ''))",
        n_words="bigint(size(spaced))",
        n_removed="coalesce(aggregate(removed, 0L, (sum, range) -> sum + range.end - range.start), 0)",
        removed="coalesce(removed, array())",
    )


def window_lengths(window_words: int, max_seed_words: int) -> list[int]:
    """Return the window length per level. Length n is followed by 2n or 2n - 1, so that the last is `window_words`."""
    if min(window_words, max_seed_words) < 1:
        raise InputError("windows need at least one word")
    lengths = [window_words]
    while lengths[0] > max_seed_words:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _find_repeated_passages(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the `removed` word ranges for each doc_id that repeats a passage from an earlier document."""
    window = lengths[-1]
    texts = documents.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    )
    with Workspace(documents.sparkSession) as workspace:
        initial_candidates = with_columns(
            texts, digest="unhex(md5(text))", candidates=_ALL_WINDOWS
        )
        seeds = map_chunks(
            initial_candidates,
            partial(_build_postings, lengths[:1], window),
            _POSTINGS_SCHEMA,
        )
        seeds = workspace.table(seeds.where("size(postings) > 0"), "seeds")

        # An exact duplicate of an earlier text has all its words removed and never has a window's first occurrence.
        originals = aggregate(
            seeds,
            ["digest"],
            doc_id="min(doc_id)",
            rows="count(1)",
            postings="any_value(postings)",
        )
        word_count_expr = f"element_at(postings, -1).first + element_at(postings, -1).size + {window - 1}"
        full_ranges = seeds.selectExpr(
            "digest",
            "doc_id",
            f"array(named_struct('start', 0, 'end', {word_count_expr})) AS removed",
        )
        duplicate_digests = originals.where("rows > 1").selectExpr(
            "digest", "doc_id AS original"
        )
        passages = (
            join_skewed(full_ranges, duplicate_digests, ["digest"], workspace)
            .where("doc_id > original")
            .select("doc_id", "removed")
        )
        passages = workspace.table(passages, "copies")
        postings = workspace.table(
            originals.selectExpr("doc_id", "inline(postings)"), "postings"
        )
        workspace.release(seeds)

        for level in range(2, len(lengths) + 1):
            candidates = workspace.table(
                _collect_candidates(_filter_repeated_postings(postings, workspace)),
                "survivors",
            )
            workspace.release(postings)
            if candidates.isEmpty():
                return materialize(passages, "passages")
            # Keep only the documents that still have candidate windows.
            previous_texts, texts = texts, workspace.table(
                texts.select("doc_id", "text").join(candidates, "doc_id"), "texts"
            )
            workspace.release(previous_texts, candidates)
            extend_windows = partial(_build_postings, lengths[:level], window)
            extended = map_chunks(
                with_columns(texts, digest="binary(NULL)"),
                extend_windows,
                _POSTINGS_SCHEMA,
            )
            postings = workspace.table(
                extended.selectExpr("doc_id", "inline(postings)"), "postings"
            )
        workspace.release(texts)

        duplicate_windows = _collect_candidates(
            _filter_repeated_postings(postings, workspace).where("doc_id > earliest")
        )
        return materialize(
            passages.union(
                duplicate_windows.selectExpr(
                    "doc_id", f"{_covered_ranges(window)} AS removed"
                )
            ),
            "passages",
        )


def _filter_repeated_postings(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep postings whose window occurs in at least two documents, and add the smallest such doc_id as `earliest`."""
    doc_id_bounds = aggregate(
        postings, ["parent", "hash"], earliest="min(doc_id)", latest="max(doc_id)"
    )
    return join_skewed(
        postings,
        doc_id_bounds.where("earliest < latest").drop("latest"),
        ["parent", "hash"],
        workspace,
    )


def _collect_candidates(postings: DataFrame) -> DataFrame:
    return aggregate(
        postings, ["doc_id"], candidates="sort_array(collect_list(struct(first, size)))"
    )


def _covered_ranges(window: int) -> str:
    """Return SQL for the word ranges covered by the sorted `candidates`, merging overlapping or adjacent ranges."""
    span_expr = (
        f"named_struct('start', run.first, 'end', run.first + run.size + {window - 1})"
    )
    merge_expr = """zip_with(
        filter(spans, (span, i) -> (span.start <= get(spans, i - 1).end) IS NOT TRUE),
        filter(spans, (span, i) -> (span.end >= get(spans, i + 1).start) IS NOT TRUE),
        (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))"""
    return bind("spans", f"transform(candidates, run -> {span_expr})", merge_expr)


def _build_postings(lengths: list[int], window: int, batch: pa.RecordBatch) -> dict:
    """Build postings for a batch, representing each candidate full window by a subwindow of `lengths[-1]` words."""
    words = split_words(batch["text"])
    runs = batch["candidates"].flatten()
    row_indices = pc.list_parent_indices(batch["candidates"]).to_numpy()
    run_offsets = words.offsets[row_indices] + runs.field("first").to_numpy()
    run_sizes = np.clip(
        words.offsets[row_indices + 1] - window + 1 - run_offsets,
        0,
        runs.field("size").to_numpy(),
    )
    starts = concat_ranges(run_offsets, run_sizes)
    row_indices = np.repeat(row_indices, run_sizes)

    hashes = window_hashes(hash_values(words.distinct)[words.codes], lengths[0])
    positions = _sliding_argmin(hashes, window - lengths[0] + 1)[starts]
    parent_hashes = np.zeros(len(starts), np.uint64)
    selected_hashes = hashes[positions]
    for prev_length, length in pairwise(lengths):
        # Extend to the right if that stays within the full window, otherwise to the left.
        positions = np.where(
            positions + length <= starts + window,
            positions,
            np.maximum(positions + prev_length - length, starts),
        )
        hashes = window_hashes(hashes, length, covered=prev_length)
        parent_hashes = selected_hashes
        selected_hashes = hashes[positions]

    posting_starts = run_starts(
        row_indices, starts - np.arange(len(starts)), parent_hashes, selected_hashes
    )
    fields = {
        "parent": parent_hashes[posting_starts].astype(np.int32),
        "hash": selected_hashes[posting_starts].view(np.int64),
        "first": (
            starts[posting_starts] - words.offsets[row_indices[posting_starts]]
        ).astype(np.int32),
        "size": np.diff(posting_starts, append=len(starts)).astype(np.int32),
    }
    offsets = np.searchsorted(
        row_indices[posting_starts], np.arange(batch.num_rows + 1)
    )
    postings = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
    return {"doc_id": batch["doc_id"], "digest": batch["digest"], "postings": postings}


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, by upper 32 bits. Ties resolve to the first."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).astype(np.int64)
