"""Executor-side helpers that split batches of text into flat word arrays and hash sliding windows of words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

CHUNK_BYTES = 3 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text i are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    size_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `transform`, which returns a dict of columns, to chunks with about `chunk_bytes` of `size_column` each.

    Arrow batches are sized by row count, so without chunking a task's memory usage would depend on text length.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[size_column]).fill_null(0).to_numpy()
            starts = run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
            for start, end in pairwise([*starts, batch.num_rows]):
                yield pa.record_batch(transform(batch.slice(start, end - start)))

    return df.mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> EncodedWords:
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_parts = parts.flatten().cast(pa.binary())
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def window_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of `length` words, given the hashes of all windows of `covered` words."""
    while covered < length:
        step = min(covered, length - covered)
        covered += step
        hashes = _splitmix64_finalise(
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
            + hashes[step:]
            + np.uint64(covered)
        )
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
