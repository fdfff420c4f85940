"""Executor-side MinHash: shingle sets, signatures, and similarity search within a bounded tile of documents."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from coilwatch.errors import InputError
from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.llm.batches import (
    to_list_array,
    hash_values,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)

SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
COORDINATE_BITS = 8


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    `coordinates` is the signature length. `miss_rate` bounds the false negative rate for pairs exactly at the
    threshold; the rate is much lower for more similar pairs. Every match is verified against the full shingle sets.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 2**COORDINATE_BITS
        ):
            raise InputError(f"{self} is out of range")
        if self.min_collisions == 0:
            raise InputError(
                f"{self.coordinates} coordinates are too few for {self.percent}% and that miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding `miss_rate`."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)


def sketch(rule: MinHashSettings, batch: pa.RecordBatch) -> dict:
    """Compute the SKETCH_SCHEMA columns for a batch. Each signature entry packs (value, coordinate) into an integer."""
    shingle_sets = _shingle_sets(batch["text"], rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    offsets = sizes_to_offsets(sizes)

    signatures = np.zeros((len(shingle_sets), rule.coordinates), np.uint64)
    multipliers = np.random.default_rng(rule.seed).integers(
        0, 2**64, rule.coordinates, np.uint64
    ) | np.uint64(1)
    for coordinate, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, offsets[:-1][sizes > 0])
        signatures[sizes > 0, coordinate] = min_hashes << np.uint64(
            COORDINATE_BITS
        ) | np.uint64(coordinate)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            pa.binary(),
        ),
        "signature": from_matrix(signatures.view(np.int64)),
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }


def link_tile(rule: MinHashSettings, tile: pa.Table) -> pa.Table:
    """Return edges (doc_id, other) that merge the components of similar documents in a tile.

    Each document scans only the short posting lists in its prefix. Long lists are checked only for the candidates
    found in the short ones (Li, Lu and Lu 2008). Candidates already in the same component are skipped, so there are
    fewer edges than documents regardless of how many pairs are similar.
    """
    tile = tile.sort_by(
        [("centrality", "descending"), ("doc_id", "ascending")]
    ).combine_chunks()
    initial_components = tile["component"].to_numpy()
    threshold = rule.min_collisions
    components = initial_components.copy()
    index = _InvertedIndex(to_matrix(tile["signature"], rule.coordinates))
    sets = _ShingleSets(tile["shingles"].chunk(0))
    for doc_idx, prefix in enumerate(tile["prefix"].to_numpy()):
        unconnected = (
            doc_idx
            + 1
            + np.flatnonzero(components[doc_idx + 1 :] != components[doc_idx])
        )
        if not len(unconnected):
            break
        candidates = index.colliding(doc_idx, prefix, unconnected, threshold)
        # Verify the best candidate first, since merging with it often connects all the others.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[components[batch] != components[doc_idx]]
            if len(batch) and len(
                matches := sets.similar(doc_idx, batch, rule.percent)
            ):
                to_merge = components[np.append(matches, doc_idx)]
                components[np.isin(components, to_merge)] = to_merge.min()
    changed = components != initial_components
    return pa.table(
        {"doc_id": initial_components[changed], "other": components[changed]}
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle becomes a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_values(words.distinct)[words.codes]
    windows = window_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(window_hashes(hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(windows[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


class _InvertedIndex:
    """Inverted index from signature entries to the documents in a tile."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self.signatures = signatures
        self.entries = signatures.ravel()[order]
        self.holders = order // signatures.shape[1]

    def colliding(
        self, doc_idx: int, prefix: np.ndarray, eligible: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return `eligible` documents with a prefix match and at least `threshold` total collisions, highest first."""
        starts = np.searchsorted(self.entries, prefix)
        ends = np.searchsorted(self.entries, prefix, side="right")
        postings = np.concatenate(
            [self.holders[start:end] for start, end in zip(starts, ends)]
        )
        prefix_hits = np.bincount(postings, minlength=len(self.signatures))
        candidates = eligible[prefix_hits[eligible] > 0]
        suffix = np.delete(
            np.arange(self.signatures.shape[1]), prefix & (2**COORDINATE_BITS - 1)
        )
        suffix_hits = (
            self.signatures[candidates][:, suffix] == self.signatures[doc_idx, suffix]
        ).sum(axis=1)
        collisions = prefix_hits[candidates] + suffix_hits
        return candidates[
            np.argsort(-collisions, kind="stable")[
                : np.count_nonzero(collisions >= threshold)
            ]
        ]


class _ShingleSets:
    """A tile's full shingle sets, dictionary-encoded so that a membership test is a single array lookup."""

    def __init__(self, shingles: pa.ListArray):
        encoded = shingles.flatten().dictionary_encode()
        self.members = encoded.indices.to_numpy()
        self.marks = np.zeros(len(encoded.dictionary), bool)
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.offsets = sizes_to_offsets(self.sizes)

    def similar(self, doc_idx: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        doc_shingles = self.members[self.offsets[doc_idx] : self.offsets[doc_idx + 1]]
        sizes = self.sizes[candidates]
        self.marks[doc_shingles] = True
        hits = self.marks[self.members[concat_ranges(self.offsets[candidates], sizes)]]
        self.marks[doc_shingles] = False
        intersection_sizes = np.add.reduceat(
            hits, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= percent * (len(doc_shingles) + sizes - intersection_sizes)
        ]
