"""Multi-index hashing (Norouzi, Punjani and Fleet 2012) on DataFrames: codes are indexed by each of their substrings.

If two codes with m substrings differ in fewer than m * (r + 1) bits, some substring differs in at most r bits. Probing
up to r bits away from each query substring therefore finds all codes within that Hamming radius.

Postings are partitioned into pages by the leading bits of their substring, and each probe is joined to the page that
holds its buckets. Each query uses one radius for the whole index, found by widening the probe range iteratively. A
query stops once its nearest codes are covered, which happens early if it has close neighbours. A final pass retrieves
all codes within the radius. For uniformly distributed codes the radius approaches half the code length, and no index
can prune effectively.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from coilwatch.functions.literals import array
from coilwatch.functions.matrices import to_matrix
from coilwatch.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    num_compute_partitions,
    union_by_name,
)
from coilwatch.operators.joins import (
    join_stored_groups,
    semi_join_keys,
    streaming_cogroup,
)
from coilwatch.storage.scratch import Workspace

SUBSTRING_BITS = 16
PAGE_ROWS = 4096

_CODES_PER_STEP = 1 << 16


class MultiIndex:
    """Index over a materialized (id, code) table with codes of length `bits`. `examined` counts the codes scanned."""

    def __init__(
        self,
        codes: DataFrame,
        bits: int,
        workspace: Workspace,
        page_rows: int = PAGE_ROWS,
    ):
        self.bits = bits
        self.tables = bits // SUBSTRING_BITS
        self.work = workspace
        num_rows = codes.count()
        self.low_bits = max(
            0, SUBSTRING_BITS - math.ceil(math.log2(max(num_rows / page_rows, 1)))
        )
        self.tasks = num_compute_partitions(codes, num_rows * self.tables)
        self.examined = codes.sparkSession.sparkContext.accumulator(0)

        # Salt pages that are skewed by many similar codes. Probes are replicated to every part of the page.
        postings = with_columns(
            self._substrings(codes), page=f"shiftright(substring, {self.low_bits})"
        )
        skewed_pages = aggregate(
            postings, ["page"], parts=f"count(1) DIV {page_rows}"
        ).where("parts > 1")
        self.crowded = workspace.table(skewed_pages, "pages")
        self.postings = with_columns(
            self._with_parts(postings, "id"), part="pmod(xxhash64(id), parts)"
        ).drop("parts")

    def with_radii(self, queries: DataFrame, count: int) -> DataFrame:
        """Add `radius` to materialized (query, code) rows: the `count`-th smallest distance, or `bits` if none."""
        histograms = []
        probe_range = range(1)
        active = with_columns(queries, radius=str(self.bits))
        while not histograms or active.count():
            nearest = self._probe(
                active,
                probe_range,
                partial(_top_k_distances, count),
                "query BIGINT, distance BIGINT",
            )
            histograms.append(
                self.work.table(
                    aggregate(nearest, ["query", "distance"], codes="count(1)"),
                    "distances",
                )
            )
            cumulative = with_columns(
                union_by_name(histograms),
                codes="sum(codes) OVER (PARTITION BY query ORDER BY distance)",
            )
            radii = aggregate(
                cumulative.where(f"codes >= {count}"), ["query"], radius="min(distance)"
            )
            radii = with_columns(
                queries.join(radii, "query", "left"),
                radius=f"coalesce(radius, {self.bits})",
            )
            radii = self.work.table(radii, "radii")
            probe_range = range(probe_range.stop, 2 * probe_range.stop + 1)
            active = radii.where(f"radius >= {self.tables * probe_range.start}")
        return radii

    def within(self, queries: DataFrame) -> DataFrame:
        """Return each `id` within some query's `radius`, with the list of matching `queries` per `block`."""
        [max_radius] = queries.selectExpr("coalesce(max(radius), 0)").first()
        schema = "id BIGINT, block BIGINT, queries ARRAY<BIGINT>"
        matches = self._probe(
            queries,
            range(max_radius // self.tables + 1),
            _group_queries_by_code,
            schema,
        )
        return aggregate(
            matches, ["id", "block"], queries="flatten(collect_list(queries))"
        )

    def _probe(
        self, queries: DataFrame, probe_range: range, summarise: Callable, schema: str
    ) -> DataFrame:
        """Summarise the codes within each query's radius whose minimum substring distance is in `probe_range`."""
        flip_masks = np.arange(1 << SUBSTRING_BITS - self.low_bits)
        flip_masks = array(
            map(str, flip_masks[np.bitwise_count(flip_masks) < probe_range.stop])
        )
        probes = with_columns(
            self._substrings(queries).selectExpr("*", f"explode({flip_masks}) AS flip"),
            page=f"shiftright(substring, {self.low_bits}) ^ flip",
            fewest=f"greatest({probe_range.start} - bit_count(flip), 0)",
            most=f"least(least({probe_range[-1]}, radius DIV {self.tables}) - bit_count(flip), {self.low_bits})",
        ).where("fewest <= most")
        build_side = semi_join_keys(
            self.postings, self.work.table(probes.select("page").distinct(), "pages")
        )
        stream_side = self._with_parts(probes, "query").selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part"
        )
        make_handler = partial(
            _make_probe_handler,
            self.bits // 64,
            self.low_bits,
            self.examined,
            summarise,
        )
        return streaming_cogroup(
            build_side, stream_side, ["page", "part"], make_handler, schema, self.tasks
        )

    def _substrings(self, codes: DataFrame) -> DataFrame:
        """Explode codes into one row per substring, with the hash table index packed into the high bits."""
        table_size = 1 << SUBSTRING_BITS
        positions = (divmod(start, 64) for start in range(0, self.bits, SUBSTRING_BITS))
        values = (
            f"pmod(shiftright(code[{word}], {bit}), {table_size})"
            for word, bit in positions
        )
        substring_exprs = (
            f"{table * table_size} + {value}" for table, value in enumerate(values)
        )
        return codes.selectExpr("*", f"explode({array(substring_exprs)}) AS substring")

    def _with_parts(self, df: DataFrame, key: str) -> DataFrame:
        return with_columns(
            join_stored_groups(df, self.crowded, ["page"], key, how="left"),
            parts="coalesce(parts, 1)",
        )


def _make_probe_handler(
    words: int,
    low_bits: int,
    examined: Accumulator,
    summarise: Callable,
    page: pa.Table,
) -> Callable:
    """Build a handler that scans the page's buckets at Hamming distance `fewest` to `most` from each probe's bucket."""
    num_buckets = 1 << low_bits
    page = page.sort_by("substring")
    ids = page["id"].to_numpy()
    codes = to_matrix(page["code"], words).view(np.uint64)
    sizes = np.bincount(
        page["substring"].to_numpy() % num_buckets, minlength=num_buckets
    )
    offsets = sizes_to_offsets(sizes)
    flip_masks = np.argsort(np.bitwise_count(np.arange(num_buckets)), kind="stable")
    mask_offsets = sizes_to_offsets(np.bincount(np.bitwise_count(flip_masks)))

    def scan_buckets(
        number, code, substring, fewest, most, radius
    ) -> tuple[np.ndarray, ...]:
        num_masks = mask_offsets[most + 1] - mask_offsets[fewest]
        buckets = (substring % num_buckets).repeat(num_masks) ^ flip_masks[
            concat_ranges(mask_offsets[fewest], num_masks)
        ]
        probe = np.arange(len(number)).repeat(num_masks).repeat(sizes[buckets])
        row_idx = concat_ranges(offsets[buckets], sizes[buckets])
        examined.add(len(row_idx))
        diff_bits = codes.take(row_idx, axis=0) ^ code.take(probe, axis=0)
        distances = sum(np.bitwise_count(diff_bits).T, np.int64(0))
        matches = np.flatnonzero(distances <= radius[probe])
        # Deduplicate across tables: only the first table with the smallest substring distance emits the code.
        nearest_table = np.bitwise_count(diff_bits[matches].view(np.uint16)).argmin(
            axis=1
        )
        matches = matches[nearest_table == substring[0] >> SUBSTRING_BITS]
        return number[probe[matches]], ids[row_idx[matches]], distances[matches]

    def process_batch(probes: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            name: probes[name].to_numpy()
            for name in ("substring", "fewest", "most", "radius")
        }
        columns |= {
            "number": np.arange(len(probes)),
            "code": to_matrix(probes["code"], words).view(np.uint64),
        }
        chunk_size = max(
            1, _CODES_PER_STEP // max(len(ids), mask_offsets[columns["most"].max() + 1])
        )
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(probes), chunk_size)
        )
        results = [
            scan_buckets(**{name: values[chunk] for name, values in columns.items()})
            for chunk in chunks
        ]
        return pa.record_batch(summarise(probes, *map(np.concatenate, zip(*results))))

    return process_batch


def _top_k_distances(
    count: int,
    probes: pa.RecordBatch,
    probe: np.ndarray,
    _: np.ndarray,
    distances: np.ndarray,
) -> dict:
    order = np.lexsort((distances, probe))
    top_k = order[
        np.arange(len(order)) - probe[order].searchsorted(probe[order]) < count
    ]
    return {"query": probes["query"].take(probe[top_k]), "distance": distances[top_k]}


def _group_queries_by_code(
    probes: pa.RecordBatch, probe: np.ndarray, ids: np.ndarray, _: np.ndarray
) -> dict:
    blocks = probes["block"].to_numpy()[probe]
    order = np.lexsort((blocks, ids))
    starts = run_starts(ids[order], blocks[order])
    queries = to_list_array(
        probes["query"].take(probe[order]), np.append(starts, len(order))
    )
    return {
        "id": ids[order[starts]],
        "block": blocks[order[starts]],
        "queries": queries,
    }
