"""Nearest neighbours by cosine, through multi-index hashing of learned binary codes.

The index gives each query all codes up to a fixed margin beyond its nearest ones. Only these candidates' vectors are
fetched, and ranked by their true cosine. Equal queries are asked once, and of a crowd of equal vectors only as many
take part as a query can return, so copies cost no more than their number.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.errors import InputError
from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.functions.numeric import is_finite
from coilwatch.llm.binary_codes import Quantiser, rescale_vectors
from coilwatch.llm.corpus import bounded_sample, join_skewed, deduplicate_by_id
from coilwatch.llm.multi_index import PAGE_ROWS, MultiIndex
from coilwatch.operators.frames import aggregate, with_columns, num_compute_partitions
from coilwatch.operators.joins import streaming_cogroup
from coilwatch.operators.ordered import top_n_per_group
from coilwatch.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# A block of queries has about so many numbers, and a task ranks about so many candidates.
BLOCK_VALUES = 1 << 20
TASK_CANDIDATES = 1 << 17

_VECTOR_KEYS = ["code", "digest"]
_VALUES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class HashingSettings:
    """Codes have `bits` bits, a multiple of 64, and are learned from at most `sample_rows` vectors.

    A search takes all codes up to `margin_bits` beyond the k-th nearest; more raise the recall. A page of the index
    holds about `page_rows` codes.
    """

    bits: int = 256
    sample_rows: int = 10_000
    margin_bits: int = 20
    page_rows: int = PAGE_ROWS
    seed: int = 42

    def __post_init__(self):
        if (
            self.bits < 64
            or self.bits % 64
            or min(self.sample_rows, self.page_rows) < 1
            or self.margin_bits < 0
        ):
            raise InputError(f"{self} is out of range")


class CodeIndex:
    """The codes of all usable rows of a table with `vec_id` and `embedding`; other columns are not read.

    Vectors that are null, empty or zero, or hold a null or non-finite component, take no part, and neither do rows
    without a vec_id. Of usable rows that share a vec_id, the greatest vector is taken. A vector of another length than
    the commonest has no cosine with these: a warning counts such rows, and `misfits` lists them. The same holds for
    queries. An empty table finds nothing.
    """

    def __init__(
        self, embeddings: DataFrame, hashing: HashingSettings = HashingSettings()
    ):
        vectors = _filter_valid_embeddings(embeddings)
        lengths = aggregate(
            with_columns(vectors, length="size(embedding)"), ["length"], rows="count(1)"
        )
        self.hashing, self.examined = hashing, 0
        self.length, self.rows = lengths.orderBy(F.desc("rows"), "length").first() or (
            1,
            0,
        )
        vectors = self._fitting(vectors, "vectors")
        sample = bounded_sample(
            vectors, self.rows, "vec_id", hashing.sample_rows, hashing.seed
        ).toArrow()
        points = to_matrix(sample.sort_by("vec_id")["embedding"], self.length)
        self.quantiser = Quantiser.fit(
            points if len(points) else np.eye(self.length), hashing.bits, hashing.seed
        )
        self.coded = materialize(self._with_codes(vectors), "codes")

    def misfits(self, embeddings: DataFrame) -> DataFrame:
        """The usable rows of a table that are left out for their length."""
        return _filter_valid_embeddings(embeddings).where(
            f"size(embedding) != {self.length}"
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Each query's `k` nearest found: query_id, `rank` from 1, vec_id and `score`, their exact cosine.

        A query never finds the row with its own vec_id, ties go to the smaller vec_id, and with fewer than `k`
        candidates it gets them all. Afterwards `examined` is the number of codes that the probes met.
        """

        def best(scored: DataFrame, query: str, count: int) -> DataFrame:
            rank = (
                f"row_number() OVER (PARTITION BY {query} ORDER BY score DESC, vec_id)"
            )
            return with_columns(scored, rank=rank).where(f"rank <= {count}")

        with Workspace(queries.sparkSession) as work:
            queries = work.table(
                self._with_codes(
                    self._fitting(_filter_valid_embeddings(queries), "queries")
                ),
                "queries",
            )
            firsts = aggregate(queries, _VECTOR_KEYS, vec_id="min(vec_id)").select(
                "vec_id"
            )
            blocks = max(1, math.ceil(queries.count() * self.length / BLOCK_VALUES))
            distinct = with_columns(
                queries.join(firsts, "vec_id"),
                block=f"pmod(xxhash64(vec_id), {blocks})",
            )
            distinct = work.table(
                distinct.withColumnRenamed("vec_id", "query"), "queries"
            )

            # One more than asked for, since a query may find itself.
            contenders = top_n_per_group(
                self.coded.drop("embedding"), _VECTOR_KEYS, ["vec_id"], "vec_id", k + 1
            )
            codes = work.table(contenders.selectExpr("vec_id AS id", "code"), "codes")
            index = MultiIndex(codes, self.hashing.bits, work, self.hashing.page_rows)
            radii = index.with_radii(distinct.select("query", "code", "block"), k + 1)
            wanted = work.table(
                index.within(
                    with_columns(radii, radius=f"radius + {self.hashing.margin_bits}")
                ),
                "wanted",
            )
            self.examined = index.examined.value

            nearest = best(
                self._scores(wanted, distinct, blocks, k + 1), "query", k + 1
            )
            answers = nearest.join(distinct.drop("embedding"), "query")
            found = join_skewed(
                queries.selectExpr("vec_id AS query_id", *_VECTOR_KEYS),
                answers,
                _VECTOR_KEYS,
                work,
            )
            found = best(found.where("vec_id != query_id"), "query_id", k)
            return materialize(
                found.select("query_id", "rank", "vec_id", "score"), "neighbours"
            )

    def _scores(
        self, wanted: DataFrame, queries: DataFrame, blocks: int, count: int
    ) -> DataFrame:
        """A candidate's vector goes once to each block of queries that wants it, with the list of these queries."""
        [candidates] = wanted.selectExpr("coalesce(sum(size(queries)), 0)").first()
        lanes = candidates // (blocks * TASK_CANDIDATES) + 1
        hosts = queries.selectExpr(
            "query", "embedding", "block", f"explode(sequence(0, {lanes - 1})) AS lane"
        )
        guests = wanted.withColumnRenamed("id", "vec_id").join(
            self.coded.drop(*_VECTOR_KEYS), "vec_id"
        )
        guests = with_columns(guests, lane=f"pmod(xxhash64(vec_id), {lanes})")
        receive = partial(_make_query_handler, self.length, count)
        schema = "query BIGINT, vec_id BIGINT, score DOUBLE"
        return streaming_cogroup(
            hosts,
            guests,
            ["block", "lane"],
            receive,
            schema,
            num_compute_partitions(wanted, candidates),
        )

    def _fitting(self, vectors: DataFrame, name: str) -> DataFrame:
        if misfits := vectors.where(f"size(embedding) != {self.length}").count():
            log.warning(
                "%d %s are left out, as they do not have %d components",
                misfits,
                name,
                self.length,
            )
        return vectors.where(f"size(embedding) = {self.length}")

    def _with_codes(self, vectors: DataFrame) -> DataFrame:
        quantiser, length = self.quantiser, self.length

        @F.arrow_udf("ARRAY<BIGINT>")
        def code(embeddings: pa.Array) -> pa.Array:
            return from_matrix(quantiser.encode(to_matrix(embeddings, length)))

        return with_columns(
            vectors.withColumn("code", code("embedding")), digest="xxhash64(embedding)"
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite('x')} IS TRUE) AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_id(vectors, "vec_id", "embedding")


def _make_query_handler(
    length: int, count: int, block: pa.Table
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def vectors_and_norms(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = rescale_vectors(to_matrix(rows["embedding"], length))
        return vectors, np.sqrt((vectors * vectors).sum(axis=1))

    block = block.sort_by("query")
    query_ids, (queries, query_norms) = block["query"].to_numpy(), vectors_and_norms(
        block
    )

    def answer(candidates: pa.RecordBatch) -> pa.RecordBatch:
        vectors, norms = vectors_and_norms(candidates)
        query = query_ids.searchsorted(candidates["queries"].flatten().to_numpy())
        row = np.arange(len(vectors)).repeat(
            candidates["queries"].value_lengths().to_numpy()
        )
        # Summed row by row, so that equal vectors get equal scores wherever they stand.
        steps = np.array_split(
            np.arange(len(row)), len(row) * length // _VALUES_PER_STEP + 1
        )
        products = np.concatenate(
            [(vectors[row[some]] * queries[query[some]]).sum(axis=1) for some in steps]
        )
        scores = products / (norms[row] * query_norms[query])
        ids = candidates["vec_id"].to_numpy()[row]
        order = np.lexsort((ids, -scores, query))
        best = order[
            np.arange(len(order)) - query[order].searchsorted(query[order]) < count
        ]
        return pa.record_batch(
            {
                "query": query_ids[query[best]],
                "vec_id": ids[best],
                "score": scores[best],
            }
        )

    return answer
