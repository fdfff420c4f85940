"""PCA whitening of embeddings with MLlib block matrices, so that a few directions don't dominate distances.

The centred rows form a tall block matrix A. The scatter matrix A'A is small, so its eigenvectors are computed on the
driver. The whitened rows are A W, where W holds the leading eigenvectors divided by the square roots of their
eigenvalues.

MLlib partitions a product with a square grid over the result. A'A is a single block, so one task would receive all of
A, and A W has a single block column, so only a few tasks would. To increase parallelism, the blocks are staggered
across several block columns, called lanes. Multiplying two copies with different strides gives one partial scatter
matrix per pair of lanes, and these sum to A'A. Likewise, multiplying by a block-diagonal matrix of copies of W
projects each lane in separate tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coilwatch.errors import InputError
from coilwatch.functions.literals import array, double, identifier
from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.functions.numeric import all_finite
from coilwatch.llm.corpus import restore_input_columns, nest_input_columns
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.joins import broadcast_if_small
from coilwatch.operators.ordered import with_row_number
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

# A variance is treated as zero if it is at most this fraction of the largest, or within rounding error of the mean.
MIN_VARIANCE_RATIO = 1e-12

_BLOCK_SCHEMA = StructType().add("block", "long").add("matrix", MatrixUDT())
# Value of the MatrixUDT `type` field for dense matrices.
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class BlockSettings:
    """Block sizing: about `block_values` values per block and `task_blocks` blocks per task.

    MLlib plans a product block by block on the driver, so matrices are multiplied in panels of at most `panel_blocks`.
    """

    block_values: int = 1 << 17
    task_blocks: int = 32
    panel_blocks: int = 1 << 17


@dataclass(frozen=True)
class _Panel:
    """Consecutive blocks of the same shape as (block, matrix) rows, with `chunks` mapping row chunks to blocks."""

    entries: DataFrame
    chunks: DataFrame
    blocks: int
    lanes: int
    height: int
    width: int

    def staggered(self, stride: int = 1) -> BlockMatrix:
        """Build a BlockMatrix that assigns blocks to lanes round-robin, `stride` blocks at a time."""
        num_lanes = self.lanes
        height = self.height
        width = self.width
        blocks = self.entries.selectExpr(
            f"struct(block, block DIV {stride} % {num_lanes})", "matrix"
        )
        # The constructor makes this same call for an RDD, but first converts every entry to a Python float.
        java_matrix = callMLlibFunc(
            "createBlockMatrix",
            blocks,
            height,
            width,
            self.blocks * height,
            num_lanes * width,
        )
        return BlockMatrix(java_matrix, height, width)

    def partial_scatters(self) -> BlockMatrix:
        return self.staggered(self.lanes).transpose().multiply(self.staggered())

    def times(self, matrix: np.ndarray) -> BlockMatrix:
        block = DenseMatrix(*matrix.shape, matrix.ravel(order="F"))
        num_lanes = self.lanes
        sc = self.entries.sparkSession.sparkContext
        diagonal = sc.parallelize(
            [((lane, lane), block) for lane in range(num_lanes)], num_lanes
        )
        return self.staggered().multiply(
            BlockMatrix(diagonal, *matrix.shape, *(num_lanes * n for n in matrix.shape))
        )


class RowBlocks:
    """A DataFrame's vector column, indexed into row blocks in read order.

    Rows are dropped if their vector is null, empty, or contains a null or non-finite value. All other rows are kept,
    including duplicates, and no other column is inspected. Vectors of different lengths raise InputError.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str = "embedding",
        blocking: BlockSettings = BlockSettings(),
    ):
        vectors = nest_input_columns(
            df, vector=f"CAST({identifier(column)} AS ARRAY<DOUBLE>)"
        ).where(all_finite("vector"))
        keyed_rows = materialize(
            vectors.selectExpr("row", "monotonically_increasing_id() AS key"), "vectors"
        )
        self.rows = with_columns(
            keyed_rows, vector=f"CAST(row.{identifier(column)} AS ARRAY<DOUBLE>)"
        )
        length_stats = aggregate(
            self.rows,
            [],
            rows="count(1)",
            least="min(size(vector))",
            most="max(size(vector))",
        )
        self.count, min_width, self.width = length_stats.fillna(0).first()
        if min_width != self.width:
            raise InputError(
                f"The vectors in {column} have from {min_width} to {self.width} entries"
            )
        # Each partition's keys start at a multiple of 2^33, so a power-of-two size aligns chunks with partitions.
        self.chunk_rows = (
            1 << max(1, blocking.block_values // max(self.width, 1)).bit_length() - 1
        )
        self.blocking = blocking
        chunks = aggregate(
            self.rows, [f"key DIV {self.chunk_rows} AS chunk"], rows="count(1)"
        )
        self.chunks = materialize(with_row_number(chunks, [], ["chunk"]), "chunks")

    def mean(self) -> np.ndarray:
        means = aggregate(
            self.rows.selectExpr("posexplode(vector)"), ["pos"], mean="avg(col)"
        )
        return means.toArrow().sort_by("pos")["mean"].to_numpy()

    def covariance(self, centre: np.ndarray) -> np.ndarray:
        """Return the scatter matrix around `centre`, divided by the row count."""
        scatter = np.zeros((self.width, self.width))
        for panel in self.panels(centre):
            scatter += (
                panel.partial_scatters()
                .blocks.map(lambda block: block[1].toArray())
                .treeReduce(add)
            )
        return scatter / max(self.count, 1)

    def projected(self, centre: np.ndarray, matrix: np.ndarray, name: str) -> DataFrame:
        """Return the rows with their centred vectors multiplied by `matrix` in column `name`."""
        spark, panel_results = self.rows.sparkSession, []
        for panel in self.panels(centre) if matrix.size else ():
            blocks = panel.times(matrix).blocks.map(
                lambda block: (block[0][0], block[1].toArray().tobytes())
            )
            blocks_with_chunks = spark.createDataFrame(
                blocks, "block BIGINT, entries BINARY"
            ).join(panel.chunks, "block")
            unpack = partial(_unpack_blocks, self.chunk_rows, matrix.shape[1])
            panel_results.append(
                materialize(
                    blocks_with_chunks.mapInArrow(
                        unpack, "key BIGINT, product ARRAY<DOUBLE>"
                    ),
                    "projected",
                )
            )
        if not panel_results:
            return restore_input_columns(
                self.rows, **{name: "CAST(array() AS ARRAY<DOUBLE>)"}
            )
        return restore_input_columns(
            self.rows.join(union_by_name(panel_results), "key"), **{name: "product"}
        )

    def panels(self, centre: np.ndarray) -> Iterator[_Panel]:
        panel_size = self.blocking.panel_blocks
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        panel_aggs = {
            "first": "min(chunk)",
            "last": "max(chunk)",
            "blocks": "count(1)",
            "height": "max(rows)",
        }
        for _, first_chunk, last_chunk, num_blocks, height in aggregate(
            self.chunks, [f"(place - 1) DIV {panel_size}"], **panel_aggs
        ).collect():
            num_lanes = math.ceil(
                math.sqrt(
                    max(
                        min(parallelism, num_blocks),
                        num_blocks / self.blocking.task_blocks,
                    )
                )
            )
            chunks = with_columns(
                self.chunks.where(f"chunk BETWEEN {first_chunk} AND {last_chunk}"),
                block=f"(place - 1) % {panel_size}",
            )
            chunks = broadcast_if_small(chunks.select("chunk", "block", "rows"))
            rows = self.rows.where(
                f"key >= {first_chunk * self.chunk_rows} AND key < {(last_chunk + 1) * self.chunk_rows}"
            )
            rows = rows.selectExpr(
                f"key DIV {self.chunk_rows} AS chunk",
                f"key % {self.chunk_rows} AS line",
                "vector",
            )
            partitioned_rows = (
                rows.join(chunks, "chunk")
                .select("block", "line", "vector")
                .repartition(num_lanes * num_lanes, "block")
            )
            packed_blocks = partitioned_rows.groupBy("block").applyInArrow(
                _make_block_packer(height, centre), _BLOCK_SCHEMA
            )
            # MLlib reads each operand twice, to plan and to multiply. Lost blocks are recomputed from the stored rows.
            try:
                yield _Panel(
                    packed_blocks.persist(StorageLevel.DISK_ONLY),
                    chunks,
                    num_blocks,
                    num_lanes,
                    height,
                    self.width,
                )
            finally:
                packed_blocks.unpersist()


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: the `mean` and principal `axes` (one per row), ordered by descending `variances` (divisor n).

    Each axis is signed so that its largest-magnitude entry is positive. Axes with equal variance may be any orthogonal
    basis of their subspace.
    """

    mean: list[float]
    axes: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def fit(cls, blocks: RowBlocks, components: int | None = None) -> "Whitening":
        """Fit up to `components` axes. Zero-variance directions can't be whitened, so fewer than two rows give none."""
        mean = blocks.mean()
        covariance = blocks.covariance(mean)
        if not np.isfinite(covariance).all():
            raise InputError(
                "The vectors are too large for their covariance to be a double"
            )
        variances, axes = (
            part.T[::-1][:components] for part in np.linalg.eigh(covariance)
        )
        has_variance = variances > MIN_VARIANCE_RATIO * max(
            variances.max(initial=0), MIN_VARIANCE_RATIO * mean @ mean
        )
        axes = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
            for axis in axes[has_variance]
        ]
        return cls(
            mean.tolist(),
            axes,
            variances[has_variance].tolist(),
            float(covariance.trace()),
        )

    def transform(self, blocks: RowBlocks, name: str = "whitened") -> DataFrame:
        """Return the valid rows with all their columns, adding or replacing column `name` with the whitened vector."""
        if blocks.count and blocks.width != len(self.mean):
            raise InputError(
                f"The vectors have {blocks.width} entries, and the whitening is for {len(self.mean)}"
            )
        return blocks.projected(
            np.array(self.mean), np.array(self.axes).T / np.sqrt(self.variances), name
        )

    def save(self, store: Store, name: str = "whitening") -> None:
        store.write_document(name, vars(self))

    @classmethod
    def load(cls, store: Store, name: str = "whitening") -> "Whitening":
        return cls(**store.read_document(name))


def whitened_components(
    df: DataFrame, components: int, column: str = "embedding"
) -> DataFrame:
    """Fit and evaluate a whitening model, returning one row per valid input row and 1-based `component`.

    Adds the `whitened` value, the component's `explained` variance ratio, and `identity_error`, the maximum deviation
    of the recomputed covariance of the whitened values from the identity. Input columns with the same names are
    replaced. Empty input returns no rows.
    """
    blocks = RowBlocks(df, column)
    whitening = Whitening.fit(blocks, components)
    whitened = whitening.transform(blocks)
    explained_ratios = array(
        double(variance / whitening.total_variance) for variance in whitening.variances
    )
    rows = nest_input_columns(whitened).selectExpr("row", "posexplode(row.whitened)")
    error = identity_error(whitened, len(whitening.axes))
    return restore_input_columns(
        rows,
        component="pos + 1",
        whitened="col",
        explained=f"double({explained_ratios}[pos])",
        identity_error=double(error),
    )


def identity_error(df: DataFrame, width: int, column: str = "whitened") -> float:
    """Return the maximum absolute deviation of a column's covariance from the identity. Intended for small `width`."""
    values = [f"{identifier(column)}[{index}]" for index in range(width)]
    deviations = (
        f"abs(covar_pop({a}, {b}) - {int(a == b)})"
        for index, a in enumerate(values)
        for b in values[index:]
    )
    return df.selectExpr(f"array_max({array(deviations)})").first()[0] if width else 0.0


def _make_block_packer(
    height: int, centre: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    schema = to_arrow_schema(_BLOCK_SCHEMA)
    matrix_metadata = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": height,
        "numCols": len(centre),
        "isTransposed": False,
    }

    def pack_block(rows: pa.Table) -> pa.Table:
        # Zero-pad partial blocks, which leaves the scatter matrix unchanged.
        block = np.zeros((height, len(centre)))
        block[rows["line"].to_numpy()] = to_matrix(rows["vector"], len(centre)) - centre
        matrix = matrix_metadata | {"values": block.ravel(order="F")}
        return pa.table({"block": rows["block"][:1], "matrix": [matrix]}, schema=schema)

    return pack_block


def _unpack_blocks(
    chunk_rows: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        product = np.frombuffer(block["entries"]).reshape(-1, width)[: block["rows"]]
        keys = block["chunk"] * chunk_rows + np.arange(block["rows"])
        yield pa.record_batch({"key": keys, "product": from_matrix(product)})
