"""PCA whitening of embeddings with MLlib's BlockMatrix.

Centred rows are packed into blocks within their input partitions. The scatter matrix is computed as X^T X,
its eigenvectors come from a local ``eigh``, and a second multiplication projects the rows.

MLlib partitions a multiplication over a square grid of tasks, so a tall-and-skinny matrix would use one task
for the scatter matrix and only a few for the projection. Blocks are therefore distributed round-robin across
several block columns. The scatter matrix is then computed as a grid of partial sums, and the projection uses
a block-diagonal matrix that repeats one block. MLlib also collects block indices on the driver, so each
multiplication is limited to a bounded batch of blocks, called a *panel*.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from cabtrace.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    map_partitions,
    map_slices,
    quoted,
)
from cabtrace.llm.spans import positional_column_names
from cabtrace.sources.scratch import materialize, staged
from cabtrace.sources.tables import create_empty_df, read_table, create_df_from_columns

# A component variance below this fraction of the largest is treated as rounding error.
_EPSILON = 1e-12

# The struct schema of an MLlib local matrix, and the type code for a dense matrix.
_MATRIX = MatrixUDT.sqlType().toNullable()
_DENSE = 1

_MODEL_SCHEMA = "n bigint, sums array<double>, components array<double>, variances array<double>, total_variance double"


@dataclass(frozen=True)
class BlockConfig:
    """Block size in bytes and number of block files per panel. Neither affects the result."""

    block_bytes: int = 2**21
    panel_files: int = 2_048


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors with element-wise totals ``sums``.

    The columns of ``components`` are unit eigenvectors of the population covariance (divisor ``n``), in
    descending eigenvalue order. ``variances`` holds the eigenvalues, and ``total_variance`` is the trace.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix for centred rows. Zero-variance components map to 0."""
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that later jobs can `whiten` into the same space."""
        fields = (
            self.n,
            self.sums,
            self.components.ravel(),
            self.variances,
            self.total_variance,
        )
        create_df_from_columns(
            spark, _MODEL_SCHEMA, *([field] for field in fields)
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, with no loss of precision."""
        table = read_table(spark, path, StructType.fromDDL(_MODEL_SCHEMA)).toArrow()
        n, sums, components, variances, total_variance = (
            column.to_numpy()[0] for column in table
        )
        return cls(
            int(n),
            sums,
            components.reshape(len(sums), len(variances)),
            variances,
            float(total_variance),
        )


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    vector_col: str = "embedding",
    blocking: BlockConfig = BlockConfig(),
) -> Whitening:
    """Fit a whitening model on all valid vectors, keeping the top ``components`` (all by default).

    A vector is valid if all its elements are finite and it has the most common length among such vectors,
    with ties going to the greater length. Null and empty vectors are invalid. Rows are not deduplicated, and
    only ``vector_col`` is read. Each component's largest-magnitude element is positive; for equal eigenvalues,
    the basis is arbitrary. If there are no valid vectors, the model has no components.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    n, sums, covariance = _moments(df, vector_col, blocking)
    if not n:
        return Whitening(0, sums, covariance, np.zeros(0), 0.0)
    eigvals, eigvecs = (
        array[..., ::-1][..., :components] for array in np.linalg.eigh(covariance)
    )
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    # Centring also introduces rounding error, proportional to the mean.
    noise_floor = max(_EPSILON * eigvals[0], np.sum((_EPSILON * sums / n) ** 2))
    return Whitening(
        n,
        sums,
        eigvecs * signs,
        np.where(eigvals > noise_floor, eigvals, 0.0),
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    carry: Sequence[str] = ("vec_id",),
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the ``carry`` columns and ``whitened`` vector for each valid vector of the model's dimension.

    Other rows are dropped, so an empty input or model returns no rows. Rows are transformed independently,
    regardless of their ids, and duplicates are preserved. ``whitened`` replaces any ``carry`` column of the
    same name. The result is materialized.
    """
    carry_cols = [name for name in carry if name.lower() != "whitened"]
    centred_blocks = _build_centred_blocks(
        df, vector_col, carry_cols, model.mean, blocking
    )
    label_type = centred_blocks.schema["labels"].dataType.elementType
    schema = StructType(
        [
            StructField("label", label_type),
            *StructType.fromDDL("whitened array<double>"),
        ]
    )

    with staged(centred_blocks, "blocks", LARGE_ROW_PARQUET_OPTIONS) as blocks:
        panel_dfs = [
            panel.times(model.matrix, schema)
            for panel in _iter_panels(blocks, len(model.sums), blocking)
        ]
    panel_dfs = panel_dfs or [create_empty_df(df.sparkSession, schema)]
    columns = [
        *(f"label.{name}" for name in positional_column_names(carry_cols)),
        "whitened",
    ]
    return (
        reduce(lambda acc, panel_df: acc.union(panel_df), panel_dfs)
        .select(*columns)
        .toDF(*carry_cols, "whitened")
    )


def identity_error(whitened: DataFrame, blocking: BlockConfig = BlockConfig()) -> float:
    """Return the maximum absolute difference between the covariance of `whiten`'s output and the identity."""
    *_, covariance = _moments(whitened, "whitened", blocking)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _moments(
    df: DataFrame, vector_col: str, blocking: BlockConfig
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, element-wise sum and covariance of the valid vectors."""
    vectors = _filter_valid_vectors(df, vector_col)
    length_counts = vectors.groupBy(size("vector").alias("size")).count()
    n, dim = length_counts.select(F.max(struct("count", "size"))).first()[0] or (0, 0)
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    elements = vectors.where(size("vector") == dim).select(posexplode("vector"))
    sums = np.array(
        [total for _, total in sorted(elements.groupBy("pos").sum("col").collect())]
    )
    with staged(
        _build_centred_blocks(df, vector_col, [], sums / n, blocking),
        "blocks",
        LARGE_ROW_PARQUET_OPTIONS,
    ) as blocks:
        return (
            n,
            sums,
            sum(panel.scatter() for panel in _iter_panels(blocks, dim, blocking)) / n,
        )


def _filter_valid_vectors(
    df: DataFrame, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols`` and ``vector`` (cast to doubles) for rows with a non-empty, all-finite vector."""
    # These functions support codegen, unlike lambdas. A null element makes array_contains return null,
    # so those rows are dropped too.
    is_bounded = (array_min("vector") > -math.inf) & (array_max("vector") < math.inf)
    vectors = df.select(
        *extra_cols, quoted(vector_col).cast("array<double>").alias("vector")
    )
    return vectors.where(is_bounded & ~array_contains("vector", math.nan))


def _build_centred_blocks(
    df: DataFrame,
    vector_col: str,
    carry: Sequence[str],
    mean: np.ndarray,
    blocking: BlockConfig,
) -> DataFrame:
    """Pack centred rows into one ``matrix`` per ``block``, with their ``carry`` columns as ``labels``."""
    fields = (
        quoted(name).alias(alias)
        for name, alias in zip(carry, positional_column_names(carry))
    )
    valid_df = _filter_valid_vectors(
        df, vector_col, struct(lit(True).alias("present"), *fields).alias("label")
    )
    labels_field = StructField(
        "labels", ArrayType(valid_df.schema.toNullable()["label"].dataType)
    )

    def to_block(labels: pa.Array, vectors: pa.Array) -> Columns:
        centred = vectors.flatten().to_numpy().reshape(len(vectors), -1) - mean
        return pa.ListArray.from_arrays([0, len(vectors)], labels), [
            _matrix_to_struct(centred)
        ]

    schema = StructType([labels_field, StructField("matrix", _MATRIX)])
    blocks = map_slices(
        valid_df.where(size("vector") == len(mean)),
        to_block,
        schema,
        blocking.block_bytes,
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _iter_panels(
    blocks: DataFrame, dim: int, blocking: BlockConfig
) -> Iterator["_Panel"]:
    for files in batched(_list_input_files(blocks), blocking.panel_files):
        panel_df = blocks.sparkSession.read.schema(blocks.schema).parquet(*files)
        block_ids, row_counts = (
            column.to_numpy()
            for column in panel_df.select("block", "matrix.numRows").toArrow()
        )
        if len(block_ids):
            yield _Panel(
                panel_df,
                block_ids,
                (int(row_counts.max()), dim),
                math.ceil(math.sqrt(len(files))),
            )


class _Panel:
    """A batch of materialized blocks, indexed in ``block_ids`` order on a grid of ``side`` block columns.

    ``shape`` is the maximum block shape. Blocks with fewer rows need no padding, because no multiplication
    pairs the rows of different blocks.
    """

    def __init__(
        self,
        blocks: DataFrame,
        block_ids: np.ndarray,
        shape: tuple[int, int],
        side: int,
    ) -> None:
        indices = create_df_from_columns(
            blocks.sparkSession,
            "block bigint, number bigint",
            block_ids,
            np.arange(len(block_ids)),
        )
        self._blocks = _with_local_matrices(blocks).join(broadcast(indices), "block")
        self._count = len(block_ids)
        self._shape = shape
        self._side = side

    def scatter(self) -> np.ndarray:
        side, dim = self._side, self._shape[1]
        left, right = (
            _to_block_matrix(
                self._blocks,
                f"number, {column_expr} % {side}",
                self._shape,
                (self._count, side),
            )
            for column_expr in ("number", f"(number DIV {side})")
        )
        partial_sums = _block_matrix_to_df(left.transpose().multiply(right)).select(
            posexplode("matrix.values")
        )
        totals = (
            partial_sums.groupBy("pos")
            .agg(F.sum("col").alias("total"))
            .toArrow()
            .sort_by("pos")
        )
        return totals["total"].to_numpy().reshape(dim, dim)

    def times(self, matrix: np.ndarray, schema: StructType) -> DataFrame:
        """Multiply each row by ``matrix`` and return a materialized table of labels and products."""
        side = self._side
        spark = self._blocks.sparkSession
        left = _to_block_matrix(
            self._blocks,
            f"number DIV {side}, number % {side}",
            self._shape,
            (-(-self._count // side), side),
        )
        matrix_table = pa.table(
            {"matrix": pa.array([_matrix_to_struct(matrix)], to_arrow_type(_MATRIX))}
        )
        with staged(spark.createDataFrame(matrix_table), "factor") as factor:
            diagonal = _with_local_matrices(factor).selectExpr(
                "*", f"explode(sequence(0L, {side - 1})) AS n"
            )
            product = _block_matrix_to_df(
                left.multiply(
                    _to_block_matrix(diagonal, "n, n", matrix.shape, (side, side))
                )
            )
            projected = product.selectExpr(f"row * {side} + column AS number", "matrix")
            labelled = (
                self._blocks.select("number", "labels")
                .hint("merge")
                .join(projected, "number")
            )
            return materialize(
                map_partitions(labelled, _blocks_to_rows, schema), "whitened"
            )


def _blocks_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for labels, matrix in zip(batch["labels"], batch["matrix"]):
            order = "C" if matrix["isTransposed"].as_py() else "F"
            rows = (
                matrix["values"].values.to_numpy().reshape(len(labels), -1, order=order)
            )
            yield labels.values, pa.FixedSizeListArray.from_arrays(
                rows.ravel(), rows.shape[1]
            )


def _matrix_to_struct(matrix: np.ndarray) -> dict:
    shape = dict(zip(("numRows", "numCols"), matrix.shape))
    return {"type": _DENSE, **shape, "values": matrix.ravel(), "isTransposed": True}


def _with_local_matrices(df: DataFrame) -> DataFrame:
    """Re-read a materialized table with its ``matrix`` struct typed as an MLlib local matrix."""
    fields = [
        StructField("matrix", MatrixUDT()) if field.name == "matrix" else field
        for field in df.schema
    ]
    return df.sparkSession.read.schema(StructType(fields)).parquet(
        *_list_input_files(df)
    )


def _list_input_files(df: DataFrame) -> list[str]:
    return sorted(map(unquote, df.inputFiles()))


def _to_block_matrix(
    blocks: DataFrame, index_expr: str, shape: tuple[int, int], grid: tuple[int, int]
) -> JavaObject:
    """Build a BlockMatrix with each ``matrix`` at the block row and column given by ``index_expr``.

    PySpark's wrapper class makes the same call, but first pickles every element through Python.
    """
    indexed_blocks = blocks.selectExpr(f"struct({index_expr})", "matrix")
    return callMLlibFunc(
        "createBlockMatrix",
        indexed_blocks,
        *shape,
        shape[0] * grid[0],
        shape[1] * grid[1],
    )


def _block_matrix_to_df(block_matrix: JavaObject) -> DataFrame:
    blocks = callMLlibFunc("getMatrixBlocks", block_matrix).toDF("place", "matrix")
    return blocks.select("place.*", unwrap_udt("matrix")).toDF(
        "row", "column", "matrix"
    )
