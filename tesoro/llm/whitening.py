"""Whiten embeddings: rotate them to their principal components and scale each to variance 1.

1. Entries become whole numbers on a grid of 1/``GRID``, so sums and deviations are exact.
2. Rows get consecutive numbers and their centred values fill the row blocks of a
   distributed ``BlockMatrix``.
3. The transposed matrix times the matrix is the scatter, a small matrix. It is
   summed over many partitions.
4. Its eigenvectors, divided by the root of their variance, make the whitening matrix.
   The block matrix times that one gives the whitened rows.
5. The product of the whitened matrix with itself shows how far their covariance is
   from the identity.

Left out: vectors that are null, empty, of another length than most, or hold an entry
that is null or not finite. Entries beyond ``LARGEST`` count as ``LARGEST``. Repeated rows and
repeated or null keys stay. A component without variance cannot be whitened: its values are null.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .embedlinks import finite, usable_length

GRID = 1024
OFFSET = 100_000
LARGEST = float(1 << 20)
COMPONENTS = 8
BLOCK_ROWS = 8192
#: Row blocks whose products one task adds up.
BLOCKS_PER_TASK = 8


def _gridded(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(row, id, x): consecutive row numbers from 0, the key, and the vector's entries on the grid."""
    length = usable_length(vectors, column)
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * GRID) + OFFSET
    rows = vectors.where((F.size(column) == length) & finite(column)).select(
        F.col(key).alias("id"), F.transform(column, entry).alias("x"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    rows = materialize(rows, "grid_vectors")
    parts = rows.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row for each partition of the input, so a single task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(parts), "part").select((F.col("at") + F.col("shift")).alias("row"), "id", "x")


def _blocks(rows: DataFrame, value: Column, n: int, width: int) -> BlockMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(value).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix.

    All products belong to one small block of the result. Spark adds them in one task unless it is told to split the
    inner dimension, which its Python method has no argument for.
    """
    splits = math.ceil(matrix.numRowBlocks / BLOCKS_PER_TASK)
    other = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _rows(matrix: BlockMatrix) -> DataFrame:
    """(row, values) of a block matrix, without a detour through Python."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model).toDF("row", "vector")
    return MLUtils.convertVectorColumnsToML(rows, "vector").select("row", vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, from the component with most variance down.

    ``key``, ``component`` (from 1), ``n`` vectors in all, ``deviation`` (sum over dimensions of the squared difference
    between n times the entry and the sum of all entries; exact, null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance), ``identity_error`` (largest entry by which the covariance of the whitened
    values differs from the identity) and ``exact_deviation``, the deviation as a decimal.
    """
    rows = materialize(_gridded(vectors, key, column), "numbered_vectors")
    sums = rows.select(F.posexplode("x").alias("dim", "x")).groupBy("dim").agg(F.sum("x").alias("sum"), F.count(F.lit(1)).alias("n"))
    sums = sums.orderBy("dim").collect()
    if not sums:
        return _shaped(rows.select("id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("decimal(38,0)").alias("deviation"),
                                   F.array().cast("array<double>").alias("values")), key, [], 0.0)
    n, total, width = sums[0]["n"], [r["sum"] for r in sums], len(sums)
    mean = F.array(*(F.lit(s / n) for s in total))
    matrix = _blocks(rows, F.zip_with("x", mean, lambda x, m: x - m), n, width)
    variance, axes = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-variance, kind="stable")[:components]
    whole = max(variance.sum(), 0.0)
    usable = variance[order] > max(whole, 1e-9) * width * np.finfo(float).eps
    scaled = axes[:, order] / np.sqrt(np.where(usable, variance[order], np.inf))
    weights = BlockMatrix(rows.sparkSession.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*scaled.shape, scaled.flatten(order="F").tolist()))], 1), width, len(order))
    white = matrix.multiply(weights)
    error = np.abs(_scatter(white) / n - np.eye(len(order)))[np.ix_(usable, usable)].max(initial=0.0)

    exact = "decimal(38,0)"
    apart = F.zip_with("x", F.array(*(F.lit(s) for s in total)), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda a, d: (a + d * d).cast(exact))
    found = rows.select("row", "id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation")).join(_rows(white), "row")
    explained = [(k, float(variance[c] / whole) if whole else 0.0, bool(u)) for k, (c, u) in enumerate(zip(order, usable), 1)]
    return _shaped(found, key, explained, float(error))


def _shaped(found: DataFrame, key: str, explained: list[tuple[int, float, bool]], error: float) -> DataFrame:
    """A row for each component from one row per vector."""
    parts = [F.struct(F.lit(k).alias("component"), F.when(F.lit(use), F.element_at("values", k)).alias("whitened"),
                      F.lit(share).alias("explained")) for k, share, use in explained]
    parts = F.array(*parts) if parts else F.array().cast("array<struct<component:int,whitened:double,explained:double>>")
    return found.select("id", "n", "deviation", F.explode(parts).alias("part")).select(
        F.col("id").alias(key), "part.component", "n", F.col("deviation").try_cast("long").alias("deviation"), "part.whitened",
        "part.explained", F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first components of every embedding, whitened over all of them."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
