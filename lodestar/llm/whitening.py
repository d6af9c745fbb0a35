"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Centred rows are laid out as the blocks of a distributed matrix. Its transpose times itself gives
the scatter matrix, as small as a vector is long; its eigenvectors, scaled, form the whitening
matrix, and one more distributed product projects every row onto it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.relational import materialize

BLOCK_ENTRIES = 1 << 15  # larger arrays are costly for the collector
GRID = 1024
SHIFT = 100_000
_LARGEST = float(1 << 42)
_NO_VARIANCE = 1e-12


def _grid_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x) of every usable vector, its entries as whole numbers on a grid."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & usable)
    return rows.select("id", F.transform("vector", lambda c: F.floor(c * GRID) + SHIFT).alias("x"))


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """(turn, ids, x): slices of the rows, numbered within their partition."""
    height = max(1, BLOCK_ENTRIES // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for start in range(0, batch.num_rows, height):
                part = batch.slice(start, height)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                x = part.column("x").flatten().to_numpy().tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([turn], pa.int32()), ids, pa.array([x])], ["turn", "ids", "x"])
                turn += 1

    return rows.mapInArrow(run, f"turn int, ids array<{rows.schema['id'].dataType.simpleString()}>, x binary")


def _column_sums(blocks: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of each column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column("x"):
                rows = np.frombuffer(x.as_py(), dtype=np.int64).reshape(-1, width)
                yield pa.RecordBatch.from_pydict({"place": np.arange(width + 1), "total": np.append(rows.sum(axis=0), len(rows))})

    sums = blocks.select("x").mapInArrow(run, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    *columns, count = [int(row["total"]) for row in sums.orderBy("place").collect()]
    return count, columns


def _matrix(blocks: DataFrame, sums: list[int], count: int) -> BlockMatrix:
    """The rows less their mean, as a distributed matrix with a row of blocks for each slice."""
    width = len(sums)
    whole = np.array([total // count for total in sums], dtype=np.int64)
    rest = np.array([total % count / count for total in sums])

    def centred(row) -> tuple[tuple[int, int], DenseMatrix]:
        x = np.frombuffer(row["x"], dtype=np.int64).reshape(-1, width) - whole - rest
        return (row["block"], 0), DenseMatrix(len(x), width, x.ravel(), isTransposed=True)

    height = max(1, BLOCK_ENTRIES // width)
    last = blocks.agg(F.max("block")).first()[0]
    return BlockMatrix(blocks.select("block", "x").rdd.map(centred), height, width, (last + 1) * height, width)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transposed matrix times the matrix.

    The product is one block. Its sum over the rows is cut into ``splits`` parts that are added up
    in the end; only the JVM's form of ``multiply`` takes that number.
    """
    own = matrix._java_matrix_wrapper
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", own._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _whitened(blocks: DataFrame, projected: DataFrame, sums: list[int], count: int) -> DataFrame:
    """(id, deviation, whitened): a row for each vector."""
    width = len(sums)
    most = (1 << 63) - 1

    def deviations(x: np.ndarray) -> list[int | None]:
        furthest = count * int(np.abs(x).max()) + max(map(abs, sums))
        kind = np.int64 if width * furthest ** 2 <= most else object
        apart = x.astype(kind) * count - np.array(sums, dtype=kind)
        return [int(d) if d <= most else None for d in (apart * apart).sum(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = np.frombuffer(batch.column("x")[i].as_py(), dtype=np.int64).reshape(-1, width)
                values = np.frombuffer(batch.column("values")[i].as_py())
                bounds = np.arange(len(x) + 1, dtype=np.int32) * (len(values) // len(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(deviations(x), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], ["id", "deviation", "whitened"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.join(projected, "block").select("ids", "x", "values").mapInArrow(
        run, f"id {kind}, deviation long, whitened array<double>")


def whiten_embeddings(vectors: DataFrame, components: int = 8, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Return (id, component, n, deviation, whitened, explained, identity_error).

    Entries are taken on a grid of 1/1024, so that sums over them are exact. Each usable vector
    gives a row for each of the ``components`` with the largest variance, numbered from 1: its
    ``whitened`` coordinate and the share of all variance that the component explains.
    ``deviation`` is the squared distance of the vector from the mean, times n squared, on the grid
    (null beyond the range of a long). ``identity_error`` says how far the covariance of the result
    is from the identity matrix.

    A vector that is null or empty, or has an entry that is null, not finite or beyond 2^42, is left
    out, and so are vectors of another length than most (of two lengths found equally often, the
    shorter goes). Components without variance are left out; without any, or without usable
    vectors, there are no rows. Repeated rows count as often as they are there.
    """
    spark = vectors.sparkSession
    rows = _grid_vectors(vectors, id_column, vector_column)
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"{id_column} {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    width = lengths["width"]
    stored = materialize(_blocks(rows.where(F.size("x") == width), width))
    parts = stored.rdd.getNumPartitions()
    blocks = stored.withColumn("block", F.spark_partition_id() + parts * F.col("turn"))
    count, sums = _column_sums(blocks, width)
    matrix = _matrix(blocks, sums, count)
    values, directions = np.linalg.eigh(_scatter(matrix, parts) / count)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > _NO_VARIANCE * max(values.sum(), 1.0)]
    if not len(order):
        return spark.createDataFrame([], schema)
    scaled = directions[:, order] / np.sqrt(values[order])
    whitening = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(width, len(order), scaled.ravel(order="F")))], 1), width, len(order))
    projected = spark.createDataFrame(
        matrix.multiply(whitening).blocks.map(lambda item: (item[0][0], bytearray(item[1].toArray().tobytes()))),
        "block int, values binary")
    result = materialize(_whitened(blocks, projected, sums, count))
    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    covariances = result.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))
    explained = F.array(*[F.lit(float(values[i] / values.sum())) for i in order])
    return (result.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
