"""Whitening of vectors: uncorrelated components of unit variance, by shifted Cholesky QR.

Forming a covariance matrix squares the spread between strong and weak
directions, and its weak ones drown in rounding. Instead the centred rows are
made orthonormal: each pass over the table adds up their Gram matrix, and its
Cholesky factor, shifted so that it always exists, is what the next pass solves
the rows by. The factors' product is the R of a QR factorisation of the whole
table, and its singular vectors are the components. Only matrices of the
vectors' own width leave the tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table
from tickbars.llm.vectors import finite, integers, matrix

#: Passes that make the rows orthonormal to double precision, however unlike their directions are.
PASSES = 3
#: Directions that vary less than this share of the strongest one are rounding, and no components.
LEAST_SPREAD = 1e-12


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of part(x) over all batches x of integer rows: added up in each task, then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = rows.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])  # as many as a matrix of the vectors' width has


def _solved(x: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """q with q @ factor = x, for an upper triangular factor."""
    q = np.empty_like(x)
    for i in range(len(factor)):
        q[:, i] = (x[:, i] - q[:, :i] @ factor[:i, i]) / factor[i, i]
    return q


def triangular_factors(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, dims: int) -> list[np.ndarray]:
    """Upper triangular factors whose product, last one first, is the R of the centred rows."""
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = centred(x)
        for factor in factors:
            q = _solved(q, factor)
        return q.T @ q

    for _ in range(PASSES):
        square = _total(rows, gram).reshape(dims, dims)
        if not square.any():
            return [square]  # all vectors are equal
        terms = 1 if factors else (n + dims + 1) * dims  # bounds the rounding of the first, unbalanced matrix
        shift = 11 * terms * np.finfo(float).eps * np.trace(square)
        factors.append(np.linalg.cholesky(square + shift * np.eye(dims)).T)
    return factors


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, offset: int = 0, most: int = 8) -> DataFrame:
    """The first `most` whitened components of every vector of `vectors`.

    Entries count as the integers floor(scale * entry) + offset, so means and
    deviations are exact. Vectors that are null, empty or hold null or non-finite
    entries are left out, and so are those of another length than most have.
    Returns a row per vector and component: id_col, component (from 1, by falling
    variance), n (vectors), deviation (the squared distance from the mean, times n
    squared, as decimal), whitened, explained (the component's share of the
    variance) and identity_error (the largest departure of the components'
    covariance from the identity matrix). Directions in which the vectors do not
    vary have no component; equal vectors or a single one thus give no rows.
    Repeated rows stay and count; other columns are ignored.
    """
    kept = vectors.where(finite(F.col(vector_col))).select(F.col(id_col).alias("id"), integers(F.col(vector_col), scale, offset).alias("x"))
    kept = stored(kept.withColumn("dims", F.size("x")), "integer-vectors")
    kind = vectors.schema[id_col].dataType.simpleString()
    out = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = kept.groupBy("dims").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    nothing = vectors.sparkSession.createDataFrame([], out).withColumnRenamed("id", id_col)
    if lengths is None:
        return nothing
    dims, n = lengths
    rows = kept.where(F.col("dims") == dims)
    sums = _total(rows, lambda x: x.sum(axis=0), "long")
    centred = lambda x: (n * x - sums) / n  # the difference is taken between integers, so nothing cancels

    total = np.eye(dims)
    for factor in triangular_factors(rows, centred, n, dims):
        total = factor @ total
    _, spread, directions = np.linalg.svd(total)
    count = min(most, int((spread > LEAST_SPREAD * spread[0]).sum())) if spread[0] > LEAST_SPREAD else 0
    if not count:
        return nothing
    explained = (spread**2 / (spread**2).sum())[:count]
    signs = np.sign(directions[np.arange(dims), np.abs(directions).argmax(axis=1)])
    weights = ((directions * signs[:, None])[:count] * np.sqrt(n) / spread[:count, None]).T

    def covariance(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ weights
        return white.T @ white / n

    error = float(np.abs(_total(rows, covariance).reshape(count, count) - np.eye(count)).max())

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]) if batch.num_rows else np.empty((0, dims), np.int64)
            squares = ((n * x - sums).astype(object) ** 2).sum(axis=1)  # Python's integers do not overflow
            each = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(each)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": pa.array(list(squares), pa.decimal128(38, 0)).take(pa.array(each)),
                "whitened": (centred(x) @ weights).ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error),
            })

    return rows.select("id", "x").mapInArrow(components, out).withColumnRenamed("id", id_col)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of all embeddings; a deviation beyond a long is null."""
    found = whitened(table(spark, folder, "embeddings"), offset=100_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
