"""Whitening of embeddings: main directions with the same spread in each, free of correlation.

Embeddings hold many equal vectors.  Equal ones are grouped first, the mean and the covariance are
fitted on the groups (each weighs as many rows as it has, or one), and each different vector is
whitened once and joined back to its rows.  Vectors are put on a fine grid beforehand, so that
equality and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.tables import keep, read_table

GRID_STEPS = 64
GRID_ZERO = 1_000_000
COMPONENTS = 16
# Grid values stay within this distance of 0, so that sums over billions of vectors fit a long.
GRID_LIMIT = 1 << 31
# Vectors of which each holds more than this share of all rows are few enough to broadcast.
HOT_SHARE = 0.001
BLOCK_VECTORS = 4096


@dataclass(frozen=True)
class Fit:
    """What was fitted: total weight, exact sums by dimension, directions as columns, their variances."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean: first its whole part, which is exact, then the rest."""
        whole = self.sums // max(1, self.weight)
        return (vectors - whole) - (self.sums - whole * self.weight) / max(1, self.weight)


def on_grid(column: str) -> Column:
    """Whole numbers for the components of a vector: GRID_STEPS to a unit, GRID_ZERO for 0."""
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * GRID_STEPS, F.lit(2.0**30)), F.lit(-(2.0**30))))
    return F.transform(column, lambda x: step(x) + F.lit(GRID_ZERO).cast("long"))


def is_finite(column: str) -> Column:
    """True for a vector that is not null and has only finite components."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their grid vectors as a matrix; components that a vector lacks count as 0."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(start, BLOCK_VECTORS)
            vectors = pa.concat_arrays([part.column("vector")])
            sizes = np.diff(vectors.offsets.to_numpy())
            matrix = np.full((len(sizes), width), GRID_ZERO, np.int64)
            matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
            yield part, matrix


def _weights(part: pa.RecordBatch, by_count: bool) -> np.ndarray:
    return part.column("rows").to_numpy() if by_count else np.ones(part.num_rows, np.int64)


def add_up(groups: DataFrame, width: int, by_count: bool) -> tuple[int, np.ndarray]:
    """Total weight and weighted sum of every dimension, as exact whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width + 1, np.int64)
        for part, matrix in _blocks(batches, width):
            weights = _weights(part, by_count)
            sums += np.append(weights @ matrix, weights.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], names=["place", "total"])

    found = groups.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(width + 1, np.int64)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    return int(sums[-1]), sums[:-1]


def multiply_up(groups: DataFrame, width: int, by_count: bool, values) -> np.ndarray:
    """Weighted products of all pairs of columns of ``values(part, matrix)``, summed over all groups."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0.0
        for part, matrix in _blocks(batches, width):
            columns = values(part, matrix)
            products = products + columns.T @ (columns * _weights(part, by_count)[:, None])
        if np.ndim(products):
            row, column = np.indices(products.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.ravel()), pa.array(column.ravel()), pa.array(products.ravel())], names=["a", "b", "product"]
            )

    found = groups.mapInArrow(multiply, "a long, b long, product double").groupBy("a", "b").agg(F.sum("product").alias("sum"))
    found = found.toArrow()
    a, b = found["a"].to_numpy(), found["b"].to_numpy()
    size = int(a.max(initial=-1)) + 1
    out = np.zeros((size, size))
    out[a, b] = found["sum"].to_numpy()
    return out


def fit_directions(groups: DataFrame, width: int, components: int = COMPONENTS, by_count: bool = False) -> Fit:
    """Directions of the largest variance; those in which the vectors do not vary are left out."""
    weight, sums = add_up(groups, width, by_count)
    centre = Fit(weight, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    covariance = multiply_up(groups, width, by_count, lambda part, matrix: centre.centred(matrix)) / max(1, weight)
    if not covariance.size:
        return centre
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    found = min(components, int((variances > 1e-12 * max(variances.max(), 1e-300)).sum()))
    directions = directions[:, :found]
    # An eigenvector may point either way; let its largest entry be positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(found)])
    return Fit(weight, sums, directions, variances[:found], float(np.trace(covariance)))


def whiten_groups(groups: DataFrame, width: int, fit: Fit) -> DataFrame:
    """Add ``whitened`` and ``deviation`` to each different vector (see whiten_vectors)."""
    scaled = fit.directions / np.sqrt(fit.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _blocks(batches, width):
            values = fit.centred(matrix) @ scaled
            apart = fit.weight * matrix - fit.sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            ends = np.arange(part.num_rows + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vector"),
                    part.column("rows"),
                    pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                    pa.array((apart**2).sum(axis=1), mask=too_large),
                ],
                names=["vector", "rows", "whitened", "deviation"],
            )

    return groups.mapInArrow(whiten, "vector array<bigint>, rows long, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, width: int, fit: Fit, by_count: bool = False) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def columns(part: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
        values = pa.concat_arrays([part.column("whitened")]).flatten().to_numpy()
        return np.hstack([values.reshape(part.num_rows, -1), np.ones((part.num_rows, 1))])

    products = multiply_up(whitened, width, by_count, columns) / max(1, fit.weight)
    if products.shape[0] < 2:
        return 0.0
    mean = products[-1, :-1]
    return float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten_vectors(
    vectors: DataFrame, column: str, components: int = COMPONENTS, by_count: bool = False
) -> tuple[DataFrame, Fit, float]:
    """Add ``whitened`` (array, one value per component) and ``deviation`` to rows with vectors.

    ``deviation`` is the squared distance from the mean in grid steps, times the squared total
    weight, so that it is a whole number (null if it exceeds a long).  Also returns the fit and the
    identity error of the result.  Equal vectors weigh one, or with ``by_count`` as many as they are.

    Rows whose vector is null or has null or non-finite components are left out.  Components that a
    vector lacks at its end count as 0.  Repeated rows stay; other columns stay as they are, but for
    those with the names of the two added ones.  An empty table, or vectors that are all equal, give
    empty ``whitened`` arrays.
    """
    others = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    rows = vectors.where(is_finite(column)).select(F.struct(*others).alias("carried"), on_grid(column).alias("vector"))
    groups = keep(rows.groupBy("vector").agg(F.count("*").alias("rows")))
    size = groups.agg(F.max(F.size("vector")).alias("width"), F.sum("rows").alias("rows")).first()
    width, total = size.width or 0, size.rows or 0
    fit = fit_directions(groups, width, components, by_count)
    whitened = keep(whiten_groups(groups, width, fit))
    error = identity_error(whitened, width, fit, by_count)
    # A vector that many rows share would send them all to one task of a join, so it is broadcast.
    hot = whitened.withColumn("hot", F.col("rows") > F.lit(total * HOT_SHARE))
    few = F.broadcast(hot.where("hot").drop("rows"))
    placed = rows.join(few, "vector", "left")
    rest = placed.where("hot IS NULL").select("carried", "vector").join(hot.where("NOT hot").drop("rows"), "vector")
    joined = placed.where("hot").select("carried", "whitened", "deviation").unionByName(
        rest.select("carried", "whitened", "deviation")
    )
    return joined.select(*(F.col("carried")[c].alias(c) for c in others), "whitened", "deviation"), fit, error


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the main directions of all different ones, a row for each component.

    With the share of the variance that a component explains, and the figures that let a reader
    check the fit: different vectors ``n``, ``deviation`` and ``identity_error``.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    whitened, fit, error = whiten_vectors(vectors, "embedding")
    shares = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
