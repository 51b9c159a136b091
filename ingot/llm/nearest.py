"""Exact search for the highest inner products between many queries and all vectors.

Every vector is scored against a block of queries that is small enough to send to all tasks.
Histograms of the scores, summed over all tasks, show in which bin the k-th highest score of a
query lies; the next round divides that bin, until its bounds are the score itself.  Only scores
from there on are then returned, ties in the order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.tables import keep, read_table

TOP = 5
QUERY_SHARE = 50
SCALE = 256.0
BINS = 1024
# Queries sent to the tasks at once: 4,096 of 1,000 components are 32 MB.
BLOCK_QUERIES = 4096
# Vectors scored at once.
BLOCK_VECTORS = 2048


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id whose vector is not null and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull()).where(finite).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")
    )


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; missing components are 0, and those beyond ``width`` are left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = width or max(1, sizes.max(initial=1))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = vectors.flatten().to_numpy()[inside]
    return out


def _scored(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores (one row per query) of blocks of vectors; a query's own row scores -inf."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(start, BLOCK_VECTORS)
            own = part.column("vec_id").to_numpy()
            scores = queries @ _matrix(pa.concat_arrays([part.column("vector")]), queries.shape[1]).T
            scores[ids[:, None] == own] = -np.inf
            yield own, scores


def count_bins(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, width: np.ndarray, k: int) -> np.ndarray:
    """Vectors per query and bin of ``width`` from ``low`` on; higher scores count in the last bin.

    A task leaves out bins below its own k highest scores, for the k-th of all is not there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ids), BINS), np.int64)
        for _, scores in _scored(batches, ids, queries):
            bins = np.floor((scores - low[:, None]) / width[:, None])
            query, vector = np.nonzero(bins >= 0)
            place = query * BINS + np.minimum(bins[query, vector], BINS - 1).astype(np.int64)
            total += np.bincount(place, minlength=total.size).reshape(total.shape)
        above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (above < k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(place), pa.array(total[query, place])], names=["query", "bin", "n"]
        )

    found = vectors.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    # At most k bins of each query have fewer than k scores above them.
    above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
    counts = np.zeros((len(ids), BINS), np.int64)
    for row in found.withColumn("above", above).where(F.col("above") < k).collect():
        counts[row.query, row.bin] = row.n
    return counts


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: float, k: int) -> DataFrame:
    """The k highest scores of a block of queries: (query_id, rank, vec_id, score)."""
    low = np.full(len(ids), -np.floor(bound) - 1)
    width = np.full(len(ids), max(1.0, np.ceil(2 * (np.floor(bound) + 1) / (BINS - 1))))
    while True:
        counts = count_bins(vectors, ids, queries, low, width, k)
        reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1] >= k
        low = low + width * np.where(reached.any(axis=1), BINS - 1 - reached[:, ::-1].argmax(axis=1), 0)
        if width.max() <= 1:
            break
        width = np.maximum(1.0, np.ceil(width / (BINS - 1)))
    low[~reached.any(axis=1)] = -np.floor(bound) - 1  # fewer than k vectors: all of them

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, scores in _scored(batches, ids, queries):
            query, vector = np.nonzero(scores >= low[:, None])
            score, vec = scores[query, vector], own[vector]
            order = np.lexsort((vec, -score, query))
            query, score, vec = query[order], score[order], vec[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k  # of many ties, those with the smallest ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query[best]]), pa.array(vec[best]), pa.array(score[best].astype(np.int64))],
                names=["query_id", "vec_id", "score"],
            )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        vectors.mapInArrow(select, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own.

    Both tables are stored and have ``vec_id`` (long) and ``vector`` (whole numbers as double, sums
    exact up to 2^53).  Ties go to the smaller vec_id; with fewer vectors, all are returned.  Without
    queries or vectors the result is empty.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    blocks = -(-queries.count() // BLOCK_QUERIES)
    result = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids = part["vec_id"].to_numpy()
        if not len(ids):
            continue
        matrix = _matrix(part["vector"].combine_chunks())
        bound = longest * np.sqrt((matrix**2).sum(axis=1)).max(initial=0.0)
        found = search_block(vectors, ids, matrix, bound, k)
        result = result.unionByName(found)
    return result


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors most similar to every fiftieth one, by whole-number inner product."""
    vectors = keep(usable_vectors(read_table(spark, folder, "embeddings")))
    return search_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))
