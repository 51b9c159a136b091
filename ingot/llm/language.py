"""Language of texts by the nearest centroid of n-gram vectors.

A text is a vector of its byte trigrams, hashed to a fixed number of places, weighted by how rare
they are and scaled to length 1.  Each language has several centroids, found by clustering, so
registers and spellings of one language need not share one average.  The language of the nearest
centroid by cosine is the answer; a text far from all centroids is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.arrow import slices, text_bytes
from ingot.llm.tables import read_table

PLACES = 4096
CENTROIDS = 4
# Labelled texts per language that the centroids are fitted on; rarity is counted on all of them.
SAMPLE_TEXTS = 600
# A small cluster nearer to another language's main centroid holds wrongly labelled texts.
SMALL_CLUSTER = 0.2
MAX_DISTANCE = 0.9
UNKNOWN = "und"


def count_trigrams(texts: pa.Array) -> np.ndarray:
    """Hashed trigram counts, one row per text; A-Z in lower case."""
    data, offsets = text_bytes(texts, lower=True)
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, PLACES), np.float32)
    wide = data.astype(np.uint32)
    gram = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    place = (gram * np.uint32(2654435761)) >> np.uint32(20)
    text = np.repeat(np.arange(n), np.diff(offsets))
    inside = text[:-2] == text[2:]
    return np.bincount(text[:-2][inside] * PLACES + place[inside], minlength=n * PLACES).reshape(n, PLACES).astype(np.float32)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; a text without trigrams stays 0."""
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def measure_rarity(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequency of every place, over all given texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(PLACES, np.int64), 0
        for part in slices(batches, "text"):
            found += (count_trigrams(part.column("text")) > 0).sum(axis=0)
            texts += part.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, PLACES)), pa.array(np.append(texts, found))], names=["place", "n"]
        )

    rows = labelled.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.zeros(PLACES + 1)
    for place, n in rows.collect():  # one row per place
        counts[place + 1] = n
    return np.log((1 + counts[0]) / (1 + counts[1:])).astype(np.float32) + 1


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 by spherical k-means from far-apart starts, and their shares."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        used = np.linalg.norm(sums, axis=1) > 0
        centroids = sums[used] / np.linalg.norm(sums[used], axis=1, keepdims=True)
    nearest = (vectors @ centroids.T).argmax(axis=1)
    return centroids, np.bincount(nearest, minlength=len(centroids)) / len(vectors)


def fit_centroids(labelled: DataFrame, rarity: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Languages and centroids, from about SAMPLE_TEXTS texts per language.

    ``labelled`` has ``text``, ``lang`` and ``draw``, a number from 0 up to 1 that picks the sample.
    """
    sizes = labelled.groupBy("lang").count()
    sample = labelled.join(sizes, "lang").where(F.col("draw") * F.col("count") < SAMPLE_TEXTS).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = weigh(count_trigrams(part.column("text")), rarity).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([row.tobytes() for row in found], pa.binary())], names=["lang", "vector"]
            )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(sorted(group["vector"])), np.float16).reshape(-1, PLACES).astype(np.float32)
        centroids, shares = cluster(found[found.any(axis=1)]) if found.any() else (found[:0], [])
        return pd.DataFrame({
            "lang": group["lang"].iloc[0], "share": shares, "centroid": [c.astype(np.float32).tobytes() for c in centroids]
        })

    rows = (
        sample.mapInArrow(vectors, "lang string, vector binary")
        .groupBy("lang")
        .applyInPandas(fit, "lang string, share double, centroid binary")
        .orderBy("lang", F.desc("share"), "centroid")
        .collect()
    )
    centroids = np.array([np.frombuffer(r.centroid, np.float32) for r in rows]).reshape(-1, PLACES)
    langs, shares = np.array([r.lang for r in rows], object), np.array([r.share for r in rows])
    main = np.append(True, langs[1:] != langs[:-1])[: len(langs)]
    alike = centroids @ centroids[main].T
    same = langs[:, None] == langs[main]
    foreign = np.where(same, -1, alike).max(axis=1, initial=-1) > np.where(same, alike, -1).max(axis=1, initial=-1)
    good = ~(foreign & (shares < SMALL_CLUSTER))
    return langs[good].tolist(), centroids[good]


def predict_language(docs: DataFrame, rarity: np.ndarray, langs: list[str], centroids: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row by its whole ``text``.

    A null text or one without letters is UNKNOWN with score 0, as is every text if ``langs`` is empty.
    ``rejected`` marks these and texts farther than MAX_DISTANCE from all centroids.
    """
    marked = docs.drop("lang_pred", "score", "rejected", "_letters").withColumn(
        "_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    )
    carried = [c for c in marked.columns if c != "_letters"]
    schema = ", ".join(
        [*(f"`{c}` {marked.schema[c].dataType.simpleString()}" for c in carried), "lang_pred string, score double, rejected boolean"]
    )
    names = np.array([*langs, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            letters = part.column("_letters").to_numpy(zero_copy_only=False)
            if langs:
                likeness = weigh(count_trigrams(part.column("text")), rarity) @ centroids.T
                best, score = likeness.argmax(axis=1), np.clip(likeness.max(axis=1), 0, 1).astype(float)
            else:
                best, score = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            best, score = np.where(letters, best, len(langs)), np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in carried),
                    pa.array(names[best], pa.string()), pa.array(score), pa.array(score < 1 - MAX_DISTANCE),
                ],
                names=[*carried, "lang_pred", "score", "rejected"],
            )

    return marked.mapInArrow(predict, schema)


def remainder(doc_id: str, by: int) -> Column:
    """A fixed split of documents: the checksum of the id as text, modulo ``by``."""
    return F.crc32(F.col(doc_id).cast("string")) % by


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    labelled = docs.where((remainder("doc_id", 3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "text", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)).alias("draw")
    )
    rarity = measure_rarity(labelled)
    langs, centroids = fit_centroids(labelled, rarity)
    texts = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "text")
    return predict_language(texts, rarity, langs, centroids).drop("text")
