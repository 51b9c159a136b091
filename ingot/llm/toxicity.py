"""Toxicity of texts by logistic regression over words, word pairs and pairs with a gap.

Which of these a text has is hashed to a fixed number of places.  The weights are learned online by
FTRL-proximal: every place has a learning rate of its own, which falls with what the place has seen,
and stays at exactly 0 until its evidence exceeds a threshold.  So the few places that matter make a
small table, which goes to all tasks; each text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.arrow import mix, slices, text_bytes, word_hashes, word_spans
from ingot.llm.tables import keep, read_table

PLACE_BITS = 20
# Distance of the two words of a pair: neighbours, and with one or two words between them.
PAIR_GAPS = (1, 2, 3)
# Labelled texts to learn from, at most (about; drawn by a hash of their key).
SAMPLE_TEXTS = 20_000
RATE, SMOOTHING, SPARSITY, DECAY = 0.5, 1.0, 2.0, 0.1

# Punctuation and digits separate words, and so do control characters.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of every word and pair of words; repeats included."""
    data, offsets = text_bytes(texts, lower=True)
    data = _LETTERS[data]
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, seed=3)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    owners, found = [text], [words]
    for gap in PAIR_GAPS:
        same = text[gap:] == text[:-gap]
        owners.append(text[gap:][same])
        found.append(mix(words[:-gap] * np.uint64(3) + np.uint64(gap))[same] + words[gap:][same])
    places = mix(np.concatenate(found)) >> np.uint64(64 - PLACE_BITS)
    return np.concatenate(owners), places.astype(np.int64)


def distinct_features(owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different places, text by text."""
    both = np.unique((owners << PLACE_BITS) | places)
    return both >> PLACE_BITS, both & ((1 << PLACE_BITS) - 1)


def texts_as_features(texts: DataFrame) -> DataFrame:
    """(lot, label, places): the different places of every text; ``lot`` orders the texts."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            owners, places = distinct_features(*hash_features(part.column("text")))
            offsets = np.searchsorted(owners, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(places.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("lot"), part.column("label"), lists], names=["lot", "label", "places"])

    return texts.select("lot", "label", "text").mapInArrow(extract, "lot long, label int, places array<int>")


class OnlineRegression:
    """FTRL-proximal for features that are there or not; the last place is the constant."""

    def __init__(self, places: int):
        self.push = np.zeros(places + 1)
        self.seen = np.zeros(places + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        push = self.push[at]
        step = (SMOOTHING + np.sqrt(self.seen[at])) / RATE + DECAY
        return -np.sign(push) * np.maximum(np.abs(push) - SPARSITY, 0) / step

    def learn(self, at: np.ndarray, label: int) -> None:
        weights, seen = self.weights(at), self.seen[at]
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        self.push[at] += error - (np.sqrt(seen + error**2) - np.sqrt(seen)) / RATE * weights
        self.seen[at] = seen + error**2


def learn_weights(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weight of every place, then the constant, learned from ``text`` and ``label`` (0 or 1).

    ``lot`` is a hash of the row's key: it draws the sample and fixes the order of learning.
    """
    labelled = labelled.where("label IS NOT NULL")
    share = min(1.0, sample_texts / max(1, labelled.count()))
    drawn = labelled.where(F.pmod("lot", F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    features = keep(texts_as_features(drawn))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, constant = OnlineRegression(1 << PLACE_BITS), np.array([1 << PLACE_BITS])
        for batch in batches:
            for places, label in zip(batch.column("places"), batch.column("label").to_numpy(), strict=True):
                model.learn(np.append(places.values.to_numpy(), constant), label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["place", "weight"])

    # One task learns: the sample is bounded, and each step needs the weights of the last.
    one = features.repartition(1).sortWithinPartitions("lot", "label")
    found = one.mapInArrow(learn, "place long, weight double").toArrow()
    weights = np.zeros((1 << PLACE_BITS) + 1)
    weights[found["place"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is toxic, to documents.

    Null and empty texts, and those without letters, get the score of the constant alone.  Repeated
    rows stay; other columns stay as they are, but for one named ``score``.
    """
    others = [c for c in docs.columns if c != "score"]
    used = np.flatnonzero(weights[:-1])
    sparse = docs.sparkSession.sparkContext.broadcast((used, weights[used], weights[-1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, constant = sparse.value
        dense = np.zeros(1 << PLACE_BITS)
        dense[used] = values
        for part in slices(batches, "text"):
            owners, places = hash_features(part.column("text"))
            matter = dense[places] != 0
            owners, places = distinct_features(owners[matter], places[matter])
            total = constant + np.bincount(owners, dense[places], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("carried"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["carried", "score"]
            )

    rows = docs.select(F.struct(*others).alias("carried"), "text")
    schema = T.StructType([rows.schema["carried"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select(*(F.col("carried")[c].alias(c) for c in others), "score")


def is_held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all documents that is kept from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    labelled = docs.join(labels, "doc_id").select("text", "label", F.xxhash64("doc_id").alias("lot"))
    scored = score_texts(docs, learn_weights(labelled))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
