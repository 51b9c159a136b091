"""Near-duplicate documents by the similarity of their word shingles.

Documents with equal shingle sets are one to begin with.  Each set is summed up by HyperMinHash:
every bucket has a hash function and keeps, for the smallest hash of the set, its count of leading
zeros and the next MANTISSA_BITS bits.  Bands of registers find documents to compare, the share of
equal registers (less the chance of a collision) estimates their similarity, and the full shingle
sets decide.

Groups of similar documents can be large, so not all pairs are looked at.  Each document is first
linked with the most similar of the few leaders of its bands, which joins most of a group.  Then those
outside the main component of a band are compared with all others there, so no link is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.arrow import SpanHash, mix, slices, text_bytes, word_hashes, word_spans
from ingot.llm.tables import keep, number_rows, read_table, restore_columns
from ingot.operators.graph import pair_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# At a similarity of 0.8 a pair misses all bands once in 17,000 times.
BANDS, BAND_BUCKETS = 32, 6
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA_BITS = 10
# Chance that two different smallest hashes give equal registers.
COLLISION = math.log(2) / 4 / 2**MANTISSA_BITS
# Pairs are verified if their estimate is not over four standard errors too low.
MARGIN = 4 * math.sqrt(0.8 * 0.2 / BUCKETS)
# Leaders of each band that its members are compared with before the rest is.
LEADERS = 3
BLOCK_DOCUMENTS = 128

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 31, BUCKETS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BUCKETS, dtype=np.uint32)


def shingle_set(text: str, words: int) -> set[tuple[str, ...]]:
    """Different shingles of a text, A-Z in lower case; with fewer words, all of them as one."""
    found = _WORD.findall(text.translate(_LOWER))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(words)), strict=False))


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingle hashes of all texts, text by text, and the offsets of the texts."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets)
    hashes = SpanHash(word_hashes(data, starts, ends), 5)
    n_words = np.diff(first)
    count = np.where(n_words < words, np.minimum(n_words, 1), n_words - words + 1)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    values = hashes.of(start, start + np.minimum(words, n_words[text]))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))[: len(values)]
    return values[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BUCKETS registers for each run of hashes: leading zeros and mantissa bits of the smallest."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), BUCKETS), np.uint32)
    for bucket in range(BUCKETS):
        least[:, bucket] = np.minimum.reduceat(short * _FACTORS[bucket] + _OFFSETS[bucket], starts)
    # A 32-bit float holds just this: an exponent, then the bits after the first one.
    parts = np.maximum(least, 1).astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA_BITS)
    return (parts - np.uint32(127 << MANTISSA_BITS)).astype(np.uint16)


def sign_documents(rows: DataFrame, words: int) -> DataFrame:
    """(row_id, n_shingles, digest, registers, bands) of every text; without words, n_shingles is 0."""
    places = np.arange(1, BAND_BUCKETS + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, offsets = hash_shingles(part.column("text"), words)
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                yield _signed(part.column("row_id"), np.diff(offsets), full, np.zeros(0), np.zeros((0, BUCKETS)), np.zeros(0))
                continue
            starts = offsets[full]
            found = registers(hashes, starts)
            bands = mix(found.astype(np.uint64) + np.uint64(1)).reshape(-1, BANDS, BAND_BUCKETS)
            bands = mix((bands * mix(places)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            digest = np.add.reduceat(mix(hashes + np.uint64(9)), starts)
            yield _signed(part.column("row_id"), np.diff(offsets), full, digest, found, bands.ravel())

    return rows.select("row_id", "text").mapInArrow(
        sign, "row_id long, n_shingles long, digest long, registers binary, bands array<bigint>"
    )


def _signed(
    row_ids: pa.Array, counts: np.ndarray, full: np.ndarray, digest: np.ndarray, found: np.ndarray, bands: np.ndarray
) -> pa.RecordBatch:
    place = np.full(len(counts), -1)
    place[full] = np.arange(len(full))
    take = pa.array(place, mask=place < 0)
    raw = found.astype("<u2").tobytes()
    size = 2 * BUCKETS
    columns = [
        pa.array(digest.astype(np.uint64).view(np.int64)),
        pa.array([raw[i * size : (i + 1) * size] for i in range(len(full))], pa.binary()),
        pa.ListArray.from_arrays(
            np.arange(len(full) + 1, dtype=np.int32) * BANDS, pa.array(bands.astype(np.uint64).view(np.int64))
        ),
    ]
    return pa.RecordBatch.from_arrays(
        [row_ids, pa.array(counts), *(c.take(take) for c in columns)],
        names=["row_id", "n_shingles", "digest", "registers", "bands"],
    )


def estimate_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Add the estimated similarity to pairs (a, b), and leave out those that are too low."""
    of = lambda side: signed.select(F.col("row_id").alias(side), F.col("registers").alias(f"registers_{side}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, BUCKETS)
                for c in ("registers_a", "registers_b")
            )
            estimate = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
            near = pa.array(estimate >= MIN_PERCENT / 100 - MARGIN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(estimate)], names=["a", "b", "estimate"]
            ).filter(near)

    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(compare, "a long, b long, estimate double")


def verify_pairs(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    of = lambda side: texts.select(F.col("row_id").alias(side), F.col("text").alias(f"text_{side}"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, leader, leader_set = [], None, set()
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
                if b != leader:
                    leader, leader_set = b, shingle_set(b, words)
                own = shingle_set(a, words)
                both = len(own & leader_set)
                near.append(100 * both >= MIN_PERCENT * (len(own) + len(leader_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(verify, "a long, b long")


def hashed_sets(texts: DataFrame, words: int) -> DataFrame:
    """(row_id, shingles): the different shingle hashes of every text, sorted."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, offsets = hash_shingles(part.column("text"), words)
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("row_id"), sets], names=["row_id", "shingles"])

    return texts.select("row_id", "text").mapInArrow(hashed, "row_id long, shingles array<bigint>")


def compare_rest(placed: DataFrame, signed: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Links (a, b) between members of one band that are still in different components.

    Members outside the main component of their band meet all others there, block by block: the
    estimate comes first, the full sets decide, and one link to a component is enough.
    """
    sizes = placed.groupBy("band", "component").count()
    main = sizes.groupBy("band").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.sum("count").alias("n"), F.count("*").alias("parts")
    )
    mixed = placed.join(main.where("parts > 1"), "band").select("band", "row_id", "component", "main", "n")
    block = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("n") / BLOCK_DOCUMENTS)).alias("block")
    member = F.struct("row_id", "component", "registers", "shingles")
    full = mixed.join(signed, "row_id").join(hashed_sets(texts, words), "row_id")
    blocks = keep(
        full.groupBy("band", block).agg(
            F.collect_list(member).alias("members"),
            F.collect_list(F.when(F.col("component") != F.col("main"), member)).alias("others"),
        )
    )
    pairs = blocks.select("band", "members").join(blocks.where(F.size("others") > 0).select("band", "others"), "band")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for row in range(batch.num_rows) for link in _links(batch.column("others")[row].values, batch.column("members")[row].values)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"]
            )

    return pairs.select("others", "members").mapInArrow(compare, "a long, b long").distinct()


def _links(others: pa.StructArray, members: pa.StructArray) -> Iterator[tuple[int, int]]:
    """One link at most from each of the others to each component among the members."""
    sides = []
    for side in (others, members):
        found = np.frombuffer(b"".join(side.field("registers").to_pylist()), "<u2").reshape(-1, BUCKETS)
        sides.append((side.field("row_id").to_numpy(), side.field("component").to_numpy(), found, side.field("shingles")))
    (ids, components, own, sets), (member_ids, member_components, registers_, member_sets) = sides
    for i in range(len(ids)):
        estimate = ((registers_ == own[i]).mean(axis=1) - COLLISION) / (1 - COLLISION)
        near = np.flatnonzero((estimate >= MIN_PERCENT / 100 - MARGIN) & (member_components != components[i]))
        linked, shingles = set(), sets[i].values.to_numpy()
        for j in near[np.argsort(-estimate[near], kind="stable")]:
            if member_components[j] in linked:
                continue
            other = member_sets[int(j)].values.to_numpy()
            both = len(np.intersect1d(shingles, other, assume_unique=True))
            if 100 * both >= MIN_PERCENT * (len(shingles) + len(other) - both):
                linked.add(member_components[j])
                yield int(ids[i]), int(member_ids[j])


def link_documents(signed: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """Components of documents with different shingle sets: (node, component), linked ones only."""
    bands = signed.select("row_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    members = keep(bands.join(shared, "band"))
    found = members.select("row_id").distinct()
    texts = keep(rows.select("row_id", "text").join(found, "row_id"))
    signed = keep(signed.select("row_id", "registers").join(found, "row_id"))
    place = lambda draw: F.struct(F.xxhash64("row_id", F.lit(draw)).alias("place"), F.col("row_id").alias("b"))
    leaders = members.groupBy("band").agg(F.array(*(F.min(place(draw)) for draw in range(LEADERS))).alias("leaders"))
    pairs = (
        members.join(leaders.select("band", F.posexplode("leaders").alias("draw", "leader")), "band")
        .select(F.col("row_id").alias("a"), F.col("leader.b").alias("b"), "draw")
        .where("a <> b")
    )
    draws = pairs.groupBy("a", "b").agg(F.min("draw").alias("draw"))
    estimated = estimate_pairs(draws.select("a", "b"), signed).join(draws, ["a", "b"])
    near = estimated.groupBy("a", "draw").agg(F.max_by("b", "estimate").alias("b")).select("a", "b").distinct()
    components = keep(pair_components(keep(verify_pairs(near, texts, words)), "a", "b"))
    placed = members.join(components.withColumnRenamed("node", "row_id"), "row_id", "left").withColumn(
        "component", F.coalesce("component", "row_id")
    )
    rest = keep(compare_rest(placed, signed, texts, words))
    if rest.isEmpty():
        return components
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return keep(pair_components(rest.unionByName(known), "a", "b"))


def group_documents(docs: DataFrame, unique: str | None = None, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``row_id``, ``n_shingles`` and ``component`` (the smallest row_id of the group) to documents.

    Two documents are linked if their shared shingles are MIN_PERCENT of all they have.  Texts that
    are null or without words are linked with nothing.  ``unique`` may name a unique id (see
    number_rows), which ``row_id`` then equals.
    """
    rows = number_rows(docs, unique)
    return restore_columns(group_rows(rows, words), docs.columns, "row_id", "n_shingles", "component")


def group_rows(rows: DataFrame, words: int) -> DataFrame:
    """Add ``n_shingles`` and ``component`` to rows as number_rows makes them."""
    signed = keep(sign_documents(rows, words))
    sets = signed.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("row_id").alias("first"))
    sets = keep(sets)
    different = signed.join(sets.select(F.col("first").alias("row_id")), "row_id")
    components = link_documents(keep(different), rows, words)
    grouped = (
        signed.select("row_id", "n_shingles", "digest")
        .join(sets, ["n_shingles", "digest"], "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("row_id", "n_shingles", F.coalesce("component", "first", "row_id").alias("component"))
    )
    return rows.join(grouped, "row_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates; columns stay as they are."""
    return restore_columns(group_rows(number_rows(docs), words).where("row_id = component"), docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared word pairs, and whether it is the one to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_documents(docs, unique="doc_id", words=2).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept")
    )
