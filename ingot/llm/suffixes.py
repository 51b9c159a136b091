"""Removal of byte strings that occur more than once in a corpus, by sorting suffixes.

The stretches that may repeat (see passages) are dealt into groups by their anchors, and each
group is sorted in two stages: only suffixes smaller than the suffix after them are sorted
directly; one scan over the buckets of first bytes then puts all others in place.  Neighbours in
that order with a common prefix of WINDOW_BYTES are repeated strings.

An anchor with very many variants would overload one group.  Its windows are counted by hash, in blocks
as far as they are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.arrow import SpanHash, slices, text_bytes
from ingot.llm.passages import Scale, find_stretches, find_variants, join_runs, read_stretches, remove_spans
from ingot.llm.tables import keep, number_rows, read_table, restore_columns

WINDOW_BYTES = 200
BYTES = Scale(window=WINDOW_BYTES, anchor=40, words=False)
# Variants of one anchor that are sorted together, and bytes of a group of anchors.
MAX_VARIANTS = 64
GROUP_BYTES = 1 << 18


def sort_suffixes(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` bytes at least."""
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than the next one if the first different byte after it is larger.
    turns = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[turns[:-1] + 1] > data[turns[:-1]], False)
    smaller = np.repeat(rises, np.diff(turns, prepend=-1))
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    limits = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_before(found: np.ndarray) -> np.ndarray:
        """Put the larger suffixes that begin one byte earlier into their buckets."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        bytes_found, at = np.unique(first[order], return_index=True)
        for byte, part in zip(bytes_found, np.split(before[order], at[1:]), strict=False):
            waiting[byte].append(part)
        return before

    waiting[data[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        while waiting[byte]:
            batch = np.concatenate(waiting[byte])
            waiting[byte] = []
            result.append(batch)
            place_before(batch)
        own = direct[limits[byte] : limits[byte + 1]]
        result.append(own)
        place_before(own)
    return np.concatenate(result)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix, up to ``most``, of each suffix with the one before it in ``order``."""
    hashes = SpanHash(data, 4)
    a, b = order[:-1], order[1:]
    room = np.minimum(most, len(data) - np.maximum(a, b))
    common, step = np.zeros(len(a), np.int64), 1 << most.bit_length()
    while step := step // 2:
        longer = common + step
        fits = np.flatnonzero(longer <= room)
        ends = longer[fits]
        same = hashes.of(a[fits], a[fits] + ends) == hashes.of(b[fits], b[fits] + ends)
        common[fits[same]] = ends[same]
    return np.append(0, common)


def repeated_starts(stretches: list[bytes], window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows that occur twice or more: (index of the stretch, place in it), in order."""
    text = b"".join(stretches)
    order = sort_suffixes(text, window)
    ends = np.cumsum([len(s) for s in stretches])
    owner = np.searchsorted(ends, order, side="right")
    inside = order + window <= ends[owner]  # others run on into the next stretch
    order, owner = order[inside], owner[inside]
    common = common_prefixes(np.frombuffer(text, np.uint8), order, window) >= window
    repeated = common | np.append(common[1:], False)
    found = np.sort(order[repeated])
    owner = np.searchsorted(ends, found, side="right")
    return owner, found - np.append(0, ends)[owner]


def cut_stretches(rows: DataFrame, variants: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The bytes of one stretch of every variant: (key, variant, stretch)."""

    def read(places: pa.Table, texts: pa.Array) -> pa.RecordBatch:
        whole = [text.encode() for text in texts.to_pylist()]
        cut = [
            whole[text][first : last + window]
            for text, first, last in zip(*(places[c].to_pylist() for c in ("text", "first", "last")), strict=True)
        ]
        columns = [places["key"].combine_chunks(), places["variant"].combine_chunks(), pa.array(cut, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["key", "variant", "stretch"])

    return read_stretches(rows, variants, "key long, variant long, stretch binary", read)


def sorted_repeats(stretches: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Repeated windows among the variants of each anchor, by sorting suffixes: (key, variant, at)."""
    total = stretches.agg(F.sum(F.length("stretch"))).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_BYTES))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        owner, at = repeated_starts(group["stretch"].tolist(), window)
        return group[["key", "variant"]].iloc[owner].assign(at=at.astype(np.int32))

    return stretches.groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInPandas(
        compare, "key long, variant long, at int"
    )


def list_blocks(stretches: DataFrame, scale: Scale = BYTES) -> DataFrame:
    """Blocks of neighbouring windows of every stretch: (key, variant, core, whole, from, to).

    Windows are counted from the anchor, so equal windows lie in blocks of equal bounds.  ``whole`` hashes
    all bytes of a block, ``core`` those that each of its windows has: blocks with different cores share none.
    """
    width = scale.window - scale.anchor + 1
    size = math.isqrt(width - 1) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "stretch"):
            data, limits = text_bytes(part.column("stretch"))
            places = np.arange(len(data) - scale.anchor + 1)
            stretch = np.searchsorted(limits, places, side="right") - 1
            is_anchor = SpanHash(data, 1).of(places, places + scale.anchor).view(np.int64) == part.column("key").to_numpy()[stretch]
            _, first = np.unique(stretch[is_anchor], return_index=True)
            anchor = places[is_anchor][first] - limits[:-1]
            least = anchor - (np.diff(limits) - scale.window)  # bytes before the anchor in the last window
            blocks = anchor // size - least // size + 1
            owner = np.repeat(np.arange(len(anchor)), blocks)
            low = (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + (least // size)[owner]) * size
            high = np.minimum(low + size, width) - 1
            at, base = anchor[owner], limits[owner]
            start, end = at - np.minimum(high, at), at - np.maximum(low, least[owner])
            hashes = SpanHash(data, 3)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(owner)),
                    part.column("variant").take(pa.array(owner)),
                    pa.array(hashes.of(base + at - low, base + at - high + scale.window).view(np.int64)),
                    pa.array(hashes.of(base + start, base + end + scale.window).view(np.int64)),
                    pa.array(start.astype(np.int32)),
                    pa.array(end.astype(np.int32)),
                ],
                names=["key", "variant", "core", "whole", "from", "to"],
            )

    return stretches.select("key", "variant", "stretch").mapInArrow(
        cut, "key long, variant long, core long, whole long, from int, to int"
    )


def counted_repeats(stretches: DataFrame, scale: Scale = BYTES) -> DataFrame:
    """Runs of repeated windows of anchors with very many variants: (key, variant, from, to).

    Hashes are counted instead of gathering the variants.  Equal blocks of windows are settled as a
    whole; single windows are listed only where different blocks have a core in common.
    """
    blocks = keep(list_blocks(stretches, scale))
    wholes = keep(
        blocks.groupBy("key", "core", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("variant", "from", "to")).alias("source")
        )
    )
    copied = blocks.join(wholes.where("n > 1").select("key", "core", "whole"), ["key", "core", "whole"])
    shared = wholes.groupBy("key", "core").count().where("count > 1").select("key", "core")
    places = (
        wholes.join(shared, ["key", "core"])
        .groupBy("key", "source.variant")
        .agg(F.collect_list(F.struct("source.from", "source.to", "n")).alias("places"))
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "stretch"):
            data, limits = text_bytes(part.column("stretch"))
            lists = part.column("places")
            own, stretch = lists.flatten(), lists.value_parent_indices().to_numpy()
            first = own.field("from").to_numpy()
            count = own.field("to").to_numpy() - first + 1
            place = np.repeat(np.arange(len(count)), count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[place]
            start = limits[stretch[place]] + at
            owner = pa.array(stretch[place])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(owner),
                    part.column("variant").take(owner),
                    pa.array(at.astype(np.int32)),
                    pa.array(SpanHash(data, 3).of(start, start + scale.window).view(np.int64)),
                    own.field("n").take(pa.array(place)),
                ],
                names=["key", "variant", "at", "window", "n"],
            )

    listed = stretches.select("key", "variant", "stretch").join(places, ["key", "variant"])
    windows = keep(listed.mapInArrow(hashed, "key long, variant long, at int, window long, n long"))
    twice = windows.groupBy("key", "window").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    found = windows.where("n = 1").join(twice, ["key", "window"]).select("key", "variant", "at")
    return copied.select("key", "variant", "from", "to").unionByName(join_runs(found))


def cut_repeated_bytes(docs: DataFrame, unique: str | None = None, scale: Scale = BYTES) -> DataFrame:
    """Rows as number_rows makes them, with the columns of remove_spans in place of ``text``."""
    rows = number_rows(docs, unique, rank=F.lit(0).cast("long"))
    stretches = keep(find_stretches(rows, scale))
    variants = keep(find_variants(stretches))
    copies = variants.where("n > 1").select(
        "key", "variant", F.lit(0).alias("from"), (F.col("source.last") - F.col("source.first")).alias("to")
    )
    several = variants.where("variants > 1")
    cut = keep(cut_stretches(rows, several, scale.window).join(several.select("key", "variant", "variants"), ["key", "variant"]))
    found = join_runs(sorted_repeats(cut.where(F.col("variants") <= MAX_VARIANTS), scale.window))
    runs = copies.unionByName(found).unionByName(counted_repeats(cut.where(F.col("variants") > MAX_VARIANTS), scale))
    spans = stretches.join(runs, ["key", "variant"]).select(
        "row_id",
        (F.col("first") + F.col("from")).alias("start"),
        (F.col("first") + F.col("to") + scale.window).alias("end"),
    )
    return remove_spans(rows, spans, scale)


def remove_repeated_bytes(docs: DataFrame, unique: str | None = None, scale: Scale = BYTES) -> DataFrame:
    """Remove every byte in a string of ``scale.window`` bytes that also starts anywhere else.

    All copies go, the first included.  Adds ``n_units`` (bytes), ``n_removed``, ``n_spans`` and
    ``kept`` (binary; a cut may fall inside a character) in place of ``text``.  Strings never cross
    texts; a null text is empty.  Repeated rows are texts of their own.  ``unique`` may name a unique
    id (see number_rows).
    """
    others = [c for c in docs.columns if c != "text"]
    return restore_columns(cut_repeated_bytes(docs, unique, scale), others, "n_units", "n_removed", "n_spans", "kept")


def cut_repeated_passages(docs: DataFrame, scale: Scale = BYTES) -> DataFrame:
    """Documents whose ``text`` has lost its repeated strings; columns stay as they are.

    A character of which a part is cut is left out, and a null text becomes an empty one.
    """
    kept = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(kept)
    return restore_columns(cut_repeated_bytes(docs, scale=scale).withColumn("text", text), docs.columns)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because the same string occurs elsewhere, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, unique="doc_id").select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
