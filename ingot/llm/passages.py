"""Search for repeated passages of a fixed length over a whole corpus.

A passage is a window of consecutive units (bytes or words).  Every window names one place in
it, its anchor, by content alone, so equal windows name the same place.  Consecutive windows with
one anchor form a stretch.  Stretches with equal content are one variant, however many texts hold
it, and two windows can only be equal if their anchors are.  This leaves little to compare:

- an anchor with one variant settles all its windows at once;
- an anchor with several variants needs a comparison of the windows of one stretch per variant.

The tables hold hashes and places; texts are read again only for the stretches to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.llm.arrow import SpanHash, anchors, slices, text_bytes, word_hashes, word_spans
from ingot.llm.tables import keep


@dataclass(frozen=True)
class Scale:
    """What passages are made of: their length in units, and the length that an anchor hashes."""

    window: int
    anchor: int
    words: bool

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Values of the units of all texts, and the offset of each text's first unit."""
        data, offsets = text_bytes(texts)
        if not self.words:
            return data, offsets
        starts, ends, first = word_spans(data, offsets)
        return word_hashes(data, starts, ends), first


def find_stretches(rows: DataFrame, scale: Scale) -> DataFrame:
    """Stretches of all texts: (row_id, rank, key, variant, first, last), places in units.

    ``key`` hashes the anchor and ``variant`` the whole stretch.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, limits = scale.units(part.column("text"))
            if len(values) < scale.window:
                continue
            starts = np.arange(len(values) - scale.anchor + 1)
            hashes = SpanHash(values, 1).of(starts, starts + scale.anchor)
            at, first, last = anchors(hashes, scale.window - scale.anchor + 1, scale.window, limits)
            text = np.searchsorted(limits, first, side="right") - 1
            variant = SpanHash(values, 2).of(first, last + scale.window)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row_id").take(pa.array(text)),
                    part.column("rank").take(pa.array(text)),
                    pa.array(hashes[at].view(np.int64)),
                    pa.array(variant.view(np.int64)),
                    pa.array((first - limits[text]).astype(np.int32)),
                    pa.array((last - limits[text]).astype(np.int32)),
                ],
                names=["row_id", "rank", "key", "variant", "first", "last"],
            )

    return rows.select("row_id", "rank", "text").mapInArrow(
        find, "row_id long, rank long, key long, variant long, first int, last int"
    )


def find_variants(stretches: DataFrame) -> DataFrame:
    """One row per variant of anchors that occur more than once.

    ``n`` counts its stretches; ``source`` is the first of them (rank, row_id, first, last), and
    ``variants`` the number of variants of the anchor.
    """
    variants = keep(
        stretches.groupBy("key", "variant").agg(
            F.count("*").alias("n"), F.min(F.struct("rank", "row_id", "first", "last")).alias("source")
        )
    )
    keys = variants.groupBy("key").agg(F.count("*").alias("variants"), F.sum("n").alias("total"))
    return variants.join(keys.where("total > 1").drop("total"), "key")


def read_stretches(
    rows: DataFrame, variants: DataFrame, schema: str, read: Callable[[pa.Table, list[pa.Array]], pa.RecordBatch]
) -> DataFrame:
    """Read the source text of every variant again and apply ``read``.

    ``read`` gets a table of (key, variant, text, first, last), text being the index of the text in
    the list of arrays that follows.
    """
    wanted = variants.groupBy("source.row_id").agg(
        F.collect_list(F.struct("key", "variant", F.col("source.first").alias("first"), F.col("source.last").alias("last"))).alias("places")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            places = part.column("places")
            flat = pa.Table.from_batches([pa.RecordBatch.from_struct_array(places.flatten())])
            yield read(flat.append_column("text", places.value_parent_indices()), part.column("text"))

    return rows.select("row_id", "text").join(wanted, "row_id").select("text", "places").mapInArrow(apply, schema)


def list_windows(rows: DataFrame, variants: DataFrame, scale: Scale) -> DataFrame:
    """Every window of the given variants: (key, variant, at, window), ``at`` counted from the first."""

    def read(places: pa.Table, texts: pa.Array) -> pa.RecordBatch:
        values, limits = scale.units(texts)
        first, last = places["first"].to_numpy(), places["last"].to_numpy()
        count = last - first + 1
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(limits[places["text"].to_numpy()] + first, count) + at
        owner = pa.array(np.repeat(np.arange(len(count)), count))
        places = places.combine_chunks()
        return pa.RecordBatch.from_arrays(
            [
                places["key"].take(owner).combine_chunks(),
                places["variant"].take(owner).combine_chunks(),
                pa.array(at.astype(np.int32)),
                pa.array(SpanHash(values, 3).of(start, start + scale.window).view(np.int64)),
            ],
            names=["key", "variant", "at", "window"],
        )

    return read_stretches(rows, variants, "key long, variant long, at int, window long", read)


def join_runs(found: DataFrame, *same: str) -> DataFrame:
    """Join neighbouring windows of a variant into runs: (key, variant, *same, from, to)."""
    order = Window.partitionBy("key", "variant", *same).orderBy("at")
    return (
        found.withColumn("run", F.col("at") - F.row_number().over(order))
        .groupBy("key", "variant", *same, "run")
        .agg(F.min("at").alias("from"), F.max("at").alias("to"))
        .drop("run")
    )


def remove_spans(rows: DataFrame, spans: DataFrame, scale: Scale) -> DataFrame:
    """Remove spans (row_id, start, end; in units, overlaps allowed) from the texts.

    Adds to ``rows`` the columns ``n_units``, ``n_removed``, ``n_spans`` (separate stretches removed)
    and ``kept`` (binary): the bytes left, or the words left with a space between them.
    """
    by_row = spans.groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = rows.join(by_row, "row_id", "left")
    carried = [c for c in joined.columns if c not in ("text", "spans")]
    fields = joined.select(carried).schema
    for name in ("n_units", "n_removed", "n_spans"):
        fields = fields.add(name, "long")
    fields = fields.add("kept", "binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, limits = word_spans(data, offsets) if scale.words else (None, None, offsets)
            lists = part.column("spans")
            spans = lists.flatten()
            base = limits[lists.value_parent_indices().to_numpy()]
            change = np.zeros(limits[-1] + 1, np.int32)
            np.add.at(change, base + spans.field("start").to_numpy(), 1)
            np.add.at(change, base + spans.field("end").to_numpy(), -1)
            removed = np.cumsum(change[:-1]) > 0
            opens = removed.copy()
            opens[1:] &= ~removed[:-1] | np.isin(np.arange(1, len(removed)), limits)
            if scale.words:
                left, word = _kept_words(data, starts, ends, removed)
            else:
                left, word = data[~removed], None
            kept_before = np.concatenate([[0], np.cumsum(~removed)])[limits]
            at = word[kept_before] if scale.words else kept_before
            last_space = 1 if scale.words else 0
            raw = left.tobytes()
            kept = [raw[a : max(a, b - last_space)] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in carried),
                    pa.array(np.diff(limits)),
                    pa.array(_count_by_text(removed, limits)),
                    pa.array(_count_by_text(opens, limits)),
                    pa.array(kept, pa.binary()),
                ],
                names=[*carried, "n_units", "n_removed", "n_spans", "kept"],
            )

    return joined.select(*carried, "text", "spans").mapInArrow(remove, fields)


def _count_by_text(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[limits])


def _kept_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words left, a space after each, and where each begins (and the last ends)."""
    starts, ends = starts[~removed], ends[~removed]
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    take = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts + 1)
    left = np.append(data, np.uint8(32))[np.minimum(take, len(data))]
    left[at[1:] - 1] = 32
    return left, at
