"""Packing of documents into training sequences of a fixed length with little padding.

Documents are cut into pieces of at most one sequence.  Full pieces are sequences of their own.
The others are dealt into groups of bounded size, and each group is packed by multiway
differencing (Karmarkar-Karp): partial packings are merged two at a time, the fullest windows
of one with the emptiest of the other, which leaves windows of nearly equal length.  If a
window exceeds the sequence length, the group is packed again with one window more.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.arrow import slices
from ingot.llm.tables import keep, read_table
from ingot.llm.tokens import SLICE_BYTES, piece_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
# Windows packed together; more windows waste less, at a cost that grows with their number.
GROUP_WINDOWS = 128
# One document in this many has its last piece halved again and again down to SMALLEST tokens;
# the small pieces even out the windows.
HALVED_SHARE = 4
SMALLEST = 16

PIECE_FIELDS = "start long, length long, ids binary, doc_tokens long"


def piece_lengths(n_tokens: int, halved: bool, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    full, rest = divmod(n_tokens, capacity)
    lengths = [capacity] * full
    while halved and rest >= 2 * SMALLEST:
        lengths.append(rest - rest // 2)
        rest //= 2
    return lengths + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of token ids of every document: the given columns but ``text``, and PIECE_FIELDS.

    ``ids`` holds little-endian unsigned 32-bit values; each document ends with END_ID, so a null
    or empty text gives one piece of one id.  Repeated rows are documents of their own.
    """
    carried = [c for c in docs.columns if c not in ("text", "start", "length", "ids", "doc_tokens")]
    fields = [*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried), PIECE_FIELDS]
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for part in slices(batches, "text", SLICE_BYTES):
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, own in enumerate(encoder.encode(part.column("text"))):
                own += end
                at, total = 0, len(own) // 4
                for length in piece_lengths(total, zlib.crc32(own) % HALVED_SHARE == 0, capacity):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    ids.append(own[4 * at : 4 * (at + length)])
                    totals.append(total)
                    at += length
            columns = [part.column(c).take(pa.array(rows, pa.int64())) for c in carried]
            columns += [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64())], names=[*carried, "start", "length", "ids", "doc_tokens"]
            )

    return docs.select(*carried, "text").mapInArrow(cut, ", ".join(fields))


def difference(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Spread items over windows of nearly equal length: (length, item indexes) per used window.

    A partial packing lists its windows from fullest to emptiest, without empty ones.  The two
    packings with the largest spread are merged until one is left.
    """
    # Items of a window are nested pairs until the end; joining lists at every merge takes far longer.
    heap = [(-length, i, [(length, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, i, b = heap[0]
        apart = windows - len(b)  # windows of a that meet an empty one of b
        merged = a[:apart] + b[: max(0, windows - len(a))]
        merged += [(x + y, (p, q)) for (x, p), (y, q) in zip(a[apart:], reversed(b[windows - len(a) :]), strict=False)]
        merged.sort(key=itemgetter(0), reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heapreplace(heap, (-spread, i, merged))
    return [(length, _flat(items)) for length, items in heap[0][2]] if heap else []


def _flat(items: int | tuple) -> list[int]:
    """The numbers in nested pairs, from left to right."""
    flat, left = [], [items]
    while left:
        item = left.pop()
        if isinstance(item, tuple):
            left += reversed(item)
        else:
            flat.append(item)
    return flat


def pack_group(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Windows of item indexes, none longer than ``capacity``."""
    windows = max(1, math.ceil(sum(lengths) / capacity))
    while (packed := difference(lengths, windows)) and packed[0][0] > capacity:
        windows += 1
    return [items for _, items in packed]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to a stored table of pieces.

    ``pieces`` has a unique long ``piece_id`` and a ``length`` of 1 to ``capacity``.  A sequence
    takes the smallest piece_id in it as its id; offsets have no gaps.
    """
    rest = pieces.where(F.col("length") < capacity).select("piece_id", "length")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (capacity * GROUP_WINDOWS)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id", ignore_index=True)
        lengths = group["length"].tolist()
        ids = group["piece_id"].tolist()
        placed = []
        for items in pack_group(lengths, capacity):
            offset, first = 0, min(ids[i] for i in items)
            for i in items:
                placed.append((ids[i], first, offset))
                offset += lengths[i]
        return pd.DataFrame(placed, columns=["piece_id", "sequence_id", "offset"])

    places = (
        rest.withColumn("group", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, "piece_id long, sequence_id long, offset long")
    )
    return (
        pieces.drop("sequence_id", "offset")
        .join(places, "piece_id", "left")
        .withColumns({
            "sequence_id": F.coalesce("sequence_id", "piece_id"),
            "offset": F.coalesce("offset", F.lit(0).cast("long")),
        })
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed pieces of all documents with their token ids; see cut_documents and pack_pieces."""
    pieces = cut_documents(docs, tokenizer_file, capacity)
    return pack_pieces(keep(pieces.withColumn("piece_id", F.monotonically_increasing_id())), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    pieces = pieces.select(
        F.monotonically_increasing_id().alias("piece_id"),
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
    )
    return pack_pieces(keep(pieces)).drop("piece_id")
