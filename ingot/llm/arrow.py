"""Vectorised text helpers for functions over Arrow batches.

A batch's texts lie one after another in one byte buffer.  Words, hashes of any span, and the
sampled anchors of all texts are computed on that buffer at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SEPARATORS = (9, 10, 11, 12, 13, 32)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SLICE_BYTES = 1 << 20


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes + 64) // max_bytes
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array and the offset of each text (one more than texts); null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than texts)."""
    inside = np.concatenate([[False], _IS_WORD[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of a sequence, from one pass of prefix sums.

    Equal spans have equal hashes wherever they lie; ``seed`` gives independent functions.
    """

    def __init__(self, values: np.ndarray, seed: int = 1):
        base = (0x9E3779B97F4A7C15 * (2 * seed + 1)) % (1 << 64) | 1
        self._back = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        offset = np.uint64(seed * 0x51ED2701 + 1)
        if values.dtype == np.uint8:
            scrambled = mix(np.arange(256, dtype=np.uint64) + offset)[values]
        else:
            scrambled = mix(values.astype(np.uint64) + offset)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(scrambled * _powers(base, len(values)))])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; made anew for each use, as tables of every base would fill a worker's memory."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    return SpanHash(data, seed).of(starts, ends)


def anchors(
    hashes: np.ndarray, width: int, window: int, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place that each window of ``window`` units chooses among its ``width`` first hashes.

    That is the smallest hash (the first, if equal), so equal windows choose the same place.
    ``limits`` are the offsets of the texts; windows across them choose nothing.  Returns the chosen
    places, and the first and last of the neighbouring windows that chose each.
    """
    ends = np.repeat(limits[1:], np.diff(limits))
    windows = np.flatnonzero(np.arange(len(ends)) + window <= ends)
    if not len(windows):
        return windows, windows, windows
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    chosen = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(chosen) != 0) | (np.diff(windows) != 1)
    first = np.flatnonzero(new)
    return chosen[first], windows[first], windows[np.append(first[1:], len(windows)) - 1]
