"""Spelling variants: rare words that differ by one letter from a frequent one.

Each word's neighbourhood, all words that one edit makes of it, is far larger than the vocabulary.
So every task holds Bloom filters of the vocabulary, one for each word length, and generates edits as
hashes only.  The few that a filter lets pass are joined with the vocabulary, which removes those
that passed by chance.

A filter is blocked: all bits of a word lie in one 64-bit number, so a test reads memory once.  A
vocabulary too large for one set of filters is filtered part by part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.arrow import mix, slices
from ingot.llm.tables import keep

# Letters of words: a to z in lower case, and U+00C0 to U+00FF as they are.
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
MIN_LETTERS = 5
MIN_COUNT = 3
# A word is a variant of a neighbour that is at least this many times as frequent.
RATIO = 2
FILTER_BITS_PER_WORD = 24
MAX_FILTER_BYTES = 32 << 20
BITS_PER_WORD = 5
# Edits hashed at once, words counted before they are passed on, characters read at once.
BLOCK_EDITS = 1 << 21
HELD_WORDS = 200_000
BLOCK_CHARACTERS = 1 << 20

_RUN = re.compile(r"[a-zÀ-ÿ]+")
_BREAK = re.compile(r"[^A-Za-zÀ-ÿ]")
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): every run of letters in the texts, A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                start = 0
                while text and start < len(text):
                    gap = _BREAK.search(text, start + BLOCK_CHARACTERS)
                    end = gap.start() if gap else len(text)
                    # Lower-casing bytes changes A-Z only.
                    held.update(_RUN.findall(text[start:end].encode().lower().decode()))
                    start = end
                    if len(held) > HELD_WORDS:
                        yield _counts(held)
                        held.clear()
        yield _counts(held)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])


class _Hashes:
    """Hashes of words of one length, and of all that one edit makes of them."""

    def __init__(self, words: list[str]):
        length = len(words[0])
        codes = np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)
        self.codes = codes
        self.powers = np.cumprod(np.full(length, _BASE, np.uint64))
        self.terms = mix(codes.astype(np.uint64) + np.uint64(77))
        self.sums = (self.terms * self.powers).sum(axis=1, dtype=np.uint64)

    def own(self) -> np.ndarray:
        return mix(self.sums)

    def shortened(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of each word less one letter; of equal neighbours only the first is left out."""
        before = np.cumsum(self.terms * self.powers, axis=1, dtype=np.uint64)
        moved = np.zeros_like(self.terms)
        moved[:, 1:] = self.terms[:, 1:] * self.powers[:-1]
        after = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
        without = before - self.terms * self.powers + after - moved
        first = np.ones(self.codes.shape, bool)
        first[:, 1:] = self.codes[:, 1:] != self.codes[:, :-1]
        row, place = np.nonzero(first)
        return row, mix(without[row, place])

    def replaced(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and hash of each word with one letter replaced by a later one, in blocks of places."""
        new = mix(letters.astype(np.uint64) + np.uint64(77))
        places = max(1, BLOCK_EDITS // (len(self.codes) * len(letters)))
        for start in range(0, self.codes.shape[1], places):
            part = slice(start, start + places)
            later = letters > self.codes[:, part, None]
            change = (new - self.terms[:, part, None]) * self.powers[part, None]
            row, _, _ = np.nonzero(later)
            yield row, mix((self.sums[:, None, None] + change)[later])


def by_length(words: list[str], letters: int) -> Iterator[list[str]]:
    """Words of equal length together, few enough for one block of edits."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        size = max(1, BLOCK_EDITS // (max(1, length) * letters))
        for start in range(0, len(group), size):
            yield group[start : start + size]


def _mask(hashes: np.ndarray) -> np.ndarray:
    """The bits of a word within its block."""
    bits, mask = mix(hashes + np.uint64(5)), np.zeros(len(hashes), np.uint64)
    for i in range(BITS_PER_WORD):
        mask |= np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
    return mask


class LengthFilters:
    """One blocked Bloom filter for each word length, laid end to end."""

    def __init__(self, sizes: dict[int, int]):
        self.blocks = {length: max(1, -(-n * FILTER_BITS_PER_WORD // 64)) for length, n in sizes.items()}
        ends = np.cumsum(list(self.blocks.values()))
        self.starts = dict(zip(self.blocks, [0, *ends[:-1].tolist()], strict=False))
        self.bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        return self.starts[length] + (hashes % np.uint64(self.blocks[length])).astype(np.int64)

    def passes(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in self.starts:
            return np.zeros(len(hashes), bool)
        mask = _mask(hashes)
        return self.bits[self.block(hashes, length)] & mask == mask


def hash_vocabulary(words: DataFrame, letters: int) -> DataFrame:
    """(word, n, hash, letters) for the words of a vocabulary."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dict(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True))
            for group in by_length(list(counts), letters):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group),
                        pa.array([counts[word] for word in group], pa.int64()),
                        pa.array(_Hashes(group).own().view(np.int64)),
                        pa.array(np.full(len(group), len(group[0]))),
                    ],
                    names=["word", "n", "hash", "letters"],
                )

    return words.select("word", "n").mapInArrow(hashed, "word string, n long, hash long, letters long")


def build_filters(vocabulary: DataFrame) -> LengthFilters:
    """Filters of a hashed vocabulary; tasks set the bits, each block comes back once."""
    filters = LengthFilters({row.letters: row.n for row in vocabulary.groupBy("letters").agg(F.count("*").alias("n")).collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = batch.column("hash").to_numpy().view(np.uint64), batch.column("letters").to_numpy()
            blocks = np.zeros(len(hashes), np.int64)
            for length in np.unique(lengths):
                same = lengths == length
                blocks[same] = filters.block(hashes[same], int(length))
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(_mask(hashes).view(np.int64))], names=["block", "bits"])

    placed = vocabulary.select("hash", "letters").mapInArrow(place, "block long, bits long")
    found = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def probe_edits(vocabulary: DataFrame, accept: Callable[[np.ndarray], np.ndarray], filters: LengthFilters, alphabet: str) -> DataFrame:
    """(hash, near_hash): words and edits of them that pass a filter.

    An edit removes a letter or replaces it by a later one of the alphabet.  The other direction
    of each pair of neighbours is the same pair.
    """
    letters = np.array(sorted(map(ord, alphabet)), np.uint32)
    sent = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in by_length(batch.column("word").to_pylist(), len(letters)):
                words, length = _Hashes(group), len(group[0])
                own = words.own()
                edits = [(words.shortened(), length - 1)] if length > 1 else []
                for (row, near), letters_left in edits + [(e, length) for e in words.replaced(letters)]:
                    mine = accept(near)
                    row, near = row[mine], near[mine]
                    found = sent.value.passes(near, letters_left)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[row[found]].view(np.int64)), pa.array(near[found].view(np.int64))], names=["hash", "near_hash"]
                    )

    return vocabulary.select("word").mapInArrow(probe, "hash long, near_hash long")


def near_words(vocabulary: DataFrame, alphabet: str = LETTERS, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """(word, near, near_n): all pairs of vocabulary words, both ways, that one letter tells apart.

    ``vocabulary`` is a stored table of hash_vocabulary.
    """
    parts = max(1, -(-vocabulary.count() * FILTER_BITS_PER_WORD // (8 * max_filter_bytes)))
    passed = None
    for part in range(parts):
        accept = lambda hashes, part=part: (hashes >> np.uint64(40)) % np.uint64(parts) == np.uint64(part)
        own_part = F.pmod(F.shiftrightunsigned("hash", 40), F.lit(parts)) == part
        filters = build_filters(vocabulary.where(own_part))
        found = probe_edits(vocabulary, accept, filters, alphabet)
        passed = found if passed is None else passed.unionByName(found)
    near = vocabulary.select(F.col("hash").alias("near_hash"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (
        passed.join(near, "near_hash")
        .join(vocabulary.select("hash", "word", "n"), "hash")
        .where(F.levenshtein("word", "near", 1) == 1)  # equal hashes do not make equal words
        .select("word", "n", "near", "near_n")
    )
    pairs = keep(pairs)
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(back)


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms from each word (a stored table with ``word, form``).

    Every round doubles the reach of a link, and a form is more frequent than its word, so a few
    rounds reach all ends.
    """
    links, moved = keep(words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = keep(links.join(onward, "root", "left"))
        links = found.select("word", F.coalesce("further", "root").alias("root"))
        moved = not found.where("further IS NOT NULL").isEmpty()
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(
    docs: DataFrame, alphabet: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Words of all texts with the more frequent word that each is a variant of.

    (word, form, root, n, n_near, form_n): ``n`` occurrences, ``n_near`` words that differ by one
    letter inserted, deleted or replaced.  ``form`` is the most frequent of them (ties: the first in
    code point order), if it is ``ratio`` times as frequent as the word, else null.  ``root`` is where
    the chain of forms ends.  Words have ``min_letters`` and occur ``min_count`` times in all texts.
    Null and empty texts have no words; repeated rows count as often as they occur; without any word
    the result is empty.
    """
    words = count_words(docs).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    vocabulary = keep(hash_vocabulary(words, len(alphabet)))
    near = near_words(vocabulary, alphabet).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    chosen = -F.col("best.order") >= ratio * F.col("n")
    variants = keep(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(chosen, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, -F.col("best.order")).alias("form_n"),
        )
    )
    return follow_forms(variants).select("word", "form", "root", "n", "n_near", "form_n")
