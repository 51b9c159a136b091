"""Language-model scores of texts by a probabilistic suffix tree of words.

A text is its words in lower case (A-Z) and an end.  The frequent words are symbols of their own, all
others share one.  The tree predicts a symbol from the one or two before it, the start of the text
included.  An entry (context and next symbol) is in the tree if it diverges enough from what the
context one word shorter predicts, and a context if it has entries; what its entries leave over goes
to the shorter context, down to the plain word frequencies.  So every context's chances add up to one.

The tree is a table that grows with the training texts.  Its most frequent entries are sent to all
tasks, with a bit filter of fixed size for the others; a join looks up those that pass the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ingot.llm.arrow import slices, text_bytes, word_hashes, word_spans
from ingot.llm.language import remainder
from ingot.llm.tables import keep, read_table, restore_columns

END_WORD = -1
# Symbols: the start or end of a text, any word without a symbol of its own, then the frequent words.
BOUNDARY, RARE, FIRST_WORD = 0, 1, 2
SYMBOL_BITS = 20
SYMBOLS = 1 << SYMBOL_BITS
FREQUENT_WORDS = SYMBOLS - FIRST_WORD
# Marks the keys of three symbols.
LONG_KEY = 1 << 3 * SYMBOL_BITS
# Divergence (in nats, over all its occurrences) that keeps an entry.
MIN_DIVERGENCE = 40.0
# Taken off each entry's count in favour of the shorter context.
DISCOUNT = 0.5
# Entries that are sent to all tasks, and the bits (a prime number) that tell where the others can be.
COMMON_ENTRIES = 1 << 20
FILTER_BITS = 67_108_859
# Text that a task turns into words at once; the arrays on the way take many times its size.
SLICE_BYTES = 1 << 19


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with END_WORD after each text, and each text's first place (one more than texts)."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets)
    # Very long texts are hashed piece by piece.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), SLICE_BYTES)), len(starts)))
    hashes = [
        word_hashes(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    words = np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)
    return np.insert(words, first[1:], END_WORD), first + np.arange(len(first))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts: word hashes, and END_WORD once for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words, n = np.unique(text_words(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def split_frequent(table: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows of largest ``n``, at most ``most``, and the others; rows of about equal ``n`` stay together."""
    size = F.floor(F.log2("n") * 8)
    sizes = table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total = np.cumsum([r["count"] for r in sizes])
    fitting = int(np.searchsorted(total, most, side="right"))
    least = sizes[fitting - 1]["size"] if fitting else 1 << 30
    return table.where(size >= least), table.where(size < least)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values are in a sorted table, and which are in it."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


class Vocabulary:
    """Symbols of words, with the count and the plain chance of each symbol in the training texts."""

    def __init__(self, words: DataFrame):
        self.tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.space = self.tokens + different + 1
        frequent = split_frequent(words.where(F.col("word") != END_WORD), FREQUENT_WORDS)[0].toArrow()
        order = np.argsort(frequent["word"].to_numpy())
        self.words, own = frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order]
        ends = words.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.counts = np.concatenate([[ends, self.tokens - ends - own.sum()], own])
        # Each word has one more than its count, and so have all unknown words together.
        raised = self.counts + 1
        raised[RARE] = max(1, self.space - np.delete(raised, RARE).sum())
        self.chances = raised / self.space

    def symbols(self, words: np.ndarray) -> np.ndarray:
        place, found = _find(self.words, words)
        return np.where(words == END_WORD, BOUNDARY, np.where(found, place + FIRST_WORD, RARE))


def sequence_keys(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place, the key of its symbol with the one before, and with the two before; and whether it has two."""
    pair = symbols.copy()
    pair[1:] |= symbols[:-1] << SYMBOL_BITS  # the end of a text (0) is the start of the next one
    triple = pair | LONG_KEY
    triple[2:] |= symbols[:-2] << 2 * SYMBOL_BITS
    whole = np.ones(len(symbols), bool)
    whole[first[:-1]] = False
    return pair, triple, whole


class Entries:
    """Frequent entries of the tree, and a filter for the others."""

    def __init__(self, tree: DataFrame):
        common, others = split_frequent(tree, COMMON_ENTRIES)
        common = common.select("key", "share", "held").toArrow()
        order = np.argsort(common["key"].to_numpy())
        self.keys, self.share, self.held = (common[c].to_numpy()[order] for c in ("key", "share", "held"))
        bit = F.col("key") % FILTER_BITS
        marks = (
            others.select(F.floor(bit / 32).alias("place"), (bit % 32).cast("int").alias("bit"))
            .groupBy("place")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
            .toArrow()
        )
        self.bits = np.zeros(FILTER_BITS // 32 + 1, np.uint32)
        self.bits[marks["place"].to_numpy()] = marks["bits"].to_numpy()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Share and held share of each key, 0 if not among the frequent ones; and which must be joined."""
        place, found = _find(self.keys, keys)
        bit = keys % FILTER_BITS
        is_open = ~found & ((self.bits[bit // 32] >> (bit % 32).astype(np.uint32)) & 1).astype(bool)
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys)), is_open
        return np.where(found, self.share[place], 0.0), np.where(found, self.held[place], 0.0), is_open


def count_sequences(texts: DataFrame, vocabulary: Vocabulary, pairs: Entries | None = None) -> DataFrame:
    """(key, n) of all pairs of symbols; given the pairs in the tree, of all threes that begin with one of them.

    Leaves out what is too rare to diverge enough even from the smallest plain chance.
    """
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs = shared.value
        for part in slices(batches, "text", SLICE_BYTES):
            words, first = text_words(part.column("text"))
            keys, triple, whole = sequence_keys(vocabulary.symbols(words), first)
            if pairs:
                share, _, is_open = pairs.look_up(keys)
                whole[1:] &= (share > 0)[:-1] | is_open[:-1]
                keys = triple[whole]
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    counted = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") * float(np.log(vocabulary.space)) >= MIN_DIVERGENCE)


def select_entries(counted: DataFrame, vocabulary: Vocabulary, held: np.ndarray) -> DataFrame:
    """(key, n, share) of the entries that diverge enough from the shorter context.

    Takes (key, n, total, shorter): the occurrences of the context, if it has two symbols, and the share of
    the shorter entry.  ``held`` is what the entries of each one-symbol context hold, 0 while these are chosen.
    """
    shared = counted.sparkSession.sparkContext.broadcast((vocabulary.counts, vocabulary.chances, held))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, chances, held = shared.value
        for batch in batches:
            key, n, total, shorter = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            before = (key >> SYMBOL_BITS) % SYMBOLS
            total = np.where(total > 0, total, counts[before])
            expected = shorter + (1 - held[before]) * chances[key % SYMBOLS]
            chosen = n * np.log(n / total / expected) >= MIN_DIVERGENCE
            share = (n - DISCOUNT) / total
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[chosen]), pa.array(n[chosen]), pa.array(share[chosen])], names=["key", "n", "share"]
            )

    return counted.select("key", "n", "total", "shorter").mapInArrow(select, "key long, n long, share double")


def grow_tree(training: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, np.ndarray]:
    """The tree (key, n, share, held) and what the entries of each one-symbol context hold together.

    ``share`` is an entry's own part of its context's chances, ``held`` what the entries of the context
    that its symbols form hold together.
    """
    none = np.zeros(len(vocabulary.counts))
    pairs = count_sequences(training, vocabulary).withColumns({"total": F.lit(0).cast("long"), "shorter": F.lit(0.0)})
    pairs = keep(select_entries(pairs, vocabulary, none))
    sums = pairs.groupBy(F.shiftright("key", SYMBOL_BITS).alias("before")).agg(F.sum("share").alias("held")).toArrow()
    held = none.copy()
    held[sums["before"].to_numpy()] = sums["held"].to_numpy()

    threes = count_sequences(training, vocabulary, Entries(pairs.withColumn("held", F.lit(0.0))))
    context = F.shiftright(F.col("key") - LONG_KEY, SYMBOL_BITS)
    threes = (
        threes.withColumns({"context": context, "end": F.col("key") % (1 << 2 * SYMBOL_BITS)})
        .join(pairs.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
        .join(pairs.select(F.col("key").alias("end"), F.col("share").alias("shorter")), "end", "left")
        .fillna(0.0, ["shorter"])
    )
    threes = keep(select_entries(threes, vocabulary, held))
    sums = threes.groupBy(context.alias("key")).agg(F.sum("share").alias("held"))
    tree = pairs.join(sums, "key", "left").fillna(0.0, ["held"])
    return keep(tree.select("key", "n", "share", "held").unionByName(threes.withColumn("held", F.lit(0.0)))), held


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores for every row of ``docs`` by its whole ``text``, learning from ``training``.

    Returns the other columns of ``docs`` and ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies, each count and the rest raised by one) and
    ``score`` (suffix tree), both log10 probabilities of the text; these replace columns of the same name.
    A null text is empty: its end is still scored.  Repeated rows are scored alike, each on its own.
    Without training texts all tokens are unknown and equally likely; an empty table gives an empty result.
    """
    words = keep(count_words(training))
    vocabulary = Vocabulary(words)
    tree, held = grow_tree(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, Entries(tree), held))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", (F.struct(*others) if others else F.struct(F.lit(0).alias("none"))).alias("carried"))
    counted = StructType.fromDDL(
        "n_tokens long, n_common long, common_base double, known_gain double, rare_words array<bigint>, "
        "open array<struct<plain: double, low: double, share: double, held: double, longer: double, keys: array<bigint>>>"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, entries, held_by_one = shared.value
        for part in slices(batches, "text", SLICE_BYTES):
            words, first = text_words(part.column("text"))
            symbols = vocabulary.symbols(words)
            plain = vocabulary.chances[symbols]
            pair, triple, whole = sequence_keys(symbols, first)
            share, follows, open_pair = entries.look_up(pair)
            longer, _, open_triple = entries.look_up(triple)
            # What the two symbols before a place hold as a context is noted at the entry of the last place.
            held, open_before, before = np.zeros(len(pair)), np.zeros(len(pair), bool), np.zeros(len(pair), np.int64)
            held[1:], open_before[1:], before[1:] = follows[:-1], open_pair[:-1], pair[:-1]
            held, longer = np.where(whole, held, 0.0), np.where(whole, longer, 0.0)
            open_before &= whole
            open_triple &= whole & (open_before | (held > 0))
            low = (1 - held_by_one[before % SYMBOLS]) * plain
            wanted = np.stack([open_pair, open_before, open_triple], 1)
            is_open = wanted.any(1)
            gain = np.where(is_open, 0.0, np.log10((longer + (1 - held) * (share + low)) / plain))

            # The kind of a key (pair, pair before, three) is in its highest bits.
            keys = np.stack([pair, before | 1 << 61, triple | 1 << 62], 1)
            n_keys = wanted[is_open].sum(1)
            positions = pa.StructArray.from_arrays(
                [
                    *(pa.array(values[is_open]) for values in (plain, low, share, held, longer)),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(n_keys)).astype(np.int32), pa.array(keys[wanted])),
                ],
                ["plain", "low", "share", "held", "longer", "keys"],
            )
            rare = symbols == RARE
            up_to = lambda mask: pa.array(np.append(0, np.cumsum(mask))[first].astype(np.int32))
            base = np.where(rare, 0.0, np.log10(plain))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("carried"),
                    pa.array(np.diff(first)),
                    pa.array(np.add.reduceat((~rare & (vocabulary.counts[symbols] > 0)).astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(base, first[:-1])),
                    pa.array(np.add.reduceat(gain, first[:-1])),
                    pa.ListArray.from_arrays(up_to(rare), pa.array(words[rare])),
                    pa.ListArray.from_arrays(up_to(is_open), positions),
                ],
                names=["carried", *counted.names],
            )

    scored = rows.mapInArrow(score, StructType([StructField("carried", rows.schema["carried"].dataType), *counted.fields]))
    scored = keep(scored.withColumn("row_id", F.monotonically_increasing_id()))
    rare = (
        scored.select("row_id", F.explode("rare_words").alias("word"))
        .groupBy("row_id", "word")
        .agg(F.count("*").alias("times"))
        .join(words, "word", "left")
        .groupBy("row_id")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(vocabulary.space)))).alias("rare_base"),
        )
    )
    places = scored.select("row_id", F.posexplode("open").alias("place", "at")).select("row_id", "place", "at.*")
    kind = F.shiftright("marked", 61)
    found = (
        places.select("row_id", "place", F.explode("keys").alias("marked"))
        .withColumns({"kind": kind, "key": F.col("marked") % (1 << 61)})
        .join(tree.select("key", F.col("share").alias("own"), F.col("held").alias("follows")), "key")
        .groupBy("row_id", "place")
        .agg(*(
            F.sum(F.when(F.col("kind") == i, F.col(value)).otherwise(0.0)).alias(f"more_{i}")
            for i, value in enumerate(("own", "follows", "own"))
        ))
    )
    more = [F.coalesce(f"more_{i}", F.lit(0.0)) for i in range(3)]
    held_here = F.col("held") + more[1]
    longer = F.when(held_here > 0, F.col("longer") + more[2]).otherwise(0.0)
    chance = longer + (1 - held_here) * (F.col("share") + more[0] + F.col("low"))
    joined = (
        places.drop("keys").join(found, ["row_id", "place"], "left")
        .groupBy("row_id").agg(F.sum(F.log10(chance / F.col("plain"))).alias("open_gain"))
    )
    base = F.col("common_base") + F.coalesce("rare_base", F.lit(0.0))
    added = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_common") + F.coalesce("n_rare", F.lit(0)),
        "train_tokens": F.lit(vocabulary.tokens).cast("long"),
        "base_score": base,
        "score": base + F.col("known_gain") + F.coalesce("open_gain", F.lit(0.0)),
    }
    result = scored.drop("rare_words", "open").join(rare, "row_id", "left").join(joined, "row_id", "left")
    return restore_columns(result.withColumns(added), others, *added)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    return score_documents(docs.withColumn("held_out", held_out), docs.where(~held_out))
