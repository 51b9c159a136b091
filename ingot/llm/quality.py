"""Quality rules for documents: rules within a document, and lines shared across a host.

A line that many different documents of one host carry is page furniture: menus, notices,
licence lines.  Such lines are removed, and a document that holds little else is rejected.
Documents count as different if they differ in text of their own: lines that neither many documents
carry nor are such a line with some words changed.  So the copies and near copies of one document
count once; removing them is the task of deduplication, which keeps one of each.

Everything runs as built-in functions.  Texts are read once into a table of figures and line
keys, and again only where lines are cut out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.tables import keep, number_rows, read_table, restore_columns

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is furniture if more different documents of its host than this, and a larger share of them, carry it.
MAX_DOCUMENTS_PER_LINE = 20
MAX_SHARE_PER_LINE = 0.04
# Carriers of a line with a smaller share of text of their own are near copies of each other.
MIN_OWN_SHARE = 0.05
# A line is cut into so many parts; one that shares a part with a frequent line is a changed copy of it.
LINE_PARTS = 4
# A document is depleted if a smaller share of its characters is left without such lines, or fewer
# characters where such lines made up most of it.
MIN_CHARS_LEFT = 100
MIN_SHARE_LEFT = 0.2


def normal_line(line: Column) -> Column:
    """The line with runs of digits and white space as one space."""
    return F.regexp_replace(line, r"[0-9\x20\x09-\x0D]+", " ")


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a line; runs of digits and white space in the line count as one sign."""
    return F.xxhash64(host, normal_line(line))


def word_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def line_parts(host: Column, words: Column) -> Column:
    """Hashes of a host and parts of a line: quarters, but two words at least; null for lines too short to have two."""
    size = F.greatest(F.lit(2), F.floor(F.size(words) / LINE_PARTS)).cast("int")
    # The last two quarters are counted from the end, so an added or missing word shifts one of them at most.
    starts = [F.lit(1), size + 1, F.size(words) - 2 * size + 1, F.size(words) - size + 1]
    return F.when(F.size(words) >= 4, F.array(*(F.xxhash64(host, F.slice(words, start, size)) for start in starts)))


def measure_lines(host: Column, lines: Column) -> Column:
    """Key, length and parts of each line; every step is a pass of its own, so nothing is worked out twice."""
    normal = F.transform(lines, lambda line: F.struct(normal_line(line).alias("text"), F.length(line).alias("chars")))
    split = F.transform(
        normal,
        lambda line: F.struct(
            F.xxhash64(host, line["text"]).alias("key"), line["chars"].alias("chars"),
            F.split(F.trim(line["text"]), " ").alias("words"),
        ),
    )
    return F.transform(
        split,
        lambda line: F.struct(
            line["key"].alias("key"), line["chars"].alias("chars"), line_parts(host, line["words"]).alias("parts")
        ),
    )


def covered_words(hashes: Column, sorted_starts: Column) -> Column:
    """Words under windows that start at the given places; ``hashes`` only fixes the null case."""
    gaps = F.transform(
        sorted_starts,
        lambda start, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(sorted_starts, i + 1) - start, F.lit(WINDOW_WORDS))),
    )
    return F.when(hashes.isNull(), 0).otherwise(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap))


def measure_documents(rows: DataFrame) -> DataFrame:
    """Figures of every row's whole ``text``, with the keys of its lines.

    ``rows`` has ``row_id``, ``source`` (the host, may be null) and ``text`` (null: no words);
    other columns but those added here are carried.  ``lines`` holds the key, length and parts of every line with a word.
    """
    text = F.coalesce("text", F.lit(""))
    words = (
        rows.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("n_words", F.size("words"))
        .withColumn(
            "windows",
            F.when(
                F.col("n_words") > WINDOW_WORDS,
                F.transform(
                    F.slice("hashes", F.lit(1), F.greatest(F.lit(0), F.col("n_words") - WINDOW_WORDS + 1)),
                    lambda word, i: F.xxhash64(word, *(F.get("hashes", i + k) for k in range(1, WINDOW_WORDS))),
                ),
            ),
        )
        .withColumn("word_lines", word_lines(text))
    )
    figures = words.select(
        *[c for c in rows.columns if c != "text"],
        F.col("n_words").cast("long").alias("n_words"),
        F.length(text).alias("n_chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("word_lines") - F.size(F.array_distinct("word_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("windows"),
        measure_lines(F.col("source"), F.col("word_lines")).alias("lines"),
    )
    repeated = F.filter(
        F.transform(
            "windows",
            lambda w, j: F.when(
                (F.get("windows", j - 1)["h"] == w["h"]) | (F.get("windows", j + 1)["h"] == w["h"]), w["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    return (
        figures.withColumn("starts", F.sort_array(repeated))
        .withColumn("n_repeat_words", covered_words(F.col("windows"), F.col("starts")).cast("long"))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
        .drop("windows", "starts")
    )


def shared_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """Keys of lines that more than ``max_documents`` documents of a host carry; exact copies count once."""
    keys = F.array_sort(F.array_distinct(F.col("lines.key")))
    pairs = measured.select(F.explode(keys).alias("key"), F.xxhash64(keys).alias("digest")).distinct()
    return pairs.groupBy("key").count().where(F.col("count") > max_documents).select("key")


def changed_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Keys of lines that have a part in common with a shared line but are not shared themselves."""
    parts = lines.join(shared, "key").select(F.explode("parts").alias("part")).distinct()
    others = lines.join(shared, "key", "left_anti").select("key", F.explode("parts").alias("part"))
    return others.join(parts, "part", "left_semi").select("key").distinct()


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Keys of lines that many different documents of a host carry.

    These are more than ``max_documents`` and than MAX_SHARE_PER_LINE of the host's documents.  Carriers
    are told apart by their own lines of four words or more; all those with hardly any count as one.
    """
    shared = keep(shared_lines(measured, max_documents))
    host = F.xxhash64("source").alias("host")
    lines = measured.select("row_id", host, F.inline("lines"))
    known = shared.withColumn("shared", F.lit(True)).unionByName(
        changed_lines(lines, shared).withColumn("shared", F.lit(False))
    )
    own = F.col("shared").isNull() & F.col("telling")
    carriers = (
        lines.select("row_id", "host", "key", "chars", F.col("parts").isNotNull().alias("telling"))
        .join(keep(known), "key", "left")
        .groupBy("row_id", "host")
        .agg(
            F.collect_set(F.when(F.col("shared"), F.col("key"))).alias("keys"),
            # Forty bits of each key, so that no sum overflows.
            F.sum(F.when(own, F.shiftrightunsigned("key", 24))).alias("digest"),
            (F.sum(F.when(own, F.col("chars")).otherwise(0)) / F.sum("chars")).alias("own_share"),
        )
    )
    digest = F.when(F.col("own_share") >= MIN_OWN_SHARE, F.col("digest"))
    pairs = carriers.select("host", F.explode("keys").alias("key"), digest.alias("digest")).distinct()
    counts = pairs.groupBy("host", "key").count().where(F.col("count") > max_documents)
    documents = measured.select(host, F.xxhash64(F.array_sort(F.array_distinct(F.col("lines.key")))).alias("digest"))
    sizes = documents.distinct().groupBy("host").agg(F.count("*").alias("size"))
    return counts.join(sizes, "host").where(F.col("count") > MAX_SHARE_PER_LINE * F.col("size")).select("key")


def judge_documents(measured: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Add ``n_line_chars`` (characters in frequent lines), ``frequent`` (their keys) and ``kept``.

    ``measured`` is a stored table made by measure_documents.
    """
    frequent = keep(frequent_lines(measured, max_documents))
    found = (
        measured.select("row_id", F.inline("lines"))
        .join(frequent, "key")
        .groupBy("row_id")
        .agg(F.sum("chars").alias("n_line_chars"), F.collect_set("key").alias("frequent"))
    )
    left = F.col("n_chars") - F.col("n_line_chars")
    depleted = (F.col("n_line_chars") > 0) & (
        ((left < MIN_CHARS_LEFT) & (left < F.col("n_line_chars"))) | (left < MIN_SHARE_LEFT * F.col("n_chars"))
    )
    return (
        measured.drop("lines", "n_line_chars", "frequent", "kept")
        .join(found, "row_id", "left")
        .withColumn("n_line_chars", F.coalesce("n_line_chars", F.lit(0).cast("long")))
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
    )


def clean_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The documents that pass all rules, without the frequent lines of their hosts.

    Columns stay as they are; ``docs`` needs ``text`` and ``source``.  Texts without frequent lines
    are unchanged.  Repeated rows are judged alike; an empty table gives an empty table.
    """
    rows = number_rows(docs, source=F.col("source"))
    measured = keep(measure_documents(rows.select("row_id", "source", "text")))
    verdicts = judge_documents(measured, max_documents).where("kept").select("row_id", "frequent")
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("frequent", line_key(F.col("source"), line))), "\n"
    )
    kept = rows.join(verdicts, "row_id")
    text = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(left)
    return restore_columns(kept.withColumn("text", text), docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = keep(measure_documents(docs.withColumn("row_id", F.monotonically_increasing_id())))
    return judge_documents(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_line_chars",
    )
