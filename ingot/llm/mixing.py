"""Mixing sources to target weights by repeating or leaving out whole documents.

A source that shall give x times its words takes every document floor(x) times; the rest is a
probability of one copy more for each document.  Pivotal rounding settles these probabilities:
two documents trade words in expectation until one of them is taken or left for certain, so the
words of the source stay as they are throughout.  Documents are paired within small groups, the
one unsettled document of each group goes on to the next level, and the last one of a source is
rounded.  No group grows with a source.  What a source then misses or has too much is made up by
the one document whose size comes nearest to it.

Everything runs as built-in functions.  "Random" choices are hashes of a row's number in the order of
the rows' contents, so a rerun agrees however the input is split into files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.tables import keep, number_rows, read_table, restore_columns
from ingot.operators.keys import dense_sequence

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2
GROUP_DOCUMENTS = 32

# One step of a group: the open document (o) trades words with the next (x).  Raising o by up to
# its room, or lowering it by up to what it has, settles one of the two; the chance of either is
# such that both keep their expected copies.
_TRADE = """
aggregate(
  slice(items, 2, size(items)),
  struct(items[0] AS open, cast(array() AS array<struct<row_id: bigint, taken: int>>) AS settled),
  (s, x) -> transform(
    array(struct(
      s.open AS o, x AS x, s.settled AS settled,
      least((1 - s.open.p) * s.open.size, x.p * x.size) AS up,
      least(s.open.p * s.open.size, (1 - x.p) * x.size) AS down)),
    t -> CASE
      WHEN t.x.u * (t.up + t.down) < t.down AND (1 - t.o.p) * t.o.size <= t.x.p * t.x.size
        THEN struct(named_struct('row_id', t.x.row_id, 'size', t.x.size, 'p', t.x.p - t.up / t.x.size, 'u', t.x.u) AS open,
                    array_append(t.settled, struct(t.o.row_id AS row_id, 1 AS taken)) AS settled)
      WHEN t.x.u * (t.up + t.down) < t.down
        THEN struct(named_struct('row_id', t.o.row_id, 'size', t.o.size, 'p', t.o.p + t.up / t.o.size, 'u', t.o.u) AS open,
                    array_append(t.settled, struct(t.x.row_id AS row_id, 0 AS taken)) AS settled)
      WHEN t.o.p * t.o.size <= (1 - t.x.p) * t.x.size
        THEN struct(named_struct('row_id', t.x.row_id, 'size', t.x.size, 'p', t.x.p + t.down / t.x.size, 'u', t.x.u) AS open,
                    array_append(t.settled, struct(t.o.row_id AS row_id, 0 AS taken)) AS settled)
      ELSE struct(named_struct('row_id', t.o.row_id, 'size', t.o.size, 'p', t.o.p - t.down / t.o.size, 'u', t.o.u) AS open,
                  array_append(t.settled, struct(t.x.row_id AS row_id, 1 AS taken)) AS settled)
    END)[0])
"""


def chance(*columns: str | Column) -> Column:
    """A value from 0 up to 1 that depends on the given columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(
    sizes: DataFrame, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT
) -> DataFrame:
    """Words that each source shall give: (source, place, n_docs, source_size, target).

    ``place`` numbers the sources from 0.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources in code point order,
    null last, have the WEIGHTS in turn and share ``total_share`` of all words.  A target stops at
    ``max_repeat`` times the source's size; the excess is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(
        F.count_if(F.col("size") > 0).alias("n_docs"), F.sum("size").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limit = F.lit(float(max_repeat)) * F.col("source_size")
    # Sources reach their limit in the order of limit / weight.  The level (words per weight) that
    # is left if all earlier ones stand at their limit is highest where the first stays below it.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    return (
        sources.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
        .select("source", "place", "n_docs", "source_size", "target")
    )


def round_copies(parts: DataFrame) -> DataFrame:
    """Settle fractional copies: (row_id, taken), taken 0 or 1.

    ``parts`` is a stored table with one row per document: unique ``row_id``, ``place`` of its source, ``n_docs``
    (documents of the source), ``size`` above 0 and ``p``, the probability of a copy.
    """
    most = parts.agg(F.max("n_docs")).first()[0] or 0
    open_items = parts.withColumn("groups", F.ceil(F.col("n_docs") / GROUP_DOCUMENTS))
    settled, level = [], 0
    while True:
        group = F.pmod(F.xxhash64("row_id", F.lit(level)), F.col("groups"))
        item = F.struct("row_id", F.col("size").cast("double").alias("size"), "p", chance("row_id", F.lit(~level)).alias("u"))
        folded = keep(
            open_items.groupBy("place", "groups", group.alias("group"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("place", "groups", F.expr(_TRADE).alias("done"))
            .select("place", "groups", "done.*")
        )
        settled.append(folded.select(F.inline("settled")))
        if most <= GROUP_DOCUMENTS:
            break
        most = -(-most // GROUP_DOCUMENTS)
        open_items = folded.select("place", F.ceil(F.col("groups") / GROUP_DOCUMENTS).alias("groups"), "open.*")
        level += 1
    last = folded.select("open.row_id", (F.col("open.p") >= 0.5).cast("int").alias("taken"))
    for more in settled:
        last = last.unionByName(more)
    return last


def level_out(drawn: DataFrame) -> DataFrame:
    """The document of each source to draw otherwise, if that brings it nearer its target: (row_id, taken)."""
    gap = drawn.groupBy("place").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    change = F.when(F.col("taken") == 1, -F.col("size")).otherwise(F.col("size"))
    missed = F.abs(F.col("gap") - change)
    return (
        drawn.join(gap, "place")
        .where(F.col("taken").isNotNull() & (missed < F.abs("gap")))
        .groupBy("place")
        .agg(F.min(F.struct(missed.alias("missed"), "row_id", (1 - F.col("taken")).alias("taken"))).alias("best"))
        .select("best.row_id", "best.taken")
    )


def plan_mix(sizes: DataFrame, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (int) to a stored table of document sizes.

    ``sizes`` has a unique ``row_id``, ``source`` (may be null: one source) and ``size`` in words.
    Documents without words get no copy.
    """
    targets = keep(source_targets(sizes, total_share, max_repeat))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    joined = keep(
        sizes.alias("s")
        .join(targets.alias("t"), same_source)
        .select("s.*", "t.place", "t.n_docs", "t.source_size", "t.target")
        .withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("p", F.col("share") - F.floor("share"))
    )
    whole = F.when(F.col("size") > 0, F.floor("share")).otherwise(0)
    copies = (whole + F.coalesce("taken", F.lit(0))).cast("int")
    taken = round_copies(joined.where("size > 0 AND p > 0").select("row_id", "place", "n_docs", "size", "p"))
    drawn = keep(joined.join(taken, "row_id", "left").withColumn("copies", copies))
    other = level_out(drawn).withColumnRenamed("taken", "better")
    return (
        drawn.join(other, "row_id", "left")
        .withColumn("taken", F.coalesce("better", "taken"))
        .withColumn("copies", copies)
        .drop("taken", "better", "share", "p", "place", "n_docs")
    )


def count_words(text: str = "text") -> Column:
    """Words of a text, between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def number_by_content(sizes: DataFrame, content: Column) -> DataFrame:
    """Add ``row_id``: rows numbered by a hash of their content; equal rows can stand for each other."""
    return keep(dense_sequence(sizes.withColumn("content", F.xxhash64(content)), ["content"], "row_id").drop("content"))


def mix_documents(docs: DataFrame, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """The documents of the mix, each row as often as it is taken; columns stay as they are.

    Null texts and those without words are left out.  Null sources are one source.  Repeated rows are
    documents of their own; an empty table gives an empty table.
    """
    rows = number_rows(docs, source=F.col("source"))
    sizes = rows.select(F.col("row_id").alias("own_id"), "source", count_words().alias("size"), F.struct("text", "carried").alias("all"))
    sizes = number_by_content(sizes.withColumn("all", F.xxhash64("all")), F.col("all")).drop("all")
    copies = plan_mix(sizes, total_share, max_repeat).where("copies > 0").select(F.col("own_id").alias("row_id"), "copies")
    repeated = rows.join(copies, "row_id").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return restore_columns(repeated, docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with the size and target of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sizes = number_by_content(docs.select("doc_id", "source", count_words().alias("size")), F.col("doc_id"))
    return plan_mix(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
