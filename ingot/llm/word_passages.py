"""Removal of long word passages that an earlier document already holds.

The corpus is read as a de Bruijn graph: every window of WINDOW_WORDS words is an edge from its
first words to its last ones.  Edges that always follow one another form a path without branches
and are handled as one row: a path is a stretch of windows with one anchor and one variant (see
passages).  Where an anchor has several variants the graph branches, and the edges there are
compared one by one.  Each repeated path or edge knows its source, the first document that holds
it, and is removed everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.passages import Scale, find_stretches, find_variants, join_runs, list_windows, remove_spans
from ingot.llm.tables import keep, number_rows, read_table, restore_columns

WINDOW_WORDS = 50
WORDS = Scale(window=WINDOW_WORDS, anchor=20, words=True)


def repeated_paths(rows: DataFrame, stretches: DataFrame, scale: Scale = WORDS) -> DataFrame:
    """Runs of windows per variant with the rank of their source: (key, variant, from, to, least)."""
    variants = keep(find_variants(stretches))
    whole = variants.where("variants = 1").select(
        "key", "variant", F.lit(0).alias("from"), (F.col("source.last") - F.col("source.first")).alias("to"),
        F.col("source.rank").alias("least"),
    )
    branching = variants.where("variants > 1")
    edges = keep(
        list_windows(rows, branching, scale).join(
            branching.select("key", "variant", "n", F.col("source.rank").alias("rank")), ["key", "variant"]
        )
    )
    sources = edges.groupBy("key", "window").agg(F.min("rank").alias("least"), F.sum("n").alias("total"))
    found = edges.join(sources.where("total > 1"), ["key", "window"])
    runs = join_runs(found, "least").select("key", "variant", "from", "to", "least")
    return whole.unionByName(runs)


def remove_repeated_words(
    docs: DataFrame, order: str = "doc_id", unique: str | None = None, scale: Scale = WORDS
) -> DataFrame:
    """Remove every word in a window that also starts in a document with a smaller ``order``.

    Adds ``n_units`` (words), ``n_removed``, ``n_spans`` and ``kept`` (the words left, joined by one
    space, as binary) in place of ``text``.  Documents with equal ``order`` keep what they share; a
    null counts as the largest.  A null text has no words.  ``unique`` may name a unique id (see number_rows).
    """
    rows = number_rows(docs, unique, rank=F.coalesce(F.col(order), F.lit((1 << 63) - 1)))
    stretches = keep(find_stretches(rows, scale))
    paths = repeated_paths(rows, stretches, scale)
    spans = (
        stretches.join(paths, ["key", "variant"])
        .where(F.col("least") < F.col("rank"))
        .select(
            "row_id",
            (F.col("first") + F.col("from")).alias("start"),
            (F.col("first") + F.col("to") + scale.window).alias("end"),
        )
    )
    others = [c for c in docs.columns if c != "text"]
    return restore_columns(remove_spans(rows, spans, scale), others, "n_units", "n_removed", "n_spans", "kept")


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one holds the passage, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_words(docs, unique="doc_id").select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
