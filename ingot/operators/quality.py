"""Data-quality checks and profiles.

Each returns a DataFrame of offending rows or summary figures; none raises or collects rows.
Profiles read the table once however many columns they cover.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.text import has_end_spaces

# Largest number of surplus copies generated by one task when expanding a duplicate group.
COPY_CHUNK = 100_000


def duplicate_surplus(df: DataFrame, cols: Sequence[str] | None = None, name: str = "row_num") -> DataFrame:
    """Second and later copies of rows equal in ``cols`` (all columns by default; NULLs equal).

    A group of n copies yields n - 1 rows numbered 2..n.  Copies are counted with a partial
    aggregation, and a large group is expanded in chunks spread over tasks, so a group holding
    a third of the table never lands in one task.
    """
    cols = list(cols or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    chunk_starts = F.sequence(F.lit(2), F.col("_n"), F.lit(COPY_CHUNK))
    chunks = groups.select(*cols, "_n", F.explode(chunk_starts).alias("_from"))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_from")))
    last = F.least(F.col("_from") + F.lit(COPY_CHUNK - 1), F.col("_n"))
    rows = chunks.select(*cols, F.explode(F.sequence(F.col("_from"), last)).alias(name))
    return rows.withColumn(name, F.col(name).cast("int"))


def key_violations(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Keys that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    return counts.filter((F.col(name) > 1) | null_key)


def rows_with_end_spaces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed text column has a leading or trailing space."""
    cond = None
    for c in cols:
        one = F.coalesce(has_end_spaces(c), F.lit(False))
        cond = one if cond is None else (cond | one)
    return df.filter(cond)


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count`` for every column, from one aggregation pass."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "null_count")


def content_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values, and the characters of text (NULL for other types).

    Two tables with equal rows have equal profiles, whatever the order of the rows.  One scan.
    """
    figures = []
    for name, kind in df.dtypes:
        characters = F.coalesce(F.sum(F.char_length(name)), F.lit(0)) if kind == "string" else F.lit(None)
        figures.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
                F.count_distinct(name).alias("distinct_count"),
                characters.cast("bigint").alias("characters"),
            )
        )
    return df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def value_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, row_count``: distinct values per column (as text, NULL kept).

    One scan: the columns are stacked into (name, value) pairs, then counted together.
    """
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def zscore_outliers(
    df: DataFrame, col: str, threshold: float = 3.0, z_name: str = "z_score"
) -> DataFrame:
    """Rows whose z-score (sample standard deviation) is strictly beyond +/- ``threshold``.

    The mean and deviation come from one aggregation and reach the rows as two literals.
    A deviation of 0 or undefined (fewer than two values) yields no rows.
    """
    stats = df.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")).collect()[0]
    if stats.sd is None or stats.sd == 0 or stats.sd != stats.sd:
        return df.withColumn(z_name, F.lit(None).cast("double")).limit(0)
    z = (F.col(col) - F.lit(stats.mean)) / F.lit(stats.sd)
    return df.withColumn(z_name, z).filter(F.abs(F.col(z_name)) > threshold)


def reconcile_totals(
    df: DataFrame, groups: Sequence[str], measure: str, is_total: Column, is_detail: Column
) -> DataFrame:
    """Per group: detail sum, embedded total sum and their difference (total - detail)."""
    agg = df.groupBy(*groups).agg(
        F.sum(F.when(is_detail, F.col(measure))).alias("detail_hours"),
        F.sum(F.when(is_total, F.col(measure))).alias("total_hours"),
    )
    return agg.withColumn("difference", F.col("total_hours") - F.col("detail_hours"))


def key_overlap(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Counts of distinct non-NULL keys in both, only left and only right (column ``k`` each)."""
    left = left_keys.select(F.col("k")).filter(F.col("k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    right = right_keys.select(F.col("k")).filter(F.col("k").isNotNull()).distinct().withColumn("_r", F.lit(True))
    both = left.join(right, "k", "full_outer")
    return both.agg(
        F.count_if(F.col("_l") & F.col("_r")).alias("matched"),
        F.count_if(F.col("_l") & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_r") & F.col("_l").isNull()).alias("right_only"),
    )
