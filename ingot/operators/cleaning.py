"""Cleaning and conforming operators (DataFrame -> DataFrame)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.text import canonicalize, trimmed


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep one row per key: the first in ``order`` (e.g. newest date, NULL dates last).

    Written as ``row_number() = 1`` so Spark plans a partial group limit before the shuffle:
    each map task forwards at most one row per key, so a hot key cannot overload a reducer.
    """
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dedup_exact(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per identical tuple (NULLs equal); copies are merged before the shuffle."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove spaces at both ends of the given text columns, in place."""
    return df.withColumns({c: trimmed(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by defaults of the same type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def derive_validity_end(
    df: DataFrame, keys: Sequence[str], start: str, tiebreak: Sequence[str], end: str
) -> DataFrame:
    """Set ``end`` to the day before the next version's start within ``keys``; NULL for the last.

    The source end date is ignored.  Versions are ordered by ``start`` then ``tiebreak``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start), *[F.col(t) for t in tiebreak])
    next_start = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.date_sub(next_start.cast("date"), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Open-ended versions only."""
    return df.filter(F.col(end).isNull())


def canonicalize_names(df: DataFrame, col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rewrite values by ordered prefix rules (see ``ingot.functions.canonicalize``)."""
    if not rules:
        return df
    return df.withColumn(col, canonicalize(col, rules))


def survivorship(master: Column, secondary: Column, unknown: str = "n/a") -> Column:
    """Master value unless it is ``unknown``; then the secondary; then ``unknown``."""
    return F.when(master != F.lit(unknown), master).otherwise(F.coalesce(secondary, F.lit(unknown)))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond`` as a new DataFrame; rows where cond is not true keep values."""
    return df.withColumns(
        {c: F.when(F.coalesce(cond, F.lit(False)), v).otherwise(F.col(c)) for c, v in assignments.items()}
    )
