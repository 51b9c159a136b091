"""Filling missing categorical values from related rows.

Votes are counted with partial aggregations (one row per entity and value), and the winner
per entity is chosen with ``min`` over a (negated count, value) struct, so no group of rows
is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mode_by_group(df: DataFrame, groups: Sequence[str], value: str, name: str, support: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value`` per group (repeats counted); ties go to the smallest value.

    Returns the group columns, ``name`` and optionally ``support`` (the winner's count).
    Groups without any non-NULL value are absent.
    """
    votes = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_votes"))
    ranked = F.struct((-F.col("_votes")).alias("neg_votes"), F.col(value).alias("value"))
    best = votes.groupBy(*groups).agg(F.min(ranked).alias("_best"))
    cols = [*groups, F.col("_best.value").alias(name)]
    if support:
        cols.append((-F.col("_best.neg_votes")).alias(support))
    return best.select(*cols)
