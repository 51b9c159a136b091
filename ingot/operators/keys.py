"""Dense numbering: surrogate keys and row numbers within groups, without a single-task sort.

A global ``row_number() OVER (ORDER BY ...)`` makes Spark move every row into one partition.
Instead rows are range-partitioned on the sort key (Spark samples the boundaries), sorted
within each partition, and numbered locally; a tiny table of partition sizes gives each
partition its offset.  The range step spreads even a very common sort key over several
partitions because a hash of the whole row is appended to the sort key as a tie-breaker.

The local numbers depend on how rows landed in partitions, so the numbered rows are frozen
(checkpointed) before the offsets are computed; both passes then see the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.runtime import materialize

_PART = "_seq_part"
_LOCAL = "_seq_local"


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def dense_sequence(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    partitions: int | None = None,
    keep_partition: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``; rows equal on ``order`` get consecutive numbers.

    ``order`` may hold sort expressions such as ``F.col("d").desc_nulls_last()``.
    ``keep_partition`` names a column that keeps each row's range partition.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = _cols(order) + [F.xxhash64(*[F.col(c) for c in df.columns])]
    ranged = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id())
    )
    frozen = materialize(ranged)
    sizes = frozen.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(_LOCAL).alias("_first")
    )
    # One row per partition: a running sum over a table of at most n_parts rows.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = frozen.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1).cast("bigint")
    )
    if keep_partition:
        numbered = numbered.withColumnRenamed(_PART, keep_partition)
    return numbered.drop(_PART, _LOCAL, "_first", "_offset")


def surrogate_key(
    df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Dense surrogate key 1..n in ``order``, placed as the first column."""
    numbered = dense_sequence(df, order, name, partitions)
    return numbered.select(name, *[c for c in df.columns])


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group following ``order`` (ties in any order).

    NULL group values form one group.  A group holding a large share of the rows is still
    spread over many tasks: numbering is global (range-partitioned), and every step after it
    is keyed by (range partition, group).
    """
    seq, part = "_grp_seq", "_grp_part"
    numbered = dense_sequence(df, [*groups, *order], seq, partitions, keep_partition=part)
    # A group's rows are contiguous in the global order, possibly across several range
    # partitions.  Its first number is found from per-(partition, group) minimums, and rows
    # are joined back on (partition, group), so a hot group is spread over its partitions.
    local = numbered.groupBy(part, *groups).agg(F.min(seq).alias("_local_first"))
    renamed = {g: f"_grp_key_{i}" for i, g in enumerate(groups)}
    overall = local.groupBy(*groups).agg(F.min("_local_first").alias("_grp_first"))
    overall = overall.select(*[F.col(g).alias(r) for g, r in renamed.items()], "_grp_first")
    firsts = local.join(overall, [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]).select(
        F.col(part).alias("_first_part"), *[F.col(g).alias(f"_first_{i}") for i, g in enumerate(groups)], "_grp_first"
    )
    cond = [F.col(part) == F.col("_first_part")] + [
        F.col(g).eqNullSafe(F.col(f"_first_{i}")) for i, g in enumerate(groups)
    ]
    joined = numbered.join(firsts, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col(seq) - F.col("_grp_first") + 1).cast("int").alias(name),
    )


def next_in_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same group in ``order`` (NULL for the last).

    The same result as ``lead(value) OVER (PARTITION BY groups ORDER BY order)`` when ``order``
    is total within each group, without putting a group in one task: rows are numbered
    globally (range-partitioned), and each row is joined to the row numbered one after it, a
    join on a unique, evenly spread key.
    """
    pos = "_next_pos"
    numbered = dense_sequence(df, [*groups, *order], pos, partitions)
    following = numbered.select(
        *[F.col(g).alias(f"_next_grp_{i}") for i, g in enumerate(groups)],
        (F.col(pos) - 1).alias("_next_prev"),
        F.col(value).alias(name),
    )
    cond = [F.col(pos) == F.col("_next_prev")] + [
        F.col(g).eqNullSafe(F.col(f"_next_grp_{i}")) for i, g in enumerate(groups)
    ]
    joined = numbered.join(following, cond, "left")
    return joined.select(*df.columns, name)
