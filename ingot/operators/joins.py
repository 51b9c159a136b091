"""Joins that stay balanced when one side is small or one key is hot.

* A side is broadcast only after counting its rows and checking rows x estimated row width
  against a byte bound.
* Otherwise the join shuffles, and keys that carry a large share of the big side (found from
  a sample of the key column, counted in the JVM; which keys are split affects balance only,
  never the result) are salted: their big-side rows are
  spread over a number of pieces proportional to their share, and the few matching
  small-side rows are copied into every piece.  Rows with a NULL key never match and are
  spread too, so they cannot pile up in the one partition that NULL hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.operators.sketches import hot_keys

# Upper bound on the estimated size of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Estimated bytes per value by type; text is estimated at 20 bytes, other types at 16.
_TYPE_BYTES = {"boolean": 1, "int": 4, "date": 4, "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 20}


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory width of one row, from its column types."""
    return 8 + sum(_TYPE_BYTES.get(f.dataType.simpleString(), 16) for f in df.schema.fields)


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Return ``(df with a broadcast hint, True)`` when its counted rows times its estimated row
    width stay within ``max_bytes``; otherwise ``(df, False)``."""
    rows = df.count()
    if rows * estimated_row_bytes(df) <= max_bytes:
        return F.broadcast(df), True
    return df, False


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    min_share: float | None = None,
    extra_condition: Column | None = None,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` with the hot keys of ``big`` split into salted pieces.

    A key is hot when it may hold more than ``min_share`` of ``big`` (default: two average
    shuffle partitions' worth).  Each hot key gets salts in proportion to its estimated share,
    so its pieces come near the average partition size however large it is; its ``small``
    rows are copied once per salt.  The hot-key table (at most about 1 / ``min_share`` rows)
    is broadcast.  ``how`` is ``inner`` or ``left``; ``small`` may hold several rows per key.

    Finding hot keys reads ``big`` once more.  If that has joins of its own, give the table that its
    keys come from as ``scan``: a column ``big_key`` with about the same shares.
    """
    spark = big.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_share = min_share or min(0.5, 2.0 / partitions)
    hot = hot_keys(big if scan is None else scan, big_key, min_share)
    if not hot:
        cond = big[big_key] == small[small_key]
        if extra_condition is not None:
            cond = cond & extra_condition
        return big.join(small, cond, how)
    key_type = big.schema[big_key].dataType
    pieces_per_key = {k: max(2, int(share * partitions) + 1) for k, share in hot.items()}
    salts = spark.createDataFrame(
        list(pieces_per_key.items()),
        T.StructType([T.StructField("_hot_key", key_type), T.StructField("_salts", T.IntegerType())]),
    )
    # NULL keys never match; they are spread over as many pieces as the largest hot key.
    null_salts = max(pieces_per_key.values())
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    tagged = big.join(F.broadcast(salts), F.col(big_key) == F.col("_hot_key"), "left")
    pieces = F.when(F.col(big_key).isNull(), F.lit(null_salts)).otherwise(F.coalesce(F.col("_salts"), F.lit(1)))
    salt = F.when(pieces > 1, F.pmod(row_hash, pieces)).otherwise(0)
    big_salted = tagged.withColumn("_salt", salt.cast("int")).drop("_hot_key", "_salts")
    copies = small.join(F.broadcast(salts), F.col(small_key) == F.col("_hot_key"), "left")
    small_salted = copies.withColumn(
        "_salt_s", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_hot_key", "_salts")
    cond = (big_salted[big_key] == small_salted[small_key]) & (big_salted["_salt"] == small_salted["_salt_s"])
    if extra_condition is not None:
        cond = cond & extra_condition
    return big_salted.join(small_salted, cond, how).drop("_salt", "_salt_s")


def lookup_join(
    base: DataFrame,
    lookup: DataFrame,
    base_key: str,
    lookup_key: str,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    extra_condition: Column | None = None,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup: broadcast when its size is bounded, else a salted shuffle join (``scan`` as there)."""
    hinted, small = broadcast_if_bounded(lookup, max_broadcast_bytes)
    if small:
        cond = base[base_key] == hinted[lookup_key]
        if extra_condition is not None:
            cond = cond & extra_condition
        return base.join(hinted, cond, how)
    return salted_join(base, lookup, base_key, lookup_key, how, extra_condition=extra_condition, scan=scan)


def left_join_chain(base: DataFrame, lookups: Sequence[tuple[DataFrame, Column]]) -> DataFrame:
    """Fold of left joins; a lookup key present several times multiplies the base row."""
    out = base
    for lookup, cond in lookups:
        out = out.join(lookup, cond, "left")
    return out


def anti_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key matches no ``parent`` row (a NULL key never matches)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")
