"""One-pass summaries: heavy hitters, approximate distinct counts and quantiles.

Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at most ``capacity``
counters while streaming its rows (vectorised per Arrow batch), the per-partition summaries
are summed by key with a shuffle of at most ``capacity`` rows per partition, and every
estimate undercounts the true count by at most N / (capacity + 1).  Distinct counts and
quantiles use Spark's built-in HyperLogLog++ and Greenwald-Khanna aggregates, which merge
partial results before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.runtime import materialize


def _misra_gries(key: str, capacity: int, key_type: T.DataType):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[key]
            rows += len(values)
            counts = values.value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame(
            {"key": counters.index.to_list(), "count": counters.astype("int64").to_list(), "is_total": False}
        )
        total = pd.DataFrame({"key": [None], "count": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    schema = T.StructType(
        [
            T.StructField("key", key_type),
            T.StructField("count", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    return summarize, schema


def heavy_hitters(
    df: DataFrame, key: str, min_share: float, error: float | None = None
) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with estimated counts and shares.

    Every key whose true share is at least ``min_share`` is returned; the estimate of a key is
    never above its true count and at most ``error`` * N below it (default ``min_share / 20``).
    Keys returned have a true share of at least ``min_share - error``.
    Output columns: ``key, estimated_count, total, estimated_share``.
    """
    error = error or min_share / 20
    capacity = int(math.ceil(1.0 / error))
    key_type = df.schema[key].dataType
    fn, schema = _misra_gries(key, capacity, key_type)
    summaries = materialize(df.select(key).mapInPandas(fn, schema))
    total = summaries.filter("is_total").agg(F.sum("count").alias("n")).collect()[0].n or 0
    merged = summaries.filter(~F.col("is_total")).groupBy("key").agg(F.sum("count").alias("estimated_count"))
    threshold = (min_share - 1.0 / (capacity + 1)) * total
    return merged.filter(F.col("estimated_count") >= F.lit(threshold)).select(
        F.col("key"),
        F.col("estimated_count"),
        F.lit(total).cast("bigint").alias("total"),
        (F.col("estimated_count") / F.lit(max(total, 1))).alias("estimated_share"),
    )


def hot_keys(df: DataFrame, key: str, min_share: float, sample_rows: int = 2_000_000, seed: int = 17) -> dict:
    """Non-NULL keys that hold about ``min_share`` of the rows or more, with estimated shares.

    Used to decide which keys to split; the choice affects balance only, never results, so a
    sample suffices: about ``sample_rows`` rows of the key column are drawn and counted with
    a partial aggregation, all in the JVM.  A key of share ``min_share`` is expected
    ``sample_rows * min_share`` times in the sample.  At most 2 / ``min_share`` keys return.
    """
    keys = df.select(key)
    total = keys.count()
    if total == 0:
        return {}
    fraction = min(1.0, sample_rows / total)
    sample = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
    expected = max(1.0, total * fraction)
    counts = sample.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    found = counts.filter(F.col("n") >= F.lit(min_share / 2 * expected)).collect()
    return {r[key]: r.n / expected for r in found}


def approx_distinct(c: str | Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (standard error ``relative_error``)."""
    return F.approx_count_distinct(c, rsd=relative_error)


def approx_quantile(c: str | Column, q: float, accuracy: int = 10000) -> Column:
    """A value of the column whose rank is within n / ``accuracy`` of the exact rank of ``q``."""
    return F.percentile_approx(c, q, accuracy)
