"""Loads that validate before they publish.

* ``constrained_load``: every column required and a primary key, checked before the write;
  a violation rejects the whole load, names the rule and an offending key, and leaves the
  previous table in place.
* ``land_table``: a typed landing of a file exactly as it is; a malformed row fails the read
  during the write, and because the write goes to an uncommitted version nothing is published.

Both publish through ``TableStore``, so a rejected or failed load never replaces the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.sources.extracts import read_csv
from ingot.sources.store import TableStore


class ConstraintViolation(ValueError):
    """A load broke a declared constraint; ``rule`` names it and ``key`` is an offending key."""

    def __init__(self, rule: str, key: object):
        super().__init__(f"load rejected: {rule} violated (offending key: {key!r})")
        self.rule = rule
        self.key = key


def read_by_position(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", header: bool = False) -> DataFrame:
    """Bind the file's columns to ``schema`` by position (names in the file are ignored)."""
    if fmt == "csv":
        return read_csv(spark, path, schema, header=header)
    raw = spark.read.parquet(path)
    if len(raw.columns) != len(schema.fields):
        raise ValueError(f"{path} has {len(raw.columns)} columns, the schema declares {len(schema.fields)}")
    return raw.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(raw.columns, schema.fields)])


def check_constraints(
    df: DataFrame,
    not_null: Sequence[str],
    primary_key: Sequence[str],
    max_length: dict[str, int] | None = None,
) -> None:
    """Raise ``ConstraintViolation`` for a NULL in a required column, a repeated key, or text
    longer than its column's limit (``max_length``: column -> characters)."""
    key_col = F.struct(*primary_key) if len(primary_key) > 1 else F.col(primary_key[0])
    if not_null:
        any_null = None
        for c in not_null:
            any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
        offender = df.filter(any_null).select(key_col.alias("k")).limit(1).collect()
        if offender:
            raise ConstraintViolation("NOT NULL", offender[0].k)
    if primary_key:
        repeated = (
            df.groupBy(*primary_key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
            .select(key_col.alias("k")).limit(1).collect()
        )
        if repeated:
            raise ConstraintViolation("PRIMARY KEY", repeated[0].k)
    for column, limit in (max_length or {}).items():
        too_long = df.filter(F.length(column) > limit).select(key_col.alias("k")).limit(1).collect()
        if too_long:
            raise ConstraintViolation(f"LENGTH({column}) <= {limit}", too_long[0].k)


def constrained_load(
    df: DataFrame,
    store: TableStore,
    layer: str,
    name: str,
    not_null: Sequence[str],
    primary_key: Sequence[str],
    run_id: str | None = None,
    max_length: dict[str, int] | None = None,
) -> DataFrame:
    """Validate, then publish ``df`` as ``layer.name``; returns the published table."""
    check_constraints(df, not_null, primary_key, max_length)
    store.write(df, layer, name, run_id or uuid.uuid4().hex)
    return store.read(layer, name)


def land_table(df: DataFrame, store: TableStore, layer: str, name: str, run_id: str | None = None) -> DataFrame:
    """Publish ``df`` unchanged as ``layer.name``; returns the published table."""
    store.write(df, layer, name, run_id or uuid.uuid4().hex)
    return store.read(layer, name)
