"""Warehouse entry points: full refresh, failure isolation, restart, release of gold tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from ingot.sources.store import NameTaken, TableStore


def test_store_keeps_previous_version_on_failure(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write(spark.createDataFrame([(1,), (2,)], "x int"), "bronze", "t", "run1")
    bad = spark.createDataFrame([("a",)], "s string").select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        store.write(bad, "bronze", "t", "run2")
    assert sorted(r.x for r in store.read("bronze", "t").collect()) == [1, 2]
    assert store.current("bronze", "t").run_id == "run1"


def test_published_names_follow_their_own_root_only(spark, scratch):
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "x int")
    published = lambda: sorted(r.x for r in spark.table("names_test.followed").collect())
    for values in ([1, 2], [3]):  # each store is new, as in another process
        TableStore(spark, f"{scratch}/it's one", names="names_").write(table(*values), "test", "followed", "run")
        assert published() == values
    other = TableStore(spark, f"{scratch}/two", names="names_")
    with pytest.raises(NameTaken):
        other.write(table(9), "test", "followed", "run")
    TableStore(spark, f"{scratch}/two").write(table(9), "test", "followed", "run")  # without a claim
    assert published() == [3]
