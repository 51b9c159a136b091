"""Streaming jobs against their batch equivalents, and approximate reports against exact SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from ingot.plans import reports
from ingot.plans.reports import EXACT_PRODUCT_SHARES_SQL
from ingot.sources.extracts import Extracts
from ingot.sources.partitions import PartitionedTable
from ingot.streaming import merges, sales
from tests.conftest import duck_rows


def _split(spark, source, table, folder, parts, seed=1):
    """Write ``table`` as ``parts`` files with rows in a shuffled order (one batch per file)."""
    df = Extracts(spark, source)[table].withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    df.repartition(parts).write.parquet(f"{folder}/_tmp_{table}")
    files = sorted(f for f in os.listdir(f"{folder}/_tmp_{table}") if f.endswith(".parquet"))
    for i, name in enumerate(files):
        shutil.copy(f"{folder}/_tmp_{table}/{name}", f"{folder}/{table}-{i:03d}.parquet")
    return f"{table}-*.parquet"


def _rows(df, drop=("dwh_create_time",)):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_stream_dedup_keeps_each_distinct_row_once(spark, data_root, scratch):
    source = f"{data_root}/odd"
    glob = _split(spark, source, "crm_sales_details", f"{scratch}/in", 3, seed=5)
    out = sales.stream_sales_dedup(spark, f"{scratch}/in", root=f"{scratch}/out", file_glob=glob, max_files_per_trigger=1)
    raw = Extracts(spark, source)["crm_sales_details"]
    assert _rows(out, ()) == Counter(tuple(r) for r in raw.distinct().collect())


def test_heavy_hitter_products_bounds(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = {r.sls_prd_key: r.estimated_share for r in reports.approx_heavy_hitter_products(spark, source).collect()}
    _, exact = duck_rows(EXACT_PRODUCT_SHARES_SQL, source)
    shares = dict(exact)
    for key, share in shares.items():
        if share >= 0.01:
            assert key in got
    for key, est in got.items():
        assert shares[key] >= 0.009
        assert abs(est - shares[key]) <= 0.1 * shares[key]


def test_merge_products_moves_an_id_to_its_new_key(spark, scratch):
    # Made-up product rows: id 1 first arrives under key AA-AA-X, later under BB-BB-Y.
    schema = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    first = [(1, "AA-AA-X", "a", 5, "M", dt.datetime(2011, 7, 1), None), (2, "AA-AA-X", "a", 6, "M", dt.datetime(2012, 7, 1), None)]
    second = [(1, "BB-BB-Y", "b", 7, "R", dt.datetime(2013, 7, 1), None)]
    folder = f"{scratch}/in"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/_a")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{folder}/_b")
    for i, part in enumerate(("_a", "_b")):
        name = next(f for f in os.listdir(f"{folder}/{part}") if f.endswith(".parquet"))
        shutil.copy(f"{folder}/{part}/{name}", f"{folder}/crm_prd_info-{i:03d}.parquet")
    out = merges.merge_product_versions(spark, folder, root=f"{scratch}/out", file_glob="crm_prd_info-*.parquet",
                                        max_files_per_trigger=1, buckets=8)
    rows = {r.prd_id: r for r in out.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].prd_key == "Y" and rows[1].prd_end_dt is None
    # Id 2 is now the only version of AA-AA-X, so it is open again.
    assert rows[2].prd_key == "X" and rows[2].prd_end_dt is None


def test_a_stopped_change_of_partitions_is_completed(spark, scratch):
    table = PartitionedTable(spark, f"{scratch}/t", "x int, p int", ["p"])
    rows = lambda *values: spark.createDataFrame(values, "x int, p int")
    assert table.read().count() == 0 and not table.resume("one")
    table.replace(rows((1, 1), (2, 2)), "one")
    assert not table.resume("one")
    rows((3, 2), (4, 2)).write.parquet(f"{scratch}/t-changes/two")  # stopped before the exchange
    assert table.resume("two") and table.resume("two")
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (3, 2), (4, 2)]
