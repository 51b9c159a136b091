"""The incremental sales fact: any order and split of batches gives the same rows, keys never change."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from ingot.streaming import facts

NAMES = ("crm_sales_details", "crm_cust_info", "crm_prd_info")


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def _with_values_for_keys(spark, root, rows):
    """The rows with each surrogate key turned back into the value that it stands for."""
    keys = {}
    for name, kind in (("customer_keys", "bigint"), ("product_keys", "string")):
        stored = facts.KeyTable(spark, f"{root}/{name}", kind).read("value", "key").collect()
        keys[name] = {r.key: r.value for r in stored}
        assert len(keys[name]) == len(stored) and min(keys[name]) > 0
    return Counter(
        (*tuple(r)[:3], keys["product_keys"].get(r.product_key), keys["customer_keys"].get(r.customer_key), *tuple(r)[5:]) for r in rows
    ), keys


def test_lines_are_not_sorted_to_set_late_ones_apart(spark, source, scratch, monkeypatch):
    setting, parquet, found = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def record(writer, path, *args, **options):
        found.append((path, int(writer._spark.conf.get(setting))))
        return parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    before = spark.conf.get(setting)
    facts.merge_fact_sales(spark, source, scratch)
    open_files = [n for path, n in found if path.startswith(f"{scratch}/fact_sales/")]
    assert open_files and min(open_files) > 1  # Spark sorts a task's rows if it may open only one file
    assert spark.conf.get(setting) == before
