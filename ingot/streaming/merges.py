"""Incremental merges of arriving extract batches into silver tables.

The merged tables are partitioned by a hash of their merge key.  Each micro-batch reads and replaces
only the partitions that its keys fall in.  The merge rules make a repeated batch a no-op, and the
stream checkpoint records which batches were merged, so a restart neither loses nor doubles rows.
Choose ``buckets`` so that a partition holds roughly a gigabyte; the number is kept with the table, and
later calls follow it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.functions.codes import PRODUCT_LINE
from ingot.functions.text import decode, key_prefix_id, key_suffix
from ingot.operators.cleaning import keep_latest
from ingot.plans.silver import clean_customers, sales_columns, timestamp_literal
from ingot.runtime import job_root
from ingot.sources.partitions import PartitionedTable
from ingot.sources.schemas import BRONZE, DELIVERIES
from ingot.streaming.sources import read_extract_stream, run_available

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"


CUSTOMER_SCHEMA = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
    "cst_gender string, cst_create_date date, dwh_create_time timestamp_ntz, buckets int, bucket int"
)


def _buckets_of(table: PartitionedTable, wanted: int) -> int:
    """Number of buckets that the table was first written with, or the wanted one."""
    row = table.read().select("buckets").first()
    return row.buckets if row else wanted


def merge_customers(stored: DataFrame, batch: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Upsert a raw customer batch: a stored row is replaced only by a strictly newer one.

    The batch is cleaned as the silver layer does (NULL ids dropped, newest row per id).
    On equal dates the stored row wins, so merging a batch twice changes nothing.
    """
    incoming = clean_customers(batch, load_time).withColumn("_src", F.lit(1))
    both = stored.withColumn("_src", F.lit(0)).unionByName(incoming)
    order = [F.col("cst_create_date").desc_nulls_last(), F.col("_src").asc()]
    return keep_latest(both, ["cst_id"], order).drop("_src")


def customer_bucket(buckets: int) -> Column:
    """Hash bucket of a customer id; all rows of one id share a bucket."""
    return F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int")


def merge_silver_customers(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Upsert arriving CRM customer batches into the silver customer table.

    The table has ``buckets`` partitions by a hash of ``cst_id``.  A micro-batch replaces only those
    its customer ids fall in.
    """
    base = root or job_root(spark, source_dir, "merges")
    table = PartitionedTable(spark, f"{base}/silver/{CUSTOMERS}", CUSTOMER_SCHEMA, ["buckets", "bucket"])
    buckets = _buckets_of(table, buckets)
    stream = read_extract_stream(
        spark, source_dir, file_glob or f"{CUSTOMERS}*.{fmt}", BRONZE[CUSTOMERS], fmt, max_files_per_trigger
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.resume(f"batch-{batch_id}"):
            return
        ids = batch.filter(F.col("cst_id").isNotNull()).select(customer_bucket(buckets).alias("b"))
        touched = [r.b for r in ids.distinct().collect()]
        if touched:
            stored = table.read().where(F.col("bucket").isin(touched)).drop("buckets", "bucket")
            merged = merge_customers(stored, batch, dt.datetime.now().replace(microsecond=0))
            placed = merged.withColumns({"buckets": F.lit(buckets), "bucket": customer_bucket(buckets)})
            table.replace(placed, f"batch-{batch_id}")

    run_available(stream.writeStream.foreachBatch(merge), f"{base}/silver/{CUSTOMERS}-checkpoint")
    return table.read().drop("buckets", "bucket")


# Stored product versions keep the full source key and start time, which the end dates of a
# key are chained on; the silver columns are derived from them.
_VERSION_COLUMNS = ["prd_id", "_source_key", "_source_start", "prd_nm", "prd_cost", "_source_line"]


def product_version_rows(batch: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Raw product rows in stored form (source key, start time and line kept)."""
    return batch.select(
        "prd_id",
        F.col("prd_key").alias("_source_key"),
        F.col("prd_start_dt").alias("_source_start"),
        "prd_nm",
        "prd_cost",
        F.col("prd_line").alias("_source_line"),
        timestamp_literal(load_time).alias("dwh_create_time"),
    )


def chain_versions(rows: DataFrame) -> DataFrame:
    """Silver product columns, with end dates chained within each full source key."""
    versions = Window.partitionBy("_source_key").orderBy("_source_start", "prd_id")
    return rows.select(
        *_VERSION_COLUMNS,
        key_prefix_id("_source_key").alias("cat_id"),
        key_suffix("_source_key").alias("prd_key"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("_cost"),
        decode("_source_line", PRODUCT_LINE).alias("prd_line"),
        F.col("_source_start").cast("date").alias("prd_start_dt"),
        F.date_sub(F.lead("_source_start").over(versions).cast("date"), 1).alias("prd_end_dt"),
        "dwh_create_time",
    )


STORED_PRODUCTS = "crm_prd_info_versions"


def merge_products(stored: DataFrame, batch: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Merge raw product rows by ``prd_id`` and re-chain the end dates of the touched keys.

    A row identical to the stored one is ignored (so re-merging is a no-op); a changed or new
    row replaces the stored row of its id.  Only source keys touched by the batch have their
    end dates recomputed; other keys pass through unchanged.
    """
    incoming = product_version_rows(batch, load_time).dropDuplicates(_VERSION_COLUMNS)
    same = [incoming[c].eqNullSafe(stored[c]) for c in _VERSION_COLUMNS]
    changed = incoming.join(stored, same, "left_anti")
    changed = keep_latest(changed, ["prd_id"], [F.col("_source_start").desc(), F.col("_source_key").desc()])
    replaced = stored.join(changed.select("prd_id"), "prd_id", "left_semi")
    kept = stored.join(changed.select("prd_id"), "prd_id", "left_anti")
    touched = changed.select("_source_key").unionByName(replaced.select("_source_key")).distinct()
    rechain = kept.join(touched, "_source_key", "left_semi").select(*_VERSION_COLUMNS, "dwh_create_time")
    untouched = kept.join(touched, "_source_key", "left_anti")
    rechained = chain_versions(rechain.unionByName(changed.select(*_VERSION_COLUMNS, "dwh_create_time")))
    return untouched.unionByName(rechained.select(*untouched.columns))


def silver_product_columns(stored: DataFrame) -> DataFrame:
    return stored.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", F.col("_cost").alias("prd_cost"), "prd_line",
        "prd_start_dt", "prd_end_dt", "dwh_create_time",
    )


STORED_SCHEMA = (
    "prd_id bigint, _source_key string, _source_start timestamp_ntz, prd_nm string, prd_cost int, "
    "_source_line string, cat_id string, prd_key string, _cost int, prd_line string, prd_start_dt date, "
    "prd_end_dt date, dwh_create_time timestamp_ntz, moved boolean, buckets int, bucket int"
)


def product_bucket(buckets: int, key: str = "_source_key") -> Column:
    """Hash bucket of a full product key; all versions of one key share a bucket."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_product_versions(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Maintain the versioned product table from arriving CRM product batches.

    The table has ``buckets`` partitions by a hash of the full source key.  A micro-batch replaces
    those of the keys it brings, and the one a product id leaves when it arrives under another key
    (found from a scan of the stored ids and keys only).  The row it leaves stays, marked as moved, so
    that no partition runs empty.
    """
    base = root or job_root(spark, source_dir, "merges")
    table = PartitionedTable(spark, f"{base}/silver/{STORED_PRODUCTS}", STORED_SCHEMA, ["buckets", "bucket"])
    buckets = _buckets_of(table, buckets)
    stream = read_extract_stream(
        spark, source_dir, file_glob or f"{PRODUCTS}*.{fmt}", BRONZE[PRODUCTS], fmt, max_files_per_trigger
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.resume(f"batch-{batch_id}"):
            return
        arriving = batch.select(product_bucket(buckets, "prd_key").alias("b"))
        leaving = table.read().where("NOT moved").join(batch.select("prd_id").distinct(), "prd_id", "left_semi").select(F.col("bucket").alias("b"))
        touched = [r.b for r in arriving.unionByName(leaving).distinct().collect()]
        if touched:
            stored = table.read().where(F.col("bucket").isin(touched)).drop("buckets", "bucket")
            valid = stored.where("NOT moved").drop("moved")
            merged = merge_products(valid, batch, dt.datetime.now().replace(microsecond=0))
            left = valid.join(merged.select("prd_id", "_source_key"), ["prd_id", "_source_key"], "left_anti")
            rows = merged.withColumn("moved", F.lit(False)).unionByName(left.withColumn("moved", F.lit(True)))
            rows = rows.unionByName(stored.where("moved"))
            placed = rows.withColumns({"buckets": F.lit(buckets), "bucket": product_bucket(buckets)})
            table.replace(placed, f"batch-{batch_id}")

    run_available(stream.writeStream.foreachBatch(merge), f"{base}/silver/{STORED_PRODUCTS}-checkpoint")
    return silver_product_columns(table.read().where("NOT moved"))


FEED = "crm_sales_feed"
LINE = ["sls_order_num", "sls_line_num"]


def apply_sales_feed(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Keep order lines current from a feed of new, corrected and cancelled versions, in any order.

    The newest version of each line is stored as it came, cancelled ones included, so an older version
    that arrives later never brings a cancelled line back.  The result holds the valid lines, cleaned.
    """
    base = root or job_root(spark, source_dir, "merges")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERIES[FEED].fields)
    table = PartitionedTable(spark, f"{base}/silver/{FEED}", f"{columns}, buckets int, bucket int", ["buckets", "bucket"])
    buckets = _buckets_of(table, buckets)
    stream = read_extract_stream(spark, source_dir, file_glob or f"{FEED}*.{fmt}", DELIVERIES[FEED], fmt, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.resume(f"batch-{batch_id}"):
            return
        bucket = F.pmod(F.xxhash64(*LINE), F.lit(buckets)).cast("int")
        placed = batch.withColumns({"buckets": F.lit(buckets), "bucket": bucket})
        touched = [row.bucket for row in placed.select("bucket").distinct().collect()]
        if touched:
            both = table.read().where(F.col("bucket").isin(touched)).unionByName(placed)
            table.replace(keep_latest(both, LINE, [F.col("change_id").desc()]), f"batch-{batch_id}")

    run_available(stream.writeStream.foreachBatch(merge), f"{base}/silver/{FEED}-checkpoint")
    return table.read().where("NOT cancelled").select(*LINE, "change_id", *sales_columns())
