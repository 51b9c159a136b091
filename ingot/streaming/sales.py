"""Streaming jobs over arriving sales lines.

* ``stream_silver_sales``: clean each line as the silver layer does and append it to a
  streaming silver sales table (file sink: exactly-once through its commit log).
* ``stream_sales_dedup``: drop re-delivered lines, keeping the first copy of each exact row.
* ``stream_daily_order_totals``: running totals per order date; late lines update their
  own day because the aggregation keeps every day in state (no watermark drops them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.plans.silver import clean_sales
from ingot.runtime import job_root
from ingot.sources.schemas import BRONZE
from ingot.sources.store import TableStore
from ingot.streaming.sources import read_extract_stream, run_available, use_rocksdb_state

SALES = "crm_sales_details"


def _sales_stream(spark, source_dir, fmt, file_glob, max_files_per_trigger) -> DataFrame:
    return read_extract_stream(
        spark, source_dir, file_glob or f"{SALES}*.{fmt}", BRONZE[SALES], fmt, max_files_per_trigger
    )


def _root(spark: SparkSession, source_dir: str, root: str | None) -> str:
    return root or job_root(spark, source_dir, "streams")


def stream_silver_sales(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean arriving sales lines and append them to the streaming silver sales table.

    ``dwh_create_time`` is the time of each micro-batch.  Returns the table.
    """
    base = f"{_root(spark, source_dir, root)}/silver_sales"
    cleaned = clean_sales(_sales_stream(spark, source_dir, fmt, file_glob, max_files_per_trigger))
    run_available(cleaned.writeStream.format("parquet").outputMode("append"), f"{base}/_checkpoint", f"{base}/data")
    return spark.read.parquet(f"{base}/data")


def stream_sales_dedup(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct sales line once, however often it is re-delivered.

    The rows already written are remembered in the stream's state store (RocksDB), which is
    checkpointed, so the memory survives restarts.
    """
    use_rocksdb_state(spark)
    base = f"{_root(spark, source_dir, root)}/sales_dedup"
    lines = _sales_stream(spark, source_dir, fmt, file_glob, max_files_per_trigger)
    distinct = lines.dropDuplicates()
    run_available(distinct.writeStream.format("parquet").outputMode("append"), f"{base}/_checkpoint", f"{base}/data")
    return spark.read.parquet(f"{base}/data")


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per order date, as one streaming aggregation.

    Distinct orders are counted by de-duplicating (date, order) pairs in one branch and
    counting them in the same aggregation as the lines of the other branch.
    """
    dated = cleaned.filter(F.col("sls_order_dt").isNotNull())
    lines = dated.select(
        F.col("sls_order_dt").alias("order_date"),
        F.lit(1).alias("_line"),
        F.lit(0).alias("_order"),
        F.col("sls_sales").cast("bigint").alias("_sales"),
    )
    orders = (
        dated.select(F.col("sls_order_dt").alias("order_date"), "sls_order_num")
        .dropDuplicates(["order_date", "sls_order_num"])
        .select("order_date", F.lit(0).alias("_line"), F.lit(1).alias("_order"), F.lit(None).cast("bigint").alias("_sales"))
    )
    return lines.unionByName(orders).groupBy("order_date").agg(
        F.sum("_line").cast("bigint").alias("lines"),
        F.sum("_order").cast("bigint").alias("orders"),
        F.sum("_sales").cast("bigint").alias("revenue"),
    )


def stream_daily_order_totals(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily sales totals by order date, kept across restarts.

    Each micro-batch emits the complete table (one row per day) and publishes it as a new
    version of the totals table; republishing a batch after a restart is harmless.
    """
    use_rocksdb_state(spark)
    base = _root(spark, source_dir, root)
    store = TableStore(spark, base)
    totals = daily_totals(clean_sales(_sales_stream(spark, source_dir, fmt, file_glob, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "streams", "daily_order_totals", f"batch-{batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    run_available(writer, f"{base}/daily_order_totals/_checkpoint")
    return store.read("streams", "daily_order_totals")
