"""The sales fact kept current as sales, customers and products arrive, in any order.

Surrogate keys are given once, when a customer or product first arrives, and kept in key tables.
Sales lines are written with the keys known by then.  Lines that came before their customer or
product lie in partitions of their own, marked as late; only those are rewritten when keys arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.functions.text import key_suffix
from ingot.operators.joins import lookup_join
from ingot.operators.keys import dense_sequence
from ingot.plans.silver import clean_sales
from ingot.runtime import job_root
from ingot.sources.partitions import PartitionedTable, write_partitions
from ingot.sources.schemas import BRONZE
from ingot.streaming.sources import read_extract_stream, run_available

FACT_COLUMNS = (
    "order_number string, product_number string, customer_id bigint, product_key bigint, customer_key bigint, "
    "order_date date, ship_date date, due_date date, sales int, quantity int, price int"
)


class KeyTable:
    """Lasting surrogate keys: one row per value with its key and the batch that brought it."""

    def __init__(self, spark: SparkSession, path: str, value_type: str):
        self.table = PartitionedTable(spark, path, f"value {value_type}, key bigint, batch bigint", ["batch"])

    def assign(self, values: DataFrame, batch_id: int) -> None:
        """Number the values (one column) that have no key yet, after the highest key so far.

        Keys follow the order of the values, so a batch that is repeated after a stop gives the same ones.
        """
        if self.table.resume(f"batch-{batch_id}"):
            return
        earlier = self.table.read().where(F.col("batch") < batch_id)
        new = values.toDF("value").where("value IS NOT NULL").distinct().join(earlier, "value", "left_anti")
        highest = earlier.agg(F.max("key")).first()[0] or 0
        numbered = dense_sequence(new, ["value"], "place")
        keyed = numbered.select("value", (F.col("place") + highest).alias("key"), F.lit(batch_id).cast("bigint").alias("batch"))
        self.table.replace(keyed, f"batch-{batch_id}")

    def read(self, value: str, key: str) -> DataFrame:
        return self.table.read().select(F.col("value").alias(value), F.col("key").alias(key))


def add_missing_keys(lines: DataFrame, products: KeyTable, customers: KeyTable) -> DataFrame:
    """Fill in the keys that fact lines lack, where the product or customer has one by now."""
    with_product = lookup_join(lines, products.read("known_product", "new_product_key"), "product_number", "known_product")
    with_both = lookup_join(with_product, customers.read("known_customer", "new_customer_key"), "customer_id", "known_customer", scan=lines)
    keys = {key: F.coalesce(key, f"new_{key}") for key in ("product_key", "customer_key")}
    return with_both.withColumns(keys).select(*lines.columns)


def fact_lines(raw: DataFrame) -> DataFrame:
    """Cleaned sales lines with the columns of the fact, keys still missing."""
    renamed = {
        "order_date": "sls_order_dt", "ship_date": "sls_ship_dt", "due_date": "sls_due_dt",
        "sales": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
    }
    none = F.lit(None).cast("bigint")
    return clean_sales(raw).select(
        F.col("sls_order_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        none.alias("product_key"),
        none.alias("customer_key"),
        *(F.col(source).alias(name) for name, source in renamed.items()),
    )


def lacks_key() -> Column:
    return F.col("product_key").isNull() | F.col("customer_key").isNull()


def fill_late_lines(fact: PartitionedTable, products: KeyTable, customers: KeyTable) -> None:
    """Rewrite the late partitions that hold lines whose missing keys have arrived."""
    seen = [table.read().agg(F.max("batch")).first()[0] for table in (fact, products.table, customers.table)]
    # The batches seen so far decide what there is to fill, so they name the step.
    step = "late-" + "-".join("none" if batch is None else str(batch) for batch in seen)
    if fact.resume(step):
        return
    late = fact.read().where("late")
    missing = ["product_key", "customer_key"]
    before = late.where(lacks_key()).withColumn("lacked", sum(F.col(c).isNull().cast("int") for c in missing))
    after = add_missing_keys(before, products, customers)
    found = after.where(F.col("lacked") > sum(F.col(c).isNull().cast("int") for c in missing)).select("batch").distinct()
    touched = [row.batch for row in found.collect()]
    if touched:
        fact.replace(add_missing_keys(late.where(F.col("batch").isin(touched)), products, customers), step)


def merge_fact_sales(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take all new sales, customer and product files into the sales fact; returns the whole fact.

    Every customer id and product number has one key for good.  A line without a match has NULL keys
    until its customer or product arrives.  The split of the files, their order and restarts change
    nothing but the numbers that the keys have.
    """
    base = root or job_root(spark, source_dir, "fact")
    customers = KeyTable(spark, f"{base}/customer_keys", "bigint")
    products = KeyTable(spark, f"{base}/product_keys", "string")
    fact = PartitionedTable(spark, f"{base}/fact_sales", f"{FACT_COLUMNS}, batch bigint, late boolean", ["batch", "late"])

    def take_lines(batch: DataFrame, batch_id: int) -> None:
        keyed = add_missing_keys(fact_lines(batch), products, customers).withColumn("late", lacks_key())
        # The batch has this folder to itself, so a repeated batch replaces all it wrote before.
        write_partitions(keyed, f"{fact.path}/batch={batch_id}", ["late"])

    takers = {
        "crm_cust_info": lambda batch, batch_id: customers.assign(batch.select("cst_id"), batch_id),
        "crm_prd_info": lambda batch, batch_id: products.assign(batch.select(key_suffix("prd_key")), batch_id),
        "crm_sales_details": take_lines,
    }
    for name, take in takers.items():
        stream = read_extract_stream(spark, source_dir, f"{name}*.{fmt}", BRONZE[name], fmt, max_files_per_trigger)
        run_available(stream.writeStream.foreachBatch(take), f"{base}/checkpoints/{name}")
    fill_late_lines(fact, products, customers)
    return fact.read().drop("batch", "late")
