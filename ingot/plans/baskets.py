"""Products sold in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.operators.joins import lookup_join
from ingot.runtime import materialize
from ingot.sources.extracts import Extracts

# Products of one order that are paired in one group; larger orders are split into blocks of this size.
BLOCK_PRODUCTS = 256


def pairs_within(items: DataFrame, group: str, item: str, block_items: int = BLOCK_PRODUCTS) -> DataFrame:
    """``a, b`` for every two items of a group, a before b; ``items`` has each item of a group once.

    The items of a large group are dealt into blocks, and each two blocks meet in a cell of their own.
    So the pairs of one group are made by many tasks, while those of a small group need one cell.
    """
    sizes = items.groupBy(group).agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks")).where("blocks > 1")
    dealt = items.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        group, F.col(item).alias("item"), "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    a, b = cells.alias("a"), cells.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (group, "low", "high")]
    # Items of one block share many cells; they are paired where that block meets itself.
    once = (F.col("a.block") != F.col("b.block")) | (F.col("a.low") == F.col("a.high"))
    condition = same_cell[0] & same_cell[1] & same_cell[2] & (F.col("a.item") < F.col("b.item")) & once
    return a.join(b, condition).select(F.col("a.item").alias("a"), F.col("b.item").alias("b"))


def bought_together(lines: DataFrame, order: str, product: str, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each, and the lift.

    A product counts once per order, however many lines it has.
    """
    items = materialize(lines.select(F.col(order).alias("order"), F.col(product).alias("product")).distinct())
    orders = items.select("order").distinct().count()
    pairs = pairs_within(items, "order", "product", block_products).groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    holding = materialize(items.groupBy("product").agg(F.count("*").alias("orders")))
    counts = lambda side: holding.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    found = lookup_join(lookup_join(pairs, counts("a"), "a", "product_a", "inner"), counts("b"), "b", "product_b", "inner")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products sold in the same order, and how much more often than by chance."""
    return bought_together(Extracts(spark, source_dir)["crm_sales_details"], "sls_order_num", "sls_prd_key")
