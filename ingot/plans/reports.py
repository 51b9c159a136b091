"""Reports over the star schema and over the cleaned sales lines.

All reports aggregate with partial (map-side) aggregation, so a hot product, customer or day
is reduced before the shuffle.  Dimension lookups go through ``lookup_join``: broadcast when
the dimension's size is bounded, salted shuffle otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.functions.dates import int_date
from ingot.operators.joins import lookup_join
from ingot.operators.sketches import approx_distinct, approx_quantile, heavy_hitters
from ingot.plans.gold import Gold
from ingot.plans.silver import Silver
from ingot.runtime import materialize
from ingot.sources.extracts import Extracts


def _gold(spark: SparkSession, source_dir: str, as_of=None) -> Gold:
    return Gold(Silver(Extracts(spark, source_dir), as_of=as_of))


def sales_by_country_year(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue, quantity, orders and lines per customer country and order year."""
    gold = _gold(spark, source_dir, as_of)
    countries = gold.dim_customers.select(F.col("customer_key").alias("_ck"), "country")
    fact = lookup_join(gold.fact_sales, countries, "customer_key", "_ck")
    return fact.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.sum("sales").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and lines per product category, subcategory and order year."""
    gold = _gold(spark, source_dir)
    categories = gold.dim_product.select(F.col("product_key").alias("_pk"), "category", "subcategory")
    # Lines are added up per product and year first, so no product is hot in the join.
    per_product = gold.fact_sales.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales").alias("revenue"), F.sum("quantity").alias("quantity"), F.count("*").alias("lines")
    )
    return per_product.join(categories, F.col("product_key") == F.col("_pk"), "left").groupBy("category", "subcategory", "order_year").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines")
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties at the boundary included.

    Revenue is aggregated per product first.  The k-th highest revenue comes from a bounded
    top-k (each partition keeps k rows), and only products at or above it are ranked, so no
    step sorts all products in one task.
    """
    gold = _gold(spark, source_dir)
    revenue = materialize(
        gold.fact_sales.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales").cast("bigint").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    top = revenue.orderBy(F.col("revenue").desc()).limit(k).collect()
    if not top:
        threshold = None
    else:
        threshold = min(r.revenue for r in top)
    candidates = revenue.filter(F.col("revenue") >= F.lit(threshold)) if threshold is not None else revenue.limit(0)
    ranked = candidates.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
    names = gold.dim_product.select("product_key", "product_number", "product_name")
    return ranked.filter(F.col("rank") <= k).join(names, "product_key", "left").select(
        "product_key", "product_number", "product_name", "revenue", F.col("rank").cast("int")
    )


def customer_order_summary(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per customer: orders, lines, revenue and first and last order dates."""
    gold = _gold(spark, source_dir, as_of)
    per_customer = (
        gold.fact_sales.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("bigint").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    ids = gold.dim_customers.select("customer_key", "customer_id")
    return per_customer.join(ids, "customer_key", "left").select(
        "customer_key", "customer_id", "orders", "lines", "revenue", "first_order_date", "last_order_date"
    )


def fact_sales_historical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines joined to the product version valid on their order date.

    An equi-join on the product number with the validity range as an extra condition; a
    product has only a few versions, so the join multiplies nothing beyond the matches.
    """
    silver = Silver(Extracts(spark, source_dir))
    versions = silver.products.select(
        F.col("prd_key").alias("_v_key"),
        F.col("prd_start_dt").alias("_v_start"),
        F.col("prd_end_dt").alias("_v_end"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
    )
    sales = silver.sales
    valid = (F.col("_v_start") <= F.col("sls_order_dt")) & (
        F.col("_v_end").isNull() | (F.col("_v_end") >= F.col("sls_order_dt"))
    )
    joined = lookup_join(sales, versions, "sls_prd_key", "_v_key", extra_condition=valid)
    return joined.select(
        F.col("sls_order_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "product_id",
        "cost",
        "product_line",
    )


def approx_distinct_customers_by_year(spark: SparkSession, source_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order year (HyperLogLog++, ~1% standard error)."""
    sales = Extracts(spark, source_dir)["crm_sales_details"]
    return sales.groupBy(F.year(int_date("sls_order_dt")).alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("sls_cust_id", relative_error).cast("double").alias("approx_customers"),
    )


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of line sales per product category."""
    gold = _gold(spark, source_dir)
    categories = gold.dim_product.select(F.col("product_key").alias("_pk"), "category")
    fact = lookup_join(gold.fact_sales, categories, "product_key", "_pk")
    return fact.groupBy("category").agg(
        F.count("sales").alias("lines"),
        approx_quantile("sales", 0.5, accuracy).cast("int").alias("p50"),
        approx_quantile("sales", 0.95, accuracy).cast("int").alias("p95"),
    )


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``min_share`` of all sales lines, with estimated shares."""
    sales = Extracts(spark, source_dir)["crm_sales_details"]
    hitters = heavy_hitters(sales, "sls_prd_key", min_share)
    return hitters.select(F.col("key").alias("sls_prd_key"), "estimated_share")


EXACT_PRODUCT_SHARES_SQL = """
SELECT sls_prd_key, count(*) / (SELECT count(*) FROM crm_sales_details) AS share
FROM crm_sales_details GROUP BY 1
"""


def sales_by_customer_cohort(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue per year in which customers were created, and order year."""
    gold = _gold(spark, source_dir, as_of)
    customers = gold.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_id", F.year("create_date").alias("cohort_year"))
    # Lines are added up per customer and year first, so no customer is hot in the join.
    per_customer = gold.fact_sales.groupBy("customer_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales").alias("revenue"), F.count("*").alias("lines")
    )
    joined = per_customer.join(customers, F.col("customer_key") == F.col("_ck"), "left")
    return joined.groupBy("cohort_year", "order_year").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
