"""Analytic queries over the snowflake warehouse: top customers, products, countries, months.

Every query aggregates the fact by a dimension id first (partial aggregation before the
shuffle), then joins the small aggregate to the dimension. Top-k queries cut to k rows
before the join, so the join carries only k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions.text import full_name
from starforge.operators.ordering import top_k
from starforge.plans.warehouse import Warehouse, snowflake_for
from starforge.sources.tables import read_raw_sales


def _revenue() -> F.Column:
    return F.sum("sale_total_price").alias("total_revenue")


def top_customers_of(wh: Warehouse, k: int = 10) -> DataFrame:
    per_customer = wh.fact_sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("sale_total_price").alias("total_spent"))
    top = top_k(per_customer, k, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()])
    named = top.join(wh.dim_customer, "customer_id")
    return named.select(
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "customer_country", "purchase_count", "total_spent",
    ).orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc_nulls_last())


def top_products_of(wh: Warehouse, k: int = 10) -> DataFrame:
    per_product = wh.fact_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_quantity").cast("long").alias("total_quantity"),
        _revenue())
    top = top_k(per_product, k, [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()])
    named = top.join(wh.dim_product.select("product_id", "product_name", "product_category"), "product_id")
    return named.select("product_name", "product_category", "sale_count", "total_quantity",
                        "total_revenue").orderBy(F.col("total_revenue").desc_nulls_last(), "product_name")


def sales_by_store_country_of(wh: Warehouse, k: int = 20) -> DataFrame:
    per_store = wh.fact_sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_count"), _revenue())
    placed = per_store.join(wh.dim_store.select("store_id", "store_country"), "store_id")
    per_country = placed.groupBy("store_country").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))
    return top_k(per_country, k, [F.col("total_revenue").desc_nulls_last(),
                                  F.col("store_country").asc_nulls_last()])


def sales_by_month_of(wh: Warehouse) -> DataFrame:
    per_day = wh.fact_sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("sale_count"), _revenue())
    dated = per_day.join(wh.dim_date.select("date_id", "year", "month", "month_name"), "date_id")
    return (dated.groupBy("year", "month", "month_name")
            .agg(F.sum("sale_count").alias("sale_count"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))
            .select("year", "month", "month_name", "sale_count", "total_revenue")
            .orderBy("year", "month"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest total spend, with name, country and purchases."""
    return top_customers_of(snowflake_for(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue, with category, sale count and quantity."""
    return top_products_of(snowflake_for(spark, folder))


def sales_by_store_country(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty store countries with the highest revenue, with sale counts."""
    return sales_by_store_country_of(snowflake_for(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sale count and revenue per calendar month with English month names, in date order."""
    return sales_by_month_of(snowflake_for(spark, folder))


def customers_by_country_estimate(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per customer country: a HyperLogLog++ estimate of distinct emails and the exact row count.

    The sketch is merged map-side, so each partial aggregate is a fixed-size register array per
    country, whatever the number of customers.
    """
    return (raw.filter(F.col("customer_email").isNotNull())
            .groupBy("customer_country")
            .agg(F.approx_count_distinct("customer_email", rsd).cast("long").alias("customer_estimate"),
                 F.count(F.lit(1)).alias("sale_count")))


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per customer country, straight from the raw sales."""
    return customers_by_country_estimate(read_raw_sales(spark, folder))
