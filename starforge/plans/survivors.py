"""Survivor selection, surrogate numbering and ranking straight over the raw sales.

These are the building blocks of the dimensions, exposed on their own: the preferred row per
key, the first-arrived row per key, gap-free ids in key order, and a rank of grouped totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.ordering import first_per_group, rank_by
from starforge.plans.dimensions import surrogate_keys as number_keys
from starforge.sources.tables import read_raw_sales


def preferred_rows(raw: DataFrame) -> DataFrame:
    """Per customer email (NULL email one group): lowest first name, NULLs last, then arrival."""
    rows = raw.select("customer_email", "customer_first_name", "_seq")
    kept = first_per_group(rows, ["customer_email"],
                           [F.col("customer_first_name").asc_nulls_last(), F.col("_seq").asc()])
    return kept.select("customer_email", "customer_first_name", "_seq")


def first_arrived(raw: DataFrame) -> DataFrame:
    """Per product name (NULL name one group): the row with the lowest arrival number."""
    rows = raw.select("product_name", "_seq", "sale_product_id", "product_price")
    return first_per_group(rows, ["product_name"], [F.col("_seq").asc()])


def customer_totals_ranked(raw: DataFrame) -> DataFrame:
    """Per source customer id: summed amount, ranked highest first, ties sharing, NULLs last."""
    totals = raw.groupBy("sale_customer_id").agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total"))
    return rank_by(totals, "total", "rank").select("sale_customer_id", "total", "rank")


def dedup_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The row with the lowest first name per customer email, ties broken by arrival."""
    return preferred_rows(read_raw_sales(spark, folder))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrived row per product name, the missing name included."""
    return first_arrived(read_raw_sales(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer emails numbered 1..N in code-point order, the missing email first."""
    return number_keys(read_raw_sales(spark, folder), "customer_email", "customer_id")


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Source customer ids ranked by total sale amount."""
    return customer_totals_ranked(read_raw_sales(spark, folder))
