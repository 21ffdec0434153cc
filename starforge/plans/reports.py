"""Reports read off the marts: categories, countries, trends, period comparisons, top lists,
geography, rating extremes and the rating/sales correlation.

Each report is a small query over a mart (one row per entity with sales), so its shuffles
carry mart rows, never sales. Only top stores and suppliers show a mart's ranks; others read its
totals, which are not ranked. Top lists use a per-partition top-k merged once
(``TakeOrderedAndProject``) with the entity id as the last tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions.numbers import mean_half_up
from starforge.operators.ordering import top_k
from starforge.plans import marts
from starforge.plans.warehouse import Warehouse, star_for


def category_revenue(product_mart: DataFrame) -> DataFrame:
    return product_mart.groupBy("product_category").agg(
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.count(F.lit(1)).alias("product_count"),
    )


def customers_by_country(customer_mart: DataFrame) -> DataFrame:
    return customer_mart.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_spent").cast("decimal(20,2)").alias("total_spent"),
    )


def sales_trend(wh: Warehouse) -> DataFrame:
    """Monthly rows (level 'month') and yearly rows (level 'year', month NULL) in one result.

    The fact is reduced to one row per date first; the two levels are one grouping-sets
    aggregate over those few rows, so yearly figures are exactly their months combined.
    """
    per_day = wh.fact_sales.groupBy("date_id").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count("sale_total_price").alias("priced"),
        F.count(F.lit(1)).alias("sales"))
    dated = per_day.join(wh.dim_date.select("date_id", "year", "month"), "date_id")
    grouped = dated.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("sales").alias("sale_count"),
        F.sum("priced").alias("priced"),
        F.grouping_id().alias("gid"))
    return grouped.select(
        F.when(F.col("gid") == 0, F.lit("month")).otherwise(F.lit("year")).alias("level"),
        "year", "month", "total_revenue", "sale_count",
        mean_half_up(F.col("total_revenue"), F.col("priced")).alias("avg_order_size"),
    )


def period_comparison(time_mart: DataFrame, lag_months: int = 12) -> DataFrame:
    """Each month against the month ``lag_months`` calendar months earlier (NULL if no sales)."""
    index = F.col("year") * 12 + F.col("month")
    current = time_mart.select("year", "month", "total_revenue", index.alias("__idx"))
    prior = time_mart.select((index + lag_months).alias("__idx"),
                             F.col("total_revenue").alias("prior_revenue"))
    joined = current.join(prior, "__idx", "left")
    change = F.col("total_revenue") - F.col("prior_revenue")
    pct = F.when(F.col("prior_revenue") != 0,
                 change.cast("double") / F.col("prior_revenue").cast("double") * 100.0)
    return joined.select("year", "month", "total_revenue", "prior_revenue",
                         change.alias("revenue_change"), pct.alias("change_pct"))


def top_stores(store_mart: DataFrame, k: int = 5) -> DataFrame:
    """Every store ranked ``k`` or better, so ties at the cut all appear."""
    return store_mart.filter(F.col("rank") <= k)


def sales_by_geography(store_mart: DataFrame) -> DataFrame:
    """City rows (level 'city') and country rows (level 'country', city NULL) in one result."""
    grouped = store_mart.groupingSets(
        [["store_country", "store_city"], ["store_country"]], "store_country", "store_city").agg(
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.count(F.lit(1)).alias("store_count"),
        F.grouping_id().alias("gid"))
    return grouped.select(
        F.when(F.col("gid") == 0, F.lit("city")).otherwise(F.lit("country")).alias("level"),
        "store_country", "store_city", "total_revenue", "sale_count", "store_count")


def top_suppliers(supplier_mart: DataFrame, k: int = 5) -> DataFrame:
    named = supplier_mart.filter(F.col("supplier_id").isNotNull())
    return top_k(named, k, [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc()])


def sales_by_supplier_country(supplier_mart: DataFrame) -> DataFrame:
    return supplier_mart.groupBy("supplier_country").agg(
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.count("supplier_id").alias("supplier_count"),
    )


def rating_extremes(quality_mart: DataFrame) -> DataFrame:
    """Products at the highest and at the lowest rating, ties kept, unrated products left out.

    Each bound is one aggregate row, joined back on the rating as a broadcast of that row.
    """
    rated = quality_mart.filter(F.col("product_rating").isNotNull())
    cols = ["product_id", "product_name", "product_rating", "sale_count"]

    def at(label: str, bound) -> DataFrame:
        value = rated.agg(bound("product_rating").alias("product_rating"))
        return rated.join(F.broadcast(value), "product_rating").select(F.lit(label).alias("extreme"), *cols)

    return at("highest", F.max).unionByName(at("lowest", F.min))


def rating_correlation(quality_mart: DataFrame) -> DataFrame:
    """Sample Pearson correlation of (rating, sale count) over rated products.

    NULL with fewer than two pairs or a constant side, never a division error; the value is
    clamped to [-1, 1] against rounding.
    """
    rated = quality_mart.filter(F.col("product_rating").isNotNull()).select(
        F.col("product_rating").cast("double").alias("x"), F.col("sale_count").cast("double").alias("y"))
    stats = rated.agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"))
    ratio = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    clamped = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return stats.select("pair_count", clamped.alias("correlation"))


def most_reviewed(quality_mart: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top products by the product's own review count (not the mart's inflated total)."""
    joined = quality_mart.select("product_id", "product_name", "sale_count").join(
        products.select("product_id", "product_reviews"), "product_id")
    top = top_k(joined, k, [F.col("product_reviews").desc_nulls_last(), F.col("product_id").asc()])
    return top.select("product_id", "product_name", "product_reviews", "sale_count")


def report_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sale count and product count per product category."""
    return category_revenue(marts.product_sales_totals(star_for(spark, folder)))


def report_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with sales and their spend per customer country."""
    return customers_by_country(marts.customer_sales_totals(star_for(spark, folder)))


def report_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and yearly revenue, count and mean sale in one result."""
    return sales_trend(star_for(spark, folder))


def report_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    return period_comparison(marts.time_sales_mart(star_for(spark, folder)))


def report_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue stores, ties at the cut kept."""
    return top_stores(marts.store_sales_mart(star_for(spark, folder)))


def report_sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store city and per store country in one result."""
    return sales_by_geography(marts.store_sales_totals(star_for(spark, folder)))


def report_top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue suppliers, products without a supplier left out."""
    return top_suppliers(marts.supplier_sales_mart(star_for(spark, folder)))


def report_sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sale count and supplier count per supplier country."""
    return sales_by_supplier_country(marts.supplier_sales_totals(star_for(spark, folder)))


def report_rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest- and lowest-rated products with sales, ties kept."""
    return rating_extremes(marts.product_quality_totals(star_for(spark, folder)))


def report_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of product rating and number of sales."""
    return rating_correlation(marts.product_quality_totals(star_for(spark, folder)))


def report_most_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with sales that have the most reviews of their own."""
    wh = star_for(spark, folder)
    return most_reviewed(marts.product_quality_totals(wh), wh.dim_product)
