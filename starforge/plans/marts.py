"""Report marts over a star schema: per product, customer, month, store, supplier and quality.

Every mart first aggregates the fact by one dimension id, so the shuffle carries one partial
aggregate per id and map task instead of every sale, then joins that aggregate to the
dimension. Ranks use the distributed ``rank_by`` operator instead of a global window, so a
mart with millions of rows is never funnelled through one task. Means that are re-assembled
from partial sums use exact decimal division rounded half up.

A mart keeps every entity with sales; none is cut to a top N. Two results follow the source
jobs on purpose: ``total_reviews`` is the product's review count times its number of sales,
and ``avg_rating`` is the product's own rating (the mean of a constant).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.functions.numbers import mean_half_up
from starforge.functions.text import full_name
from starforge.operators.ordering import rank_by
from starforge.plans.warehouse import Warehouse, star_for

REVENUE = "total_revenue"


def _sales_totals(fact: DataFrame, key: str) -> DataFrame:
    """Per ``key``: fact rows, summed quantity, summed and counted non-null amounts."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_quantity").cast("long").alias("total_quantity"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias(REVENUE),
        F.count("sale_total_price").alias("priced_count"),
    )


def _mean(total: str = REVENUE, count: str = "priced_count") -> Column:
    return mean_half_up(F.col(total), F.col(count))


def product_sales_totals(wh: Warehouse) -> DataFrame:
    per_product = _sales_totals(wh.fact_sales, "product_id")
    product = wh.dim_product.select("product_id", "product_name", "product_category",
                                    "product_rating", "product_reviews")
    joined = per_product.join(product, "product_id")
    return joined.select(
        "product_id", "product_name", "product_category", REVENUE, "total_quantity", "sale_count",
        F.col("product_rating").cast("decimal(7,5)").alias("avg_rating"),
        (F.col("product_reviews").cast("long") * F.col("sale_count")).alias("total_reviews"),
    )


def product_sales_mart(wh: Warehouse) -> DataFrame:
    return rank_by(product_sales_totals(wh), REVENUE, "rank")


def customer_sales_totals(wh: Warehouse) -> DataFrame:
    per_customer = _sales_totals(wh.fact_sales, "customer_id")
    customer = wh.dim_customer.select("customer_id", "customer_first_name", "customer_last_name",
                                      "customer_country")
    joined = per_customer.join(customer, "customer_id")
    return joined.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country",
        F.col(REVENUE).alias("total_spent"),
        F.col("sale_count").alias("purchase_count"),
        _mean().alias("avg_check"),
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
    )


def customer_sales_mart(wh: Warehouse) -> DataFrame:
    return rank_by(customer_sales_totals(wh), "total_spent", "rank")


def time_sales_mart(wh: Warehouse) -> DataFrame:
    """Per (year, month) with sales; the previous row is the previous month that had sales.

    The window over months runs on one row per month (a few hundred rows at most), so its
    single partition stays tiny whatever the size of the fact.
    """
    per_day = _sales_totals(wh.fact_sales, "date_id")
    dated = per_day.join(wh.dim_date.select("date_id", "year", "month"), "date_id")
    per_month = dated.groupBy("year", "month").agg(
        F.sum(REVENUE).cast("decimal(20,2)").alias(REVENUE),
        F.sum("sale_count").alias("sale_count"),
        F.sum("priced_count").alias("priced_count"),
    )
    by_month = Window.orderBy("year", "month")
    prev = F.lag(REVENUE).over(by_month)
    return per_month.select(
        "year", "month", REVENUE, "sale_count",
        _mean().alias("avg_order_size"),
        prev.alias("prev_month_revenue"),
        (F.col(REVENUE) - prev).alias("revenue_change"),
    )


def store_sales_totals(wh: Warehouse) -> DataFrame:
    per_store = _sales_totals(wh.fact_sales, "store_id")
    store = wh.dim_store.select("store_id", "store_name", "store_city", "store_country")
    joined = per_store.join(store, "store_id")
    return joined.select("store_id", "store_name", "store_city", "store_country", REVENUE,
                         "sale_count", _mean().alias("avg_check"))


def store_sales_mart(wh: Warehouse) -> DataFrame:
    return rank_by(store_sales_totals(wh), REVENUE, "rank")


def supplier_sales_totals(wh: Warehouse) -> DataFrame:
    """Per supplier of sold products; products without a supplier form one all-NULL group.

    ``avg_product_price`` is the product price averaged over the group's fact rows, so it is
    weighted by sales: the sum of price times sales over the sales of priced products.
    """
    per_product = _sales_totals(wh.fact_sales, "product_id")
    product = wh.dim_product.select("product_id", "supplier_id", "product_price")
    joined = per_product.join(product, "product_id")
    priced = F.when(F.col("product_price").isNotNull(), F.col("sale_count"))
    per_supplier = joined.groupBy("supplier_id").agg(
        F.sum(REVENUE).cast("decimal(20,2)").alias(REVENUE),
        F.sum(F.col("product_price") * F.col("sale_count")).alias("__price_total"),
        F.sum(priced).alias("__priced_sales"),
        F.sum("sale_count").alias("sale_count"),
    )
    supplier = wh.dim_supplier.select("supplier_id", "supplier_name", "supplier_country")
    named = per_supplier.join(supplier, "supplier_id", "left")
    return named.select("supplier_id", "supplier_name", "supplier_country", REVENUE,
                        mean_half_up(F.col("__price_total"), F.col("__priced_sales")).alias("avg_product_price"),
                        "sale_count")


def supplier_sales_mart(wh: Warehouse) -> DataFrame:
    return rank_by(supplier_sales_totals(wh), REVENUE, "rank")


def seller_sales_mart(wh: Warehouse) -> DataFrame:
    """Per seller with sales: revenue, sales and mean sale, ranked by revenue."""
    seller = wh.dim_seller.select("seller_id", "seller_email", "seller_first_name", "seller_last_name", "seller_country")
    joined = _sales_totals(wh.fact_sales, "seller_id").join(seller, "seller_id")
    mart = joined.select(*seller.columns, REVENUE, "sale_count", _mean().alias("avg_check"))
    return rank_by(mart, REVENUE, "rank")


def product_quality_totals(wh: Warehouse) -> DataFrame:
    per_product = _sales_totals(wh.fact_sales, "product_id")
    product = wh.dim_product.select("product_id", "product_name", "product_rating", "product_reviews")
    joined = per_product.join(product, "product_id")
    return joined.select(
        "product_id", "product_name", "product_rating",
        (F.col("product_reviews").cast("long") * F.col("sale_count")).alias("total_reviews"),
        REVENUE, "sale_count",
    )


def product_quality_mart(wh: Warehouse) -> DataFrame:
    by_rating = rank_by(product_quality_totals(wh), "product_rating", "rating_rank")
    return rank_by(by_rating, "total_reviews", "reviews_rank")


# Published names of the marts, in the order the mart job writes them.
MART_BUILDERS = {
    "product_sales_mart": product_sales_mart,
    "customer_sales_mart": customer_sales_mart,
    "time_sales_mart": time_sales_mart,
    "store_sales_mart": store_sales_mart,
    "supplier_sales_mart": supplier_sales_mart,
    "product_quality_mart": product_quality_mart,
}


def mart_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with sales: revenue, quantity, count, rating and summed reviews, ranked."""
    return product_sales_mart(star_for(spark, folder))


def mart_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer with sales: spend, purchases, mean sale and full name, ranked by spend."""
    return customer_sales_mart(star_for(spark, folder))


def mart_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per month with sales: revenue, count, mean sale, previous month's revenue and change."""
    return time_sales_mart(star_for(spark, folder))


def mart_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store with sales: city, country, revenue, count and mean sale, ranked."""
    return store_sales_mart(star_for(spark, folder))


def mart_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier of sold products: revenue, sales-weighted mean price and count, ranked."""
    return supplier_sales_mart(star_for(spark, folder))


def mart_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller with sales: name, country, revenue, count and mean sale, ranked."""
    return seller_sales_mart(star_for(spark, folder))


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with sales: rating, summed reviews, revenue, count and two ranks."""
    return product_quality_mart(star_for(spark, folder))
