"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.ordering import rows_before
from starforge.plans.warehouse import star_for

SCORES = 5
_RATED = {"recency_score": "last_sale_date", "frequency_score": "purchase_count", "spend_score": "total_spent"}


def segment_customers(fact: DataFrame) -> DataFrame:
    """Per customer with sales: last sale, number of sales, spend, and a score from 1 to 5 for each.

    A score tells in which fifth of all customers a value lies, counted from the lowest: 1 + 5 L / N in
    whole numbers, for L customers with a strictly lower value of N in all. Equal values get equal
    scores, so a fifth can be larger or smaller when many customers share a value. A customer
    whose sales have no amount counts as having spent less than any other.
    """
    customers = fact.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("purchase_count"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("total_spent")).checkpoint()
    total = customers.count()
    scored = customers
    for score, value in _RATED.items():
        lower = rows_before(customers, value, F.col(value).asc_nulls_first())
        rated = lower.select(F.col(value).alias("__value"), (F.expr(f"{SCORES} * rows_before div {max(total, 1)}") + 1).cast("int").alias(score))
        scored = scored.join(rated, F.col(value).eqNullSafe(F.col("__value"))).drop("__value")
    return scored


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of all customers of the star warehouse."""
    return segment_customers(star_for(spark, folder).fact_sales)
