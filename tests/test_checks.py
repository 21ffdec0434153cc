"""The warehouse checks report zero on a correct build and catch planted faults."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from starforge.plans import checks
from starforge.plans.warehouse import snowflake_for


def _issues(df, label):
    return {r[label]: r["issue_count"] for r in df.collect()}


def test_correct_build_passes(spark, sf001):
    wh = snowflake_for(spark, sf001)
    assert set(_issues(checks.orphans(wh), "check_name").values()) == {0}
    assert set(_issues(checks.keys(wh), "rule").values()) == {0}
    long_text = {k: v for k, v in _issues(checks.column_rules(wh), "column_name").items()}
    assert long_text["sale_date"] == 0 and long_text["day_name"] == 0


def test_damaged_build_fails(spark, sf001):
    wh = snowflake_for(spark, sf001)
    # Damage: drop one customer, duplicate one product row, point a fact row nowhere.
    first_customer = wh.dim_customer.filter(F.col("customer_id") != 1)
    doubled_product = wh.dim_product.unionByName(wh.dim_product.filter(F.col("product_id") == 1))
    dangling_fact = wh.fact_sales.withColumn(
        "store_id", F.when(F.col("sale_id") == 1, F.lit(10**9)).otherwise(F.col("store_id")))
    bad = replace(wh, dim_customer=first_customer, dim_product=doubled_product, fact_sales=dangling_fact)
    orphans = _issues(checks.orphans(bad), "check_name")
    assert orphans["store"] == 1 and orphans["customer"] > 0
    keys = _issues(checks.keys(bad), "rule")
    assert keys["dim_product.id_duplicates"] == 1
    assert keys["dim_product.natural_key_duplicates"] == 1
    assert keys["fact_sales.store_id_dangling"] == 1
    assert keys["fact_sales.customer_id_dangling"] > 0


def test_length_rules_count_characters(spark, sf001):
    wh = snowflake_for(spark, sf001)
    # 255 accented letters are 510 bytes but pass; 256 characters fail.
    stores = wh.dim_store.limit(2).withColumn(
        "store_city", F.when(F.col("store_id") == 1, F.lit("é" * 255)).otherwise(F.lit("x" * 256)))
    rules = {(r.column_name, r.rule): r.issue_count for r in checks.column_rules(replace(wh, dim_store=stores))
             .filter(F.col("table_name") == "dim_store").collect()}
    assert rules[("store_city", "max_length 255")] == 1


def test_revenue_is_conserved_across_marts(spark, sf001):
    from starforge.plans import marts
    from starforge.plans.warehouse import star_for
    wh = star_for(spark, sf001)
    total = wh.fact_sales.agg(F.sum("sale_total_price")).first()[0]
    for build in marts.MART_BUILDERS.values():
        mart = build(wh)
        col = "total_spent" if "total_spent" in mart.columns else "total_revenue"
        assert mart.agg(F.sum(col)).first()[0] == total
