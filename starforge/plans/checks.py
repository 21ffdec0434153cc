"""Verification of the SQL-profile warehouse against its source.

Row counts, orphaned fact rows, products without a supplier, source-versus-dimension
cardinality (exact and approximate), revenue and sale-count conservation, headline metrics,
and key and column constraints checked before publishing. Every check is one lazy DataFrame;
checks that need several figures compute them in one aggregate pass per table and stack the
results with ``unionByName``, so no result is assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.numbers import format_money
from starforge.operators.constraints import (
    dangling_references,
    duplicate_values,
    rule_counts,
    unmatched_references,
)
from starforge.plans.warehouse import TABLE_NAMES, Warehouse, snowflake_for

ENTITY_KEYS = (("customer", "dim_customer", "customer_email", "customer_id"),
               ("seller", "dim_seller", "seller_email", "seller_id"),
               ("product", "dim_product", "product_name", "product_id"),
               ("store", "dim_store", "store_name", "store_id"))

NATURAL_KEYS = {"dim_supplier": "supplier_name", "dim_customer": "customer_email",
                "dim_seller": "seller_email", "dim_store": "store_name",
                "dim_product": "product_name", "dim_date": "sale_date"}
ID_COLUMNS = {"dim_supplier": "supplier_id", "dim_customer": "customer_id", "dim_seller": "seller_id",
              "dim_store": "store_id", "dim_product": "product_id", "dim_date": "date_id",
              "fact_sales": "sale_id"}
# (child table, child column, parent table) for every reference in the snowflake.
REFERENCES = (("fact_sales", "customer_id", "dim_customer"), ("fact_sales", "seller_id", "dim_seller"),
              ("fact_sales", "product_id", "dim_product"), ("fact_sales", "store_id", "dim_store"),
              ("fact_sales", "date_id", "dim_date"), ("dim_product", "supplier_id", "dim_supplier"))


def _labelled(label_col: str, label: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(label).alias(label_col), "*")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_counts(wh: Warehouse) -> DataFrame:
    tables = {"pet_sales": wh.raw, **wh.tables()}
    return _stack([_labelled("table_name", name, _count(df)) for name, df in tables.items()])


def orphans(wh: Warehouse) -> DataFrame:
    tables = wh.tables()
    return _stack([
        _labelled("check_name", name, unmatched_references(wh.fact_sales, id_col, tables[dim], id_col))
        for name, dim, _, id_col in ENTITY_KEYS])


def missing_supplier(wh: Warehouse) -> DataFrame:
    counted = wh.dim_product.agg(F.count_if(F.col("supplier_id").isNull()).cast("long").alias("issue_count"))
    return _labelled("check_name", "product_without_supplier", counted)


def _keyed_sources(raw: DataFrame) -> DataFrame:
    keys = [key for _, _, key, _ in ENTITY_KEYS]
    rows = raw.select(*keys)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows


def _verdict(source: str, dimension: str, tolerance: float | None) -> Column:
    s, d = F.col(source), F.col(dimension)
    ok = (s == d) if tolerance is None else (F.abs(d - s) <= F.lit(tolerance) * s)
    return F.when(ok, F.lit("OK")).otherwise(F.lit("MISMATCH"))


def _cardinality(wh: Warehouse, distinct, source_col: str, tolerance: float | None) -> DataFrame:
    """Source distinct keys (one scan of the source) against dimension sizes, as four rows."""
    tables = wh.tables()
    found = _keyed_sources(wh.raw).agg(*[distinct(key).cast("long").alias(name) for name, _, key, _ in ENTITY_KEYS])
    source = found.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias(source_col)) for name, *_ in ENTITY_KEYS])))
    sizes = _stack([
        _labelled("check_name", name, tables[dim].agg(F.count(F.lit(1)).alias("dimension_count"))) for name, dim, *_ in ENTITY_KEYS])
    # One row per dimension on either side.
    return source.join(F.broadcast(sizes), "check_name").select(
        "check_name", source_col, "dimension_count", _verdict(source_col, "dimension_count", tolerance).alias("status"))


def cardinality(wh: Warehouse) -> DataFrame:
    return _cardinality(wh, F.count_distinct, "source_count", None)


def approx_cardinality(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Cardinality with HyperLogLog++ estimates; OK when the dimension is within 5%."""
    return _cardinality(wh, lambda c: F.approx_count_distinct(c, rsd), "source_estimate", 0.05)


def revenue(wh: Warehouse) -> DataFrame:
    def total(df: DataFrame) -> DataFrame:
        return df.agg(F.sum("sale_total_price").cast("decimal(20,2)").alias("total_amount"))
    return _labelled("check_name", "source", total(wh.raw)).unionByName(
        _labelled("check_name", "fact", total(wh.fact_sales)))


def sale_count(wh: Warehouse) -> DataFrame:
    source = wh.raw.agg(F.count("sale_date").alias("sale_count"))
    fact = wh.fact_sales.agg(F.count(F.lit(1)).alias("sale_count"))
    return _labelled("check_name", "source", source).unionByName(_labelled("check_name", "fact", fact))


def summary(wh: Warehouse) -> DataFrame:
    def as_text(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("string").alias("value")).select(F.lit(name).alias("metric"), "value")
    money = wh.fact_sales.agg(format_money(F.sum("sale_total_price")).alias("value"))
    return _stack([
        as_text("raw_rows", wh.raw), as_text("fact_rows", wh.fact_sales),
        as_text("customers", wh.dim_customer), as_text("products", wh.dim_product),
        as_text("stores", wh.dim_store),
        money.select(F.lit("total_revenue").alias("metric"), "value"),
    ])


def keys(wh: Warehouse) -> DataFrame:
    """Primary, unique and foreign keys as issue counts; a correct build gives 0 everywhere."""
    tables = wh.tables()
    parts = []
    for name in TABLE_NAMES:
        parts.append(_labelled("rule", f"{name}.id_duplicates", duplicate_values(tables[name], [ID_COLUMNS[name]])))
    for name, key in NATURAL_KEYS.items():
        parts.append(_labelled("rule", f"{name}.natural_key_duplicates", duplicate_values(tables[name], [key])))
    for child, col, parent in REFERENCES:
        parts.append(_labelled("rule", f"{child}.{col}_dangling",
                               dangling_references(tables[child], col, tables[parent], ID_COLUMNS[parent])))
    return _stack(parts)


# Text columns of each dimension; all are limited to 255 characters except the product
# description, and the date dimension's two names to 20.
TEXT_COLUMNS = {
    "dim_supplier": ("supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
                     "supplier_address", "supplier_city", "supplier_country"),
    "dim_customer": ("customer_first_name", "customer_last_name", "customer_email", "customer_country",
                     "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed"),
    "dim_seller": ("seller_first_name", "seller_last_name", "seller_email", "seller_country",
                   "seller_postal_code"),
    "dim_store": ("store_name", "store_location", "store_city", "store_state", "store_country",
                  "store_phone", "store_email"),
    "dim_product": ("product_name", "product_category", "pet_category", "product_color", "product_size",
                    "product_brand", "product_material", "product_release_date", "product_expiry_date"),
}
FACT_NOT_NULL = ("sale_date", "customer_id", "seller_id", "product_id", "store_id", "sale_quantity",
                 "sale_total_price")


def column_rules(wh: Warehouse) -> DataFrame:
    """NOT NULL and length rules, one aggregate pass per table; length is in characters."""
    tables = wh.tables()

    def too_long(col: str, n: int) -> Column:
        return F.coalesce(F.char_length(F.col(col)) > n, F.lit(False))

    def per_table(name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
        return _labelled("table_name", name, rule_counts(tables[name], rules))

    parts = [per_table("fact_sales", [(c, "not_null", F.col(c).isNull()) for c in FACT_NOT_NULL]),
             per_table("dim_date", [("sale_date", "not_null", F.col("sale_date").isNull()),
                                    ("day_name", "max_length 20", too_long("day_name", 20)),
                                    ("month_name", "max_length 20", too_long("month_name", 20))])]
    for name, cols in TEXT_COLUMNS.items():
        parts.append(per_table(name, [(c, "max_length 255", too_long(c, 255)) for c in cols]))
    return _stack(parts)


def verify(wh: Warehouse) -> DataFrame:
    """The whole verification script as (check_group, item, value) text rows."""
    def rows(group: str, df: DataFrame, item: str, value: Column) -> DataFrame:
        return df.select(F.lit(group).alias("check_group"), F.col(item).alias("item"),
                         value.cast("string").alias("value"))
    card = cardinality(wh)
    card_text = F.concat(F.col("source_count").cast("string"), F.lit("/"),
                         F.col("dimension_count").cast("string"), F.lit(" "), F.col("status"))
    return _stack([
        rows("check_row_counts", row_counts(wh), "table_name", F.col("row_count")),
        rows("check_orphans", orphans(wh), "check_name", F.col("issue_count")),
        rows("check_missing_supplier", missing_supplier(wh), "check_name", F.col("issue_count")),
        rows("check_cardinality", card, "check_name", card_text),
        rows("check_revenue", revenue(wh), "check_name", F.col("total_amount")),
        rows("check_sale_count", sale_count(wh), "check_name", F.col("sale_count")),
        rows("summary_metrics", summary(wh), "metric", F.col("value")),
    ])


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table, the six dimensions and the fact."""
    return row_counts(snowflake_for(spark, folder))


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer, seller, product or store id has no dimension row."""
    return orphans(snowflake_for(spark, folder))


def check_missing_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose surviving row had no supplier."""
    return missing_supplier(snowflake_for(spark, folder))


def check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source keys against dimension sizes, with an OK or MISMATCH verdict."""
    return cardinality(snowflake_for(spark, folder))


def approx_check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """The cardinality check with approximate distinct counts."""
    return approx_cardinality(snowflake_for(spark, folder))


def check_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total sale amount in the source against the fact."""
    return revenue(snowflake_for(spark, folder))


def check_sale_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dated source rows against fact rows."""
    return sale_count(snowflake_for(spark, folder))


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline warehouse figures as text, revenue with thousands separators."""
    return summary(snowflake_for(spark, folder))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate ids and natural keys, and dangling references, per rule."""
    return keys(snowflake_for(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and text-length violations per (table, column, rule)."""
    return column_rules(snowflake_for(spark, folder))


def warehouse_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Every verification result as one text table."""
    return verify(snowflake_for(spark, folder))
