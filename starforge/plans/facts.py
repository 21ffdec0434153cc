"""The sales fact: source rows whose natural keys and date resolve, with dimension ids.

The fact swaps the four text keys and the parsed date for surrogate ids with inner equi-joins
against narrow ``(key, id)`` projections of the dimensions. Adaptive execution turns a join
into a broadcast when the dimension side is measured small at runtime, and splits skewed join
partitions (one store holds a tenth of all sales) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from starforge.functions.dates import parse_sale_date
from starforge.operators.ordering import number_rows
from starforge.plans.dimensions import CUSTOMER, PRODUCT, SELLER, STORE, DimensionSpec

FACT_KEYS: tuple[DimensionSpec, ...] = (CUSTOMER, SELLER, PRODUCT, STORE)


def resolved_sales(raw: DataFrame, dims: dict[str, DataFrame], dates: DataFrame,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Sales with all four keys present and a valid date, joined to their dimension ids."""
    keys = [spec.key for spec in FACT_KEYS]
    sales = raw.select(*keys, "sale_date", "sale_quantity", "sale_total_price", *carry)
    sales = sales.filter(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        sales = sales.filter(F.col(k).isNotNull())
    sales = (sales.withColumn("sale_date", parse_sale_date("sale_date"))
             .filter(F.col("sale_date").isNotNull()))
    for spec in FACT_KEYS:
        lookup = dims[spec.table].select(spec.key, spec.id_col).filter(F.col(spec.key).isNotNull())
        sales = sales.join(lookup, spec.key, "inner")
    return sales.join(dates.select("sale_date", "date_id"), "sale_date", "inner")


FACT_COLUMNS = ["sale_date", "date_id", "customer_id", "seller_id", "product_id", "store_id",
                "sale_quantity", "sale_total_price"]


def build_numbered_fact(raw: DataFrame, dims: dict[str, DataFrame], dates: DataFrame,
                        arrival: Sequence[str] = ("_seq",)) -> DataFrame:
    """Snowflake fact: ``sale_id`` 1..N in (sale_date, id NULLs first, arrival) order."""
    sales = resolved_sales(raw, dims, dates, carry=("id", *arrival))
    order = [F.col("sale_date").asc(), F.col("id").asc_nulls_first(), *[F.col(a).asc() for a in arrival]]
    numbered = number_rows(sales, order, "sale_id")
    return numbered.select("sale_id", *FACT_COLUMNS)


def build_fact(raw: DataFrame, dims: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """Star fact: the same rows without a sale id."""
    return resolved_sales(raw, dims, dates).select(*FACT_COLUMNS)
