"""Building whole warehouses: the snowflake (SQL profile) and the star (frame profile).

Dimensions are built first (supplier before product, whose survivor looks its supplier up),
then the fact joins the materialized dimensions, so ids agree across all tables. Ids depend
only on the set of keys, never on row order, repeats or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.dimensions import (
    CUSTOMER,
    SELLER,
    SNOWFLAKE,
    STAR,
    STORE,
    SUPPLIER,
    Profile,
    build_date_dimension,
    build_dimension,
    build_product_dimension,
)
from starforge.plans.facts import build_fact, build_numbered_fact
from starforge.session import ensure_checkpoint_dir
from starforge.sources.tables import read_raw_sales, table_version

TABLE_NAMES = ("dim_supplier", "dim_customer", "dim_seller", "dim_store", "dim_product",
               "dim_date", "fact_sales")


@dataclass
class Warehouse:
    """The seven tables of one warehouse build, plus the source they came from."""

    raw: DataFrame
    dim_supplier: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def _build(raw: DataFrame, profile: Profile, arrival: Sequence[str], materialize_fact: bool) -> Warehouse:
    ensure_checkpoint_dir(raw.sparkSession)
    # Each dimension is materialized by its own jobs. The independent ones are submitted
    # together so their stages share the executors; the product dimension starts as soon as
    # the supplier dimension it looks up is written.
    with ThreadPoolExecutor(max_workers=6) as pool:
        supplier = pool.submit(build_dimension, raw, SUPPLIER, profile, arrival)
        pending = {
            "dim_customer": pool.submit(build_dimension, raw, CUSTOMER, profile, arrival),
            "dim_seller": pool.submit(build_dimension, raw, SELLER, profile, arrival),
            "dim_store": pool.submit(build_dimension, raw, STORE, profile, arrival),
            "dim_product": pool.submit(lambda: build_product_dimension(raw, supplier.result(), profile, arrival)),
        }
        date_job = pool.submit(build_date_dimension, raw, profile)
        dims = {"dim_supplier": supplier.result(), **{name: job.result() for name, job in pending.items()}}
        dates = date_job.result()
    if profile is SNOWFLAKE:
        fact = build_numbered_fact(raw, dims, dates, arrival)
    else:
        fact = build_fact(raw, dims, dates)
        if materialize_fact:
            fact = fact.checkpoint(eager=True)
    return Warehouse(raw=raw, dim_date=dates, fact_sales=fact, **dims)


def build_snowflake(raw: DataFrame, arrival: Sequence[str] = ("_seq",)) -> Warehouse:
    """SQL-profile warehouse: NULL keys dropped, preferred survivors, ids first, numbered fact."""
    return _build(raw, SNOWFLAKE, arrival, materialize_fact=True)


def build_star(raw: DataFrame, arrival: Sequence[str] = ("_seq",), materialize_fact: bool = True) -> Warehouse:
    """Frame-profile warehouse: NULL keys kept as one row, first-arrived survivors, ids last."""
    return _build(raw, STAR, arrival, materialize_fact=materialize_fact)


_BUILT: dict[tuple, Warehouse] = {}


def warehouse_for(spark: SparkSession, folder: str, profile: Profile) -> Warehouse:
    """The warehouse built from ``folder``'s ``pet_sales``, built once per session and source.

    The built tables are checkpointed, so later queries over the same source reuse them the
    way reports read a warehouse that has already been written.
    """
    key = (spark.sparkContext.applicationId, folder, table_version(spark, folder, "pet_sales"), profile.name)
    if key not in _BUILT:
        raw = read_raw_sales(spark, folder)
        _BUILT[key] = build_snowflake(raw) if profile is SNOWFLAKE else build_star(raw)
    return _BUILT[key]


def snowflake_for(spark: SparkSession, folder: str) -> Warehouse:
    return warehouse_for(spark, folder, SNOWFLAKE)


def star_for(spark: SparkSession, folder: str) -> Warehouse:
    return warehouse_for(spark, folder, STAR)


# Query entry points: each takes (spark, data folder) and returns one warehouse table.

def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers by name, preferring the lowest supplier email, numbered in name order."""
    return snowflake_for(spark, folder).dim_supplier


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by email, preferring the lowest first name, numbered in email order."""
    return snowflake_for(spark, folder).dim_customer


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers by email, preferring the lowest first name, numbered in email order."""
    return snowflake_for(spark, folder).dim_seller


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores by name alone, preferring the lowest city, numbered in name order."""
    return snowflake_for(spark, folder).dim_store


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products by name, preferring the lowest price, with the survivor's supplier id."""
    return snowflake_for(spark, folder).dim_product


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Observed valid sale dates, weekday 0-6 from Sunday, English names."""
    return snowflake_for(spark, folder).dim_date


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Snowflake sales fact numbered by (date, id)."""
    return snowflake_for(spark, folder).fact_sales


def dim_supplier_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_supplier


def dim_customer_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_customer


def dim_seller_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_seller


def dim_store_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_store


def dim_product_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_product


def dim_date_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).dim_date


def fact_sales_frame(spark: SparkSession, folder: str) -> DataFrame:
    return star_for(spark, folder).fact_sales
