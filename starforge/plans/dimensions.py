"""Dimension specs and builders for the two batch profiles.

A dimension is declared as a spec: natural key, attribute columns in output order, the
column whose lowest value picks the surviving row, and the surrogate id column. A profile
says what happens to the NULL key, whether the preference column is used and where the id
goes. Both profiles share one builder:

- ``SNOWFLAKE`` (the SQL profile): NULL keys are dropped; the survivor is the row with the
  lowest preference value (NULLs last, then arrival order); the id comes first.
- ``STAR`` (the frame profile): the NULL key is kept as one row numbered first; the survivor
  is the first-arrived row; the id comes last.

Survivors are picked by a per-key group limit and ids are assigned by distributed numbering
(``operators.ordering``), so neither step funnels a dimension through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from starforge.functions.dates import day_name, day_of_week_from_sunday0, is_weekend, month_name, parse_sale_date
from starforge.operators.ordering import first_per_group, number_rows


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    attributes: tuple[str, ...]
    prefer: str
    id_col: str


@dataclass(frozen=True)
class Profile:
    name: str
    keep_null_key: bool
    use_preference: bool
    id_first: bool
    day_of_week_from_zero: bool


SNOWFLAKE = Profile("snowflake", keep_null_key=False, use_preference=True, id_first=True,
                    day_of_week_from_zero=True)
STAR = Profile("star", keep_null_key=True, use_preference=False, id_first=False,
               day_of_week_from_zero=False)

SUPPLIER = DimensionSpec(
    "dim_supplier", "supplier_name",
    ("supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
     "supplier_city", "supplier_country"),
    prefer="supplier_email", id_col="supplier_id")
CUSTOMER = DimensionSpec(
    "dim_customer", "customer_email",
    ("customer_first_name", "customer_last_name", "customer_age", "customer_email",
     "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
     "customer_pet_breed"),
    prefer="customer_first_name", id_col="customer_id")
SELLER = DimensionSpec(
    "dim_seller", "seller_email",
    ("seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"),
    prefer="seller_first_name", id_col="seller_id")
STORE = DimensionSpec(
    "dim_store", "store_name",
    ("store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
     "store_email"),
    prefer="store_city", id_col="store_id")
PRODUCT = DimensionSpec(
    "dim_product", "product_name",
    ("product_name", "product_category", "product_price", "product_quantity", "pet_category",
     "product_weight", "product_color", "product_size", "product_brand", "product_material",
     "product_description", "product_rating", "product_reviews", "product_release_date",
     "product_expiry_date"),
    prefer="product_price", id_col="product_id")

ENTITY_SPECS = (SUPPLIER, CUSTOMER, SELLER, STORE, PRODUCT)


def _survivors(raw: DataFrame, spec: DimensionSpec, profile: Profile, arrival: Sequence[str],
               extra: Sequence[str] = ()) -> DataFrame:
    cols = list(dict.fromkeys([*spec.attributes, spec.prefer, *extra, *arrival]))
    rows = raw.select(*cols)
    if not profile.keep_null_key:
        rows = rows.filter(F.col(spec.key).isNotNull())
    order = [F.col(a).asc() for a in arrival]
    if profile.use_preference:
        order = [F.col(spec.prefer).asc_nulls_last(), *order]
    return first_per_group(rows, [spec.key], order)


def _finish(numbered: DataFrame, spec: DimensionSpec, profile: Profile, columns: Sequence[str]) -> DataFrame:
    ordered = [spec.id_col, *columns] if profile.id_first else [*columns, spec.id_col]
    return numbered.select(*ordered)


def build_dimension(raw: DataFrame, spec: DimensionSpec, profile: Profile,
                    arrival: Sequence[str] = ("_seq",)) -> DataFrame:
    """One row per natural key with a gap-free id in key order (NULL key first if kept)."""
    survivors = _survivors(raw, spec, profile, arrival)
    numbered = number_rows(survivors, [F.col(spec.key).asc_nulls_first()], spec.id_col)
    return _finish(numbered, spec, profile, spec.attributes)


def build_product_dimension(raw: DataFrame, suppliers: DataFrame, profile: Profile,
                            arrival: Sequence[str] = ("_seq",)) -> DataFrame:
    """Products by name; the survivor's supplier name is looked up in ``suppliers``.

    The lookup is a left join on the supplier name after deduplication; a NULL name never
    matches, so it gives a NULL ``supplier_id``.
    """
    survivors = _survivors(raw, PRODUCT, profile, arrival, extra=("supplier_name",))
    lookup = suppliers.select("supplier_name", "supplier_id")
    with_supplier = survivors.join(lookup, "supplier_name", "left")
    numbered = number_rows(with_supplier, [F.col(PRODUCT.key).asc_nulls_first()], PRODUCT.id_col)
    return _finish(numbered, PRODUCT, profile, [*PRODUCT.attributes, "supplier_id"])


def build_date_dimension(raw: DataFrame, profile: Profile) -> DataFrame:
    """Observed valid sale dates only, numbered in date order, with calendar attributes."""
    dates = (raw.select(parse_sale_date("sale_date").alias("sale_date"))
             .filter(F.col("sale_date").isNotNull()).distinct())
    return date_attributes(number_rows(dates, [F.col("sale_date").asc()], "date_id"), profile)


def date_attributes(numbered: DataFrame, profile: Profile) -> DataFrame:
    """The calendar attributes of dates that have their ``date_id``."""
    d = F.col("sale_date")
    if profile.day_of_week_from_zero:
        return numbered.select(
            "date_id", "sale_date",
            day_of_week_from_sunday0(d).alias("day_of_week"),
            day_name(d).alias("day_name"),
            F.month(d).alias("month"),
            month_name(d).alias("month_name"),
            F.quarter(d).alias("quarter"),
            F.year(d).alias("year"),
            is_weekend(d).alias("is_weekend"))
    return numbered.select(
        "sale_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        "date_id")


def surrogate_keys(values: DataFrame, key: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``key`` 1..N: NULL first, then ascending code points."""
    distinct = values.select(key).distinct()
    return number_rows(distinct, [F.col(key).asc_nulls_first()], id_col).select(key, id_col)
