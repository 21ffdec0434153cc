"""Declared schemas. Schemas are fixed and never inferred from values."""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)

# The 50 fields of the sale record, in source order, with their declared types.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", INT),
    ("customer_first_name", TEXT), ("customer_last_name", TEXT), ("customer_age", INT),
    ("customer_email", TEXT), ("customer_country", TEXT), ("customer_postal_code", TEXT),
    ("customer_pet_type", TEXT), ("customer_pet_name", TEXT), ("customer_pet_breed", TEXT),
    ("seller_first_name", TEXT), ("seller_last_name", TEXT), ("seller_email", TEXT),
    ("seller_country", TEXT), ("seller_postal_code", TEXT),
    ("product_name", TEXT), ("product_category", TEXT), ("product_price", MONEY),
    ("product_quantity", INT),
    ("sale_date", TEXT), ("sale_customer_id", INT), ("sale_seller_id", INT),
    ("sale_product_id", INT), ("sale_quantity", INT), ("sale_total_price", MONEY),
    ("store_name", TEXT), ("store_location", TEXT), ("store_city", TEXT), ("store_state", TEXT),
    ("store_country", TEXT), ("store_phone", TEXT), ("store_email", TEXT),
    ("pet_category", TEXT), ("product_weight", MONEY), ("product_color", TEXT),
    ("product_size", TEXT), ("product_brand", TEXT), ("product_material", TEXT),
    ("product_description", TEXT), ("product_rating", RATING), ("product_reviews", INT),
    ("product_release_date", TEXT), ("product_expiry_date", TEXT),
    ("supplier_name", TEXT), ("supplier_contact", TEXT), ("supplier_email", TEXT),
    ("supplier_phone", TEXT), ("supplier_address", TEXT), ("supplier_city", TEXT),
    ("supplier_country", TEXT),
]
SALE_NAMES: list[str] = [name for name, _ in SALE_FIELDS]
SALE_TYPES: dict[str, T.DataType] = dict(SALE_FIELDS)

SALE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALE_FIELDS])
# The typed raw table: the sale record plus its arrival order.
RAW_SALES_SCHEMA = T.StructType(SALE_SCHEMA.fields + [T.StructField("_seq", LONG, True)])
# The sale record with every field as text, as CSV readers and JSON payloads deliver it.
SALE_TEXT_SCHEMA = T.StructType([T.StructField(n, TEXT, True) for n in SALE_NAMES])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_seq", LONG, True),
    T.StructField("msg_key", TEXT, True),
    T.StructField("msg_value", TEXT, True),
    T.StructField("msg_ts", T.TimestampType(), True),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", TEXT, True),
    T.StructField("line_no", LONG, True),
    T.StructField("line", TEXT, True),
])


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def sale_fields(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, SALE_TYPES[n]) for n in names]


def _ids(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, LONG) for n in names]


# Declared schemas of the stored snowflake tables (all columns nullable; the checks enforce keys).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_supplier": struct_of(*_ids("supplier_id"), *sale_fields(
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
        "supplier_city", "supplier_country")),
    "dim_customer": struct_of(*_ids("customer_id"), *sale_fields(
        "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
        "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed")),
    "dim_seller": struct_of(*_ids("seller_id"), *sale_fields(
        "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code")),
    "dim_store": struct_of(*_ids("store_id"), *sale_fields(
        "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
        "store_email")),
    "dim_product": struct_of(*_ids("product_id"), *sale_fields(
        "product_name", "product_category", "product_price", "product_quantity", "pet_category",
        "product_weight", "product_color", "product_size", "product_brand", "product_material",
        "product_description", "product_rating", "product_reviews", "product_release_date",
        "product_expiry_date"), *_ids("supplier_id")),
    "dim_date": struct_of(("date_id", LONG), ("sale_date", T.DateType()), ("day_of_week", INT),
                          ("day_name", TEXT), ("month", INT), ("month_name", TEXT), ("quarter", INT),
                          ("year", INT), ("is_weekend", T.BooleanType())),
    "fact_sales": struct_of(("sale_id", LONG), ("sale_date", T.DateType()),
                            *_ids("date_id", "customer_id", "seller_id", "product_id", "store_id"),
                            ("sale_quantity", INT), ("sale_total_price", MONEY)),
}
