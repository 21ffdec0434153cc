"""Decoding the sales topic: JSON payloads into the 50 named text fields, then typed values.

Fields bind by name through a fixed schema (never inferred): an absent name is NULL, empty
text stays empty, escapes are resolved, names outside the 50 are ignored. A payload that is
NULL or not a JSON object is routed to a quarantine; ``from_json`` reports such payloads in a
corrupt-record column, so decoding is one JVM-side projection without a Python parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starforge.functions.dates import parse_sale_date
from starforge.functions.numbers import decimal_from_text, int_from_text, is_decimal_text, is_int_text
from starforge.operators.evaluation import with_column_once
from starforge.schemas import SALE_NAMES

_CORRUPT = "__corrupt"
PAYLOAD_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SALE_NAMES])
_WRAPPED_SCHEMA = T.StructType([T.StructField("payload", PAYLOAD_SCHEMA, True), T.StructField(_CORRUPT, T.StringType(), True)])


def decode_payloads(messages: DataFrame, carry: tuple[str, ...] = ("msg_seq", "msg_key")) -> DataFrame:
    """Add ``payload`` (the parsed struct) and ``decoded`` (True for a JSON object).

    The parser ignores what follows the first value of a text. Each payload is therefore parsed
    inside an object and inside a list: only a single JSON object fits in both. A text whose only
    closing brace ends it has no room for a second value, so most payloads are parsed once.
    """
    value, strict = F.col("msg_value"), {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_object = F.from_json(F.concat(F.lit('{"payload":'), value, F.lit("}")), _WRAPPED_SCHEMA,
                            {**strict, "columnNameOfCorruptRecord": _CORRUPT})
    in_list = F.from_json(F.concat(F.lit("[["), value, F.lit("]]")), "array<array<struct<id: string>>>", strict)
    alone = F.when(value.rlike(r"^\{[^}]*\}$"), True).otherwise(F.get(F.get(in_list, 0), 0).isNotNull())
    staged = with_column_once(messages.select(*carry, "msg_value"), "parsed", F.struct(in_object.alias("whole"), alone.alias("alone")))
    ok = (F.col("parsed.alone") & F.col("parsed.whole.payload").isNotNull()
          & F.col(f"parsed.whole.{_CORRUPT}").isNull())
    return staged.select(*carry, "msg_value", F.col("parsed.whole.payload").alias("payload"),
                         F.coalesce(ok & value.isNotNull(), F.lit(False)).alias("decoded"))


def decoded_fields(staged: DataFrame, carry: tuple[str, ...] = ("msg_seq", "msg_key"), names: Sequence[str] = SALE_NAMES) -> DataFrame:
    return staged.filter(F.col("decoded")).select(*carry, *[F.col(f"payload.{n}").alias(n) for n in names])


def decoded_messages(messages: DataFrame, carry: tuple[str, ...] = ("msg_seq", "msg_key"), names: Sequence[str] = SALE_NAMES) -> DataFrame:
    """The columns ``carry`` and the text fields ``names``, by default all 50, of every message that holds a JSON object."""
    return decoded_fields(decode_payloads(messages, carry), carry, names)


def json_decode(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantine) for a DataFrame of (msg_seq, msg_key, msg_value, ...)."""
    staged = decode_payloads(messages)
    quarantine = staged.filter(~F.col("decoded")).select(
        "msg_seq", "msg_key", F.col("msg_value").alias("raw_value"),
        F.when(F.col("msg_value").isNull(), F.lit("null payload")).otherwise(F.lit("not a JSON object")).alias("reason"))
    return decoded_fields(staged), quarantine


INT_FIELDS = ("sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity")
MONEY_FIELDS = ("product_price", "sale_total_price")


def typed_values(decoded: DataFrame) -> DataFrame:
    """Typed ids, quantity, money and sale date with ``is_valid``: every present text converts.

    Absent text passes; empty text is present and does not convert.
    """
    def converts(name: str, check: Column) -> Column:
        return F.col(name).isNull() | F.coalesce(check, F.lit(False))

    valid = [converts(n, is_int_text(n)) for n in INT_FIELDS]
    valid += [converts(n, is_decimal_text(n)) for n in MONEY_FIELDS]
    valid.append(converts("sale_date", parse_sale_date("sale_date").isNotNull()))
    is_valid = valid[0]
    for v in valid[1:]:
        is_valid = is_valid & v
    return decoded.select(
        "msg_seq",
        *[int_from_text(n).alias(n) for n in INT_FIELDS],
        *[decimal_from_text(n).alias(n) for n in MONEY_FIELDS],
        parse_sale_date("sale_date").alias("sale_date"),
        is_valid.alias("is_valid"))
