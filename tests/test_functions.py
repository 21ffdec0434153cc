"""Strict text conversions: dates, integers, money, names and money text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import decimal_from_text, format_money, full_name, int_from_text, parse_sale_date


def test_sale_dates(spark):
    texts = ["3/7/2021", "03/07/2021", "12/31/2020", "2/30/2021", "", None, "2021-03-07", " 3/7/2021",
             "3/7/21", "3/7/2021 ", "13/1/2020", "2/29/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_date("t")).collect()]
    assert got == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), dt.date(2020, 12, 31), None, None, None, None,
                   None, None, None, None, dt.date(2020, 2, 29)]


def test_numbers_and_names(spark):
    df = spark.createDataFrame([("12", "1.005", "Ann", "Lee"), ("", "", None, "Lee"), ("1e3", "abc", "A", ""), ("12\n", "1.5\n", "A", "B"),
                                ("99999999999", "-2.5", "  A", "B ")], "i string, m string, f string, l string")
    rows = df.select(int_from_text("i"), decimal_from_text("m"), full_name("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(12, Decimal("1.01"), "Ann Lee"), (None, None, None),
                                        (None, None, "A "), (None, None, "A B"), (None, Decimal("-2.50"), "  A B ")]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.80"),), (Decimal("-3105000123.45"),), (None,)],
                               "v decimal(20,2)")
    assert [r[0] for r in df.select(format_money("v")).collect()] == ["1,234,567.80", "-3,105,000,123.45", None]
