"""Decoding message payloads on small made-up messages, including broken ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starforge.sources.messages import json_decode, typed_values

MESSAGES = [
    (1, "1", '{"id": "1", "customer_first_name": "Ren\\u00e9e", "sale_quantity": "2", "sale_total_price": "1.005",'
             ' "sale_date": "3/7/2021", "extra": "ignored"}'),
    (2, None, '{"customer_first_name": "", "sale_customer_id": "x1"}'),
    (3, "3", '{"id": "3", "customer_first_na'),
    (4, "4", None),
    (5, "5", '["not", "an", "object"]'),
    (6, "6", '{"sale_date": "2021-03-07", "sale_quantity": ""}'),
]


def test_decode_binds_by_name_and_quarantines(spark):
    df = spark.createDataFrame(MESSAGES, "msg_seq long, msg_key string, msg_value string")
    decoded, quarantine = json_decode(df)
    rows = {r.msg_seq: r for r in decoded.collect()}
    assert sorted(rows) == [1, 2, 6]
    assert rows[1].customer_first_name == "Renée" and rows[1].customer_last_name is None
    assert rows[2].customer_first_name == "" and rows[2].msg_key is None
    assert sorted((r.msg_seq, r.reason) for r in quarantine.collect()) == [
        (3, "not a JSON object"), (4, "null payload"), (5, "not a JSON object")]


def test_typed_values_flag_failed_conversions(spark):
    df = spark.createDataFrame(MESSAGES, "msg_seq long, msg_key string, msg_value string")
    decoded, _ = json_decode(df)
    rows = {r.msg_seq: r for r in typed_values(decoded).collect()}
    assert rows[1].sale_total_price == Decimal("1.01") and rows[1].sale_date == dt.date(2021, 3, 7)
    assert rows[1].is_valid is True
    assert rows[2].sale_customer_id is None and rows[2].is_valid is False
    assert rows[6].sale_date is None and rows[6].sale_quantity is None and rows[6].is_valid is False


def test_only_a_single_object_is_decoded(spark):
    """Made-up payloads close to a JSON object."""
    good = ['{"id": "1"}', '\n\t{"id": "1"}', '{"id": "1"} \n', "{}"]
    bad = ['{"id": NaN}', '{"id": Infinity}', '{"id":"1"} trailing', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"},"x":{"id":"2"}', '{"id":"1"}}, x', "{'id':'1'}",
           '{"id":"1","x":{"id":"2"}', 'null,"payload":{"id":"1"}', '[{"id":"1"}]', "null", "", '"id"', "7"]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(good + bad)], "msg_seq long, msg_key string, msg_value string")
    decoded, quarantine = json_decode(df)
    assert sorted(r.msg_seq for r in decoded.collect()) == list(range(len(good)))
    assert quarantine.count() == len(bad)
