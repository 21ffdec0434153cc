"""Late sales, product history and the consistency check on a small made-up topic, for several batch sizes and a restart."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.schemas import MESSAGE_SCHEMA
from starforge.sources.messages import decoded_messages
from starforge.streaming import star as streaming
from starforge.streaming.consistency import batch_measures, check_stream
from starforge.streaming.late_sales import LateSales
from starforge.streaming.product_history import ProductHistory
from tests.test_streaming import _payload


def _topic():
    """(msg_seq, key, payload, send time): sent over ten days, delivered out of order, some twice and one cut off."""
    rng = random.Random(8)
    sent = []
    for i in range(60):
        at = dt.datetime(2021, 3, 1) + dt.timedelta(hours=4 * i)
        sold = at - dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]))
        sent.append((at, str(i), _payload(str(i % 5), f"N{i % 3}", "a@x", pid=str(i % 3), price=rng.choice(["1.00", "2.00", None]), date=f"{sold.month}/{sold.day}/2021", amount=rng.choice(["5.25", ""]))))
    sent += [sent[7], sent[30], (dt.datetime(2021, 3, 9), "c", '{"id": "cut'), (sent[3][0], "x", sent[9][2])]
    sent.sort(key=lambda m: m[0] + dt.timedelta(hours=rng.choice([0, 0, 0, 40])))
    return [(n + 1, key, value, at) for n, (at, key, value) in enumerate(sent)]


def _drain(spark, tables_class, files, restart=False):
    base = tempfile.mkdtemp(prefix="reports-")
    topic, rows = os.path.join(base, "topic"), _topic()
    size = -(-len(rows) // files)
    tables = tables_class(spark, f"{base}/tables")
    for n in range(files):
        part = spark.createDataFrame(rows[n * size:(n + 1) * size], MESSAGE_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(topic)
        if restart or n == files - 1:  # a new query each time goes on from the checkpoint
            streaming.start(streaming.message_stream(spark, topic, max_files_per_trigger=1), tables, f"{base}/checkpoint").awaitTermination()
    return tables, spark.read.schema(MESSAGE_SCHEMA).parquet(topic)


def _sales(messages):
    decoded = decoded_messages(messages, ("msg_seq", "msg_ts"))
    return decoded.filter(streaming.fact_present()).filter(streaming.fact_converts()).select("msg_seq", *streaming.fact_values()).collect()


@pytest.mark.parametrize("files, restart", [(1, False), (3, True)])
def test_late_sales(spark, files, restart):
    tables, messages = _drain(spark, LateSales, files, restart)
    sold = {r.msg_seq: r for r in _sales(messages)}
    expected, mark = {}, dt.datetime.min
    for seq, _, _, at in _topic():
        mark = max(mark, at)
        if seq in sold:
            row = expected.setdefault(sold[seq].sale_date, [0, None, 0, None])
            late = 2 * (mark >= dt.datetime.combine(sold[seq].sale_date, dt.time()) + dt.timedelta(days=1))
            row[late] += 1
            if sold[seq].total_amount is not None:
                row[late + 1] = (row[late + 1] or decimal.Decimal(0)) + sold[seq].total_amount
    found = tables.by_date().collect()
    assert {r.sale_date: list(r[1:]) for r in found} == expected and any(r.late_count for r in found)


@pytest.mark.parametrize("files, restart", [(1, False), (3, True)])
def test_product_history(spark, files, restart):
    tables, messages = _drain(spark, ProductHistory, files, restart)
    by_product = {}
    for r in sorted(decoded_messages(messages, ("msg_seq", "msg_ts")).collect(), key=lambda r: (r.msg_ts, r.msg_seq)):
        price = decimal.Decimal(r.product_price) if r.product_price else None
        by_product.setdefault(int(r.sale_product_id), {}).setdefault(r.msg_ts, (r.product_name, price))
    expected = []
    for product, sent in by_product.items():
        runs = [(at, v) for (at, v), before in zip(sent.items(), [None, *sent.values()]) if v != before]
        expected += [(product, v[0], v[1], at, end) for (at, v), end in zip(runs, [*(a for a, _ in runs[1:]), None])]
    found = [(r.product_id, r.product_name, r.product_price, r.valid_from, r.valid_to) for r in tables.versions().collect()]
    assert sorted(found, key=lambda r: (r[0], r[3])) == sorted(expected, key=lambda r: (r[0], r[3]))


def test_consistency_check_finds_a_lost_fact_row(spark):
    tables, messages = _drain(spark, streaming.StreamStar, 2)
    rows = check_stream(tables, messages).collect()
    assert len(rows) == 8 and {r.status for r in rows} == {"OK"}

    class Lossy(streaming.StreamStar):
        def fact(self):
            return super().fact().filter(F.col("sale_id") > 1)

    lost = {r.measure for r in check_stream(Lossy(spark, tables.root), messages).filter("status = 'MISMATCH'").collect()}
    assert {"row_count", "quantity"} <= lost


def test_batch_build_decodes_each_message_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    messages = spark.createDataFrame(_topic(), MESSAGE_SCHEMA).withColumn("msg_value", F.udf(counted).asNondeterministic()("msg_value"))
    assert len(batch_measures(messages).collect()) == 8
    assert read.value == len(_topic())
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
