"""The streaming star schema on a small made-up topic: first-seen tuples, exactly-once facts,
and the same tables whatever the batch boundaries and after a restart."""

from __future__ import annotations

import json
import os
import tempfile

from starforge.schemas import MESSAGE_SCHEMA
from starforge.streaming import star as streaming


def _payload(cid, first, email, pid="10", price="2.50", date="3/7/2021", qty="1", amount="2.50", store="S",
             city="C"):
    return json.dumps({"id": "1", "sale_customer_id": cid, "customer_first_name": first, "customer_last_name": "L",
                       "customer_email": email, "customer_country": "X", "sale_seller_id": "5",
                       "seller_first_name": "Sam", "sale_product_id": pid, "product_name": "Toy",
                       "product_price": price, "sale_date": date, "sale_quantity": qty,
                       "sale_total_price": amount, "store_name": store, "store_city": city})


# Customer 1 goes A, B, A: B must stay. Message 4 is a redelivery of 3. Message 6 is cut off.
TOPIC = [
    (1, "1", _payload("1", "Ann", "a@x")),
    (2, "2", _payload("2", "Bob", "b@x")),
    (3, "3", _payload("1", "Anna", "a@x")),
    (4, "3", _payload("1", "Anna", "a@x")),
    (5, "5", _payload("1", "Ann", "a@x")),
    (6, "6", '{"id": "6", "sale_cust'),
    (7, "7", _payload("x", "Zed", "z@x", price="", date="2/30/2021")),
    (8, "8", _payload("3", "Cy", "c@x", city=None)),
]


def _write_topic(spark, folder, per_file):
    import datetime as dt
    for i in range(0, len(TOPIC), per_file):
        rows = [(s, k, v, dt.datetime(2024, 1, 1)) for s, k, v in TOPIC[i:i + per_file]]
        path = os.path.join(folder, f"part-{i:04d}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"m{i:04d}.parquet"))
                os.utime(os.path.join(folder, f"m{i:04d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))


def _run(spark, per_file, restart_after=None):
    base = tempfile.mkdtemp(prefix="stream-")
    topic = os.path.join(base, "topic")
    os.makedirs(topic)
    _write_topic(spark, topic, per_file)
    root, ckpt = os.path.join(base, "tables"), os.path.join(base, "ckpt")
    if restart_after is not None:
        q = streaming.run(spark, streaming.message_stream(spark, topic), root, ckpt, available_now=False,
                          processing_time="200 milliseconds")
        while q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < restart_after:
            q.awaitTermination(0.2)
        q.stop()
    q = streaming.run(spark, streaming.message_stream(spark, topic), root, ckpt)
    q.awaitTermination()
    return streaming.StreamStar(spark, root)


def _snapshot(tables):
    return {
        "customer": sorted(tuple(r) for r in tables.dimension(streaming.CUSTOMER).collect()),
        "store": sorted(tuple(r) for r in tables.dimension(streaming.STORE).collect()),
        "fact": sorted(tuple(r) for r in tables.fact().collect()),
        "quarantine": sorted((r.msg_seq, r.target) for r in tables.quarantine().collect()),
        "latest": sorted(tuple(r) for r in tables.latest_customers().collect()),
    }


def test_first_seen_rule_and_quarantine(spark):
    snap = _snapshot(_run(spark, per_file=8))
    customers = {r[0]: r[1] for r in snap["customer"]}
    assert customers == {1: "Anna", 2: "Bob", 3: "Cy"}
    assert {r[0]: r[1] for r in snap["latest"]} == {1: "Ann", 2: "Bob", 3: "Cy"}
    assert [r[0] for r in snap["fact"]] == [1, 2, 3, 4, 5, 6]
    assert snap["quarantine"] == [(6, "all"), (7, "dim_customer"), (7, "dim_product"), (7, "fact_sales"),
                                  (8, "dim_store")]


def test_tables_do_not_depend_on_batches_or_restarts(spark):
    once = _snapshot(_run(spark, per_file=8))
    assert _snapshot(_run(spark, per_file=1)) == once
    assert _snapshot(_run(spark, per_file=2, restart_after=2)) == once


def test_text_of_a_batch_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(streaming, "TASK_BYTES", 1000)
    base, tasks = tempfile.mkdtemp(prefix="stream-"), []

    class Counted(streaming.BatchTables):
        def apply(self, batch, batch_id):
            tasks.append((batch.rdd.getNumPartitions(), batch.count()))

    os.makedirs(f"{base}/topic")
    _write_topic(spark, f"{base}/topic", 8)
    streaming.start(streaming.message_stream(spark, f"{base}/topic"), Counted(spark, base), f"{base}/ckpt").awaitTermination()
    assert tasks == [(-(-sum(len(v.encode()) for _, _, v in TOPIC) // 1000), len(TOPIC))]


def test_quarantine_reads_each_message_once(spark, monkeypatch):
    # Messages of two topic partitions can share a number; each keeps its own text.
    same_number = [(7, k, v) for _, k, v in TOPIC[5:7]]
    rows = spark.createDataFrame(same_number, "msg_seq long, msg_key string, msg_value string")
    scans, write = [], streaming.StreamStar._write

    def counted(self, df, table, batch_id):
        if table == "quarantine":
            scans.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        write(self, df, table, batch_id)

    monkeypatch.setattr(streaming.StreamStar, "_write", counted)
    tables = streaming.StreamStar(spark, tempfile.mkdtemp(prefix="stream-"))
    tables.apply(rows, 0)
    cut, bad = same_number[0][2], same_number[1][2]
    assert sorted((r.target, r.raw_value) for r in tables.quarantine().collect()) == [
        ("all", cut), ("dim_customer", bad), ("dim_product", bad), ("fact_sales", bad)]
    assert scans == [1]


def test_a_batch_is_decoded_before_its_tables_share_it(spark, monkeypatch):
    written, stored, write = [], [], streaming.StreamStar._write

    def noted(self, df, table, batch_id):
        leaf = df._jdf.queryExecution().withCachedData().collectLeaves().head()
        if leaf.nodeName() == "InMemoryRelation":
            stored.append((table, leaf.cacheBuilder().isCachedColumnBuffersLoaded()))
        write(self, df, table, batch_id)
        written.append(table)

    monkeypatch.setattr(streaming.StreamStar, "_write", noted)
    rows = spark.createDataFrame(TOPIC, "msg_seq long, msg_key string, msg_value string")
    streaming.StreamStar(spark, tempfile.mkdtemp(prefix="stream-")).apply(rows, 0)
    assert written[0] == "quarantine"
    assert len(stored) > 4 and [table for table, loaded in stored if not loaded] == ["quarantine"]
