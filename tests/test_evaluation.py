"""A column added once gives the same rows as a plain column and is computed once per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.operators.evaluation import with_column_once

SCHEMA = "a string, b string"


def _rows():
    # Well-formed payloads, a non-object, malformed text, an empty string, NULL and a repeat.
    return [(1, '{"a": "x", "b": "1"}'), (2, '{"a": "", "b": null}'), (3, "[1, 2]"), (4, "{broken"),
            (5, ""), (6, None), (7, '{"a": "x", "b": "1"}')]


def _parsed(df, once: bool):
    value = F.from_json("payload", SCHEMA)
    staged = with_column_once(df, "p", value) if once else df.withColumn("p", value)
    return staged.filter(F.col("p").isNotNull() & F.col("p.a").isNotNull() & (F.col("p.b") != "2"))


def test_same_rows_as_a_plain_column(spark):
    df = spark.createDataFrame(_rows(), "id int, payload string")
    got = _parsed(df, once=True).select("id", "p.a", "p.b")
    want = _parsed(df, once=False).select("id", "p.a", "p.b")
    assert sorted(got.collect()) == sorted(want.collect())
    # Ids 1 and 7; id 2 has a NULL "b", for which the comparison is not true.
    assert sorted(r.id for r in got.collect()) == [1, 7]


def test_filters_do_not_repeat_the_computation(spark):
    df = spark.createDataFrame(_rows(), "id int, payload string")
    plan = _parsed(df, once=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "id int, payload string")
    assert _parsed(df, once=True).count() == 0
