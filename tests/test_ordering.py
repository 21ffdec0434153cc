"""Distributed numbering and ranking equal the plain global window at any partition count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from starforge.operators.ordering import first_per_group, number_rows, rank_by


def _values(n: int, seed: int):
    rnd = random.Random(seed)
    # Few distinct values, so ties and repeated keys are common; NULLs included.
    return [(i, rnd.choice([None, *range(7)]), rnd.choice([None, "a", "B", "b", "é"])) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_matches_window(spark, partitions):
    df = spark.createDataFrame(_values(300, partitions), "i int, v int, s string")
    got = rank_by(df, "v", "r", partitions=partitions).select("i", "r")
    want = df.select("i", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_numbering_is_gap_free_in_order(spark, partitions):
    df = spark.createDataFrame(_values(250, 10 + partitions), "i int, v int, s string")
    order = [F.col("s").asc_nulls_first(), F.col("i").asc()]
    got = number_rows(df, order, "n", partitions=partitions).select("i", "n")
    want = df.select("i", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "i int")
    assert number_rows(df, ["i"], "n").count() == 0


def test_first_per_group_keeps_null_group(spark):
    rows = [(None, 3), (None, 1), ("a", 2), ("a", 2), ("b", None), ("b", 5)]
    df = spark.createDataFrame(rows, "k string, p int")
    got = first_per_group(df, ["k"], [F.col("p").asc_nulls_last()]).collect()
    assert sorted((r.k or "", r.p) for r in got) == [("", 1), ("a", 2), ("b", 5)]
