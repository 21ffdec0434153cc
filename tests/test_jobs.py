"""Whole jobs store exactly what they built: every written table reads back unchanged."""

from __future__ import annotations

import os

import pytest
from starforge.plans.warehouse import  fact_sales
from starforge.sources.tables import read_raw_sales


def _same_rows(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_a_replaced_source_is_built_anew(spark, root, tmp_path):
    raw = read_raw_sales(spark, os.path.join(root, "sf0.001"))
    folder = f"file:{tmp_path}"
    counts = []
    for rows in (raw.limit(50), raw):
        rows.write.mode("overwrite").parquet(f"{folder}/pet_sales.parquet")
        counts.append(fact_sales(spark, folder).count())
    assert counts[0] < counts[1]
