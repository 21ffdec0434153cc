"""Evaluating an expensive column once per row.

Spark pushes a filter below the projection that computes the columns it reads and inlines
their expressions there. For a parse (``from_csv``, ``from_json``) read by several checks, the
parse then runs once per check and once more for the output. Adding the column through a
one-row generator keeps filters on it above the generator, so it is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``name`` = ``value``, which later filters reuse instead of recomputing."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
