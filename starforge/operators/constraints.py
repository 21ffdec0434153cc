"""Constraint checks expressed as counts, so that a warehouse can be checked before publishing.

Each function returns a one-row DataFrame with a single ``issue_count`` column (BIGINT) and
stays lazy, so several checks can be unioned and run as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def duplicate_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct values of ``cols`` held by more than one row (NULLs group together)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__sf_n"))
    return groups.agg(F.count_if(F.col("__sf_n") > 1).cast("long").alias("issue_count"))


def dangling_references(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` matches no ``parent_col``; NULL references pass."""
    return unmatched_references(child.filter(F.col(col).isNotNull()), col, parent, parent_col)


def unmatched_references(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose ``col`` matches no ``parent_col``; a NULL counts as unmatched.

    Rows are counted per reference first, so the join moves one row per distinct value.
    """
    refs = child.groupBy(F.col(col).alias("__sf_ref")).agg(F.count(F.lit(1)).alias("__sf_n"))
    keys = parent.select(F.col(parent_col).alias("__sf_ref"))
    missing = refs.join(keys, "__sf_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("__sf_n"), F.lit(0)).cast("long").alias("issue_count"))


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Count rows breaking each rule in one pass: ``(column, rule, violation Column)`` triples.

    Returns one row per rule with ``column_name``, ``rule`` and ``issue_count``.
    """
    aggs = [F.count_if(cond).cast("long").alias(f"__sf_r{i}") for i, (_, _, cond) in enumerate(rules)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"__sf_r{i}").alias("issue_count"))
        for i, (col, rule, _) in enumerate(rules)
    ])
    return wide.select(F.inline(rows))
