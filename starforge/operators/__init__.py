"""Reusable DataFrame operators."""

from starforge.operators.constraints import (
    dangling_references,
    duplicate_values,
    rule_counts,
    unmatched_references,
)
from starforge.operators.evaluation import with_column_once
from starforge.operators.ordering import first_per_group, number_rows, rank_by, rows_before, top_k

__all__ = [
    "dangling_references", "duplicate_values", "rule_counts", "unmatched_references",
    "first_per_group", "number_rows", "rank_by", "rows_before", "top_k", "with_column_once",
]
