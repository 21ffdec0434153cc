"""Strict conversion of numeric text, exact decimal means and money formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Integer text: optional sign and ASCII digits, nothing else.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_int_text(col: Column | str) -> Column:
    """True when the text is an integer that fits 32 bits; NULL text gives NULL."""
    text = _c(col)
    return text.rlike(INT_TEXT_PATTERN) & text.try_cast("int").isNotNull()


def int_from_text(col: Column | str) -> Column:
    """32-bit integer from integer text; NULL when absent, empty or not an integer."""
    text = _c(col)
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


def is_decimal_text(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """True when the text is a plain decimal number that fits DECIMAL(precision, scale)."""
    text = _c(col)
    return text.rlike(DECIMAL_TEXT_PATTERN) & text.try_cast(f"decimal({precision},{scale})").isNotNull()


def decimal_from_text(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """DECIMAL from plain decimal text, rounded half up ('1.005' gives 1.01); NULL otherwise."""
    text = _c(col)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def mean_half_up(total: Column | str, count: Column | str, precision: int = 14, scale: int = 6) -> Column:
    """Exact decimal mean ``total / count`` rounded half up; NULL when count is 0 or NULL.

    Used when a mean is re-assembled from partial sums and counts, so that it equals the
    decimal ``avg`` over the underlying rows.
    """
    t, n = _c(total), _c(count)
    quotient = t / n.cast("decimal(20,0)")
    return F.when(n > 0, quotient.cast(f"decimal({precision},{scale})"))


def format_money(col: Column | str) -> Column:
    """Money as text with comma thousands separators and two decimals ('-1,234,567.80')."""
    return F.format_number(_c(col), 2)
