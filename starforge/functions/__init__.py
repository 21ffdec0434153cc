"""Column expressions used across the warehouse: all built-in Spark functions, no Python UDFs."""

from starforge.functions.dates import (
    SALE_DATE_PATTERN,
    day_name,
    day_of_week_from_sunday0,
    is_weekend,
    month_name,
    parse_sale_date,
)
from starforge.functions.numbers import (
    decimal_from_text,
    format_money,
    int_from_text,
    is_decimal_text,
    is_int_text,
    mean_half_up,
)
from starforge.functions.text import full_name

__all__ = [
    "SALE_DATE_PATTERN", "day_name", "day_of_week_from_sunday0", "is_weekend", "month_name",
    "parse_sale_date", "decimal_from_text", "format_money", "int_from_text", "is_decimal_text",
    "is_int_text", "mean_half_up", "full_name",
]
