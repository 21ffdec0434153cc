"""Sale-date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A valid sale date is month/day/year: one- or two-digit month and day (zero padding allowed),
# a four-digit year and nothing else, naming a real calendar day.
SALE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
SALE_DATE_FORMAT = "M/d/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_sale_date(col: Column | str) -> Column:
    """DATE for a valid ``M/d/yyyy`` text, else NULL (never an error).

    Empty, ISO, two-digit-year, space-padded and impossible dates such as ``2/30/2021``
    give NULL: the shape is checked first, then ``try_to_date`` rejects impossible days.
    """
    text = _c(col)
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(text, SALE_DATE_FORMAT))


def day_of_week_from_sunday0(date: Column | str) -> Column:
    """Sunday 0 through Saturday 6."""
    return F.dayofweek(_c(date)) - 1


def is_weekend(date: Column | str) -> Column:
    return F.dayofweek(_c(date)).isin(1, 7)


def day_name(date: Column | str) -> Column:
    """Full English day name, unpadded ('Wednesday')."""
    return F.date_format(_c(date), "EEEE")


def month_name(date: Column | str) -> Column:
    """Full English month name, unpadded ('September')."""
    return F.date_format(_c(date), "MMMM")
