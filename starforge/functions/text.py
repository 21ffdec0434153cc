"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL, no trimming.

    ``concat`` propagates NULL, unlike ``concat_ws`` which would skip the missing part.
    """
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l_)
