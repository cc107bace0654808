"""Strict parsing of entered dates.

An entered date is valid when, after removing outer white space, it is four
digits, a hyphen, one or two digits, a hyphen and one or two digits - nothing
more - and names a real calendar date with a year of at least 1.  Spark's
lenient casts accept ``2024`` or ``2024-01``, and its pattern parser accepts
year 0000 and three-digit months, so the shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions._cols import as_col
from ontime.functions.text import strip_outer

DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _shape_ok(t: Column) -> Column:
    return t.rlike(DATE_SHAPE)


def parse_strict_date(c, trimmed: bool = False) -> Column:
    """Parsed DATE of an entered field, or NULL when it is not a valid date."""
    t = as_col(c) if trimmed else strip_outer(c)
    parsed = F.try_to_date(t, "yyyy-M-d")
    return F.when(_shape_ok(t) & (F.year(parsed) >= 1), parsed)


def date_reject_reason(c, name: str, trimmed: bool = False) -> Column:
    """Why an entered date is refused, or NULL when it is valid."""
    t = as_col(c) if trimmed else strip_outer(c)
    parsed = F.try_to_date(t, "yyyy-M-d")
    return (
        F.when(t.isNull() | (t == ""), F.lit(f"{name} missing"))
        .when(~_shape_ok(t), F.lit(f"{name} not YYYY-MM-DD"))
        .when(parsed.isNull() | (F.year(parsed) < 1), F.lit(f"{name} not a calendar date"))
    )
