"""Delay arithmetic as Spark Column expressions.

A delay is the signed number of calendar days between the promised day and
the actual delivery day: positive when late, zero on the day, negative when
early and NULL while either date is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions._cols import as_col

MICROS_PER_DAY = 86_400_000_000


def delay_days(delivered="delivery_date", expected="expected_date") -> Column:
    """Signed calendar days from ``expected`` to ``delivered`` (INT)."""
    return F.datediff(F.to_date(as_col(delivered)), F.to_date(as_col(expected)))


def is_late(delay="delay_days", threshold=0) -> Column:
    """True when the delay exceeds ``threshold`` days; NULL for an unknown delay.

    ``threshold`` may be a number or a Column, so a per-row limit works too.
    """
    limit = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return as_col(delay) > limit


def severity(delay="delay_days", severe_after=3) -> Column:
    """``low`` when not late, ``moderate`` up to ``severe_after`` days, ``high`` beyond."""
    d = as_col(delay)
    return (
        F.when(d <= 0, F.lit("low"))
        .when(d <= F.lit(severe_after), F.lit("moderate"))
        .when(d > F.lit(severe_after), F.lit("high"))
    )


def delay_class(delay="delay_days") -> Column:
    """``positive`` when late, ``zero`` otherwise (early included), NULL when unknown."""
    d = as_col(delay)
    return F.when(d > 0, F.lit("positive")).when(d <= 0, F.lit("zero"))


def delay_label(delay="delay_days") -> Column:
    """Signed text of a delay: ``+3``, ``0``, ``-2``; NULL when unknown."""
    d = as_col(delay)
    return F.when(d > 0, F.concat(F.lit("+"), d.cast("string"))).otherwise(d.cast("string"))


def utc_date(ts="recorded_at") -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(day="expected_date") -> Column:
    """First day of the calendar month (DATE)."""
    return F.trunc(as_col(day), "month")


def month_index(day="expected_date") -> Column:
    """Months since 1970-01 as an integer, so calendar gaps stay gaps in range frames."""
    c = as_col(day)
    return (F.year(c) - 1970) * 12 + F.month(c) - 1


def day_index(day="expected_date") -> Column:
    """Days since 1970-01-01 as an integer."""
    return F.unix_date(as_col(day))
