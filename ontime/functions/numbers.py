"""Rounding and number labels that agree with Python's formatting.

``round`` in Spark rounds half up on the decimal text, so 2.125 gives 2.13,
whereas Python rounds the exact binary value with ties to even and prints
2.12.  ``format_number`` with an explicit pattern uses the same rule as
Python, so results go through it and back to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions._cols import as_col


def _pattern(decimals: int) -> str:
    return "0." + "0" * decimals if decimals > 0 else "0"


def _fixed(c, decimals: int) -> Column:
    return F.call_function("format_number", as_col(c), F.lit(_pattern(decimals)))


def round_half_even(c, decimals: int = 2) -> Column:
    """Round as Python's ``round(x, decimals)`` does; NULL stays NULL."""
    return _fixed(c, decimals).cast("double")


def round_delay(mean="avg_delay") -> Column:
    """A mean delay rounded to two decimals as Python rounds it."""
    return round_half_even(mean, 2)


def rate_label(rate="delay_rate", decimals: int = 1) -> Column:
    """Rate text with a percent sign, such as ``74.1%``; NULL stays NULL."""
    return F.concat(_fixed(rate, decimals), F.lit("%"))


def delay_text(mean="avg_delay") -> Column:
    """Caption of a two-decimal mean: ``4.75 days``, ``3.5 days``, ``5.0 days``.

    The text is the shortest decimal that reads back as the rounded value,
    keeping one decimal for whole numbers, as Python prints floats.
    """
    two = _fixed(mean, 2)
    short = F.regexp_replace(F.regexp_replace(two, "0+$", ""), r"\.$", ".0")
    return F.concat(short, F.lit(" days"))
