"""Text normalisation for grouping keys and entered fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.functions._cols import as_col

# Leading or trailing runs of Unicode white space (spaces, tabs, line breaks,
# no-break spaces).  \z anchors at the very end, unlike $.
OUTER_WHITESPACE = r"(?U)^\s+|\s+\z"


def strip_outer(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Spark's ``trim`` only removes the ASCII space, so tabs, newlines and
    no-break spaces would survive it.
    """
    return F.regexp_replace(as_col(c), OUTER_WHITESPACE, "")


def _city_key_value(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def _city_key_udf(s: pd.Series) -> pd.Series:
    return s.map(_city_key_value, na_action="ignore")


def city_key(c="city") -> Column:
    """City grouping key that ignores case, spacing and accent encoding.

    NFC form, lower case, outer white space removed and inner runs collapsed
    to one space.  Spark has no Unicode normalisation function, so this is an
    Arrow-batched pandas UDF; operators apply it after aggregating by the raw
    text, so it runs once per distinct spelling rather than once per row.
    """
    return _city_key_udf(as_col(c))


def carrier_key(c="carrier") -> Column:
    """Carrier matching key: lower case, outer white space removed."""
    return F.lower(strip_outer(c))


def reason_key(c="delay_reason") -> Column:
    """Reason code as entered, with outer white space removed and upper-cased."""
    return F.upper(strip_outer(c))
