"""Declared schemas for orders in their entered, stored and CSV forms."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_FIELDS = ["order_id", "city", "expected_date", "delivery_date"]

# Orders as typed in: every field is text until validated.
RAW_ORDER_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ORDER_FIELDS])

# Orders as stored after validation.
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("expected_date", T.DateType(), True),
    T.StructField("delivery_date", T.DateType(), True),
])

CORRUPT_COLUMN = "_corrupt_record"

# CSV landing files read as text, with a column that receives malformed lines.
ORDER_CSV_SCHEMA = T.StructType(
    RAW_ORDER_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
