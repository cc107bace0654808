"""Per-order delay operators: derive, filter, flag, classify and format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl


def with_delay(df: DataFrame, delivered: str = "delivery_date", expected: str = "expected_date",
               name: str = "delay_days") -> DataFrame:
    """Add the signed delay in calendar days; every input column passes through."""
    return df.withColumn(name, dl.delay_days(delivered, expected))


def delayed_orders(df: DataFrame, delay: str = "delay_days") -> DataFrame:
    """Keep rows delivered strictly after the promised day (early, exact and unknown drop out)."""
    if delay not in df.columns:
        df = with_delay(df, name=delay)
    return df.where(F.col(delay) > 0)


def detect_delays(df: DataFrame, threshold=0, delay: str = "delay_days",
                  name: str = "is_delayed") -> DataFrame:
    """Flag rows whose delay exceeds ``threshold`` (a number or a per-row Column)."""
    if delay not in df.columns:
        df = with_delay(df, name=delay)
    return df.withColumn(name, dl.is_late(delay, threshold))


def with_severity(df: DataFrame, severe_after: int = 3, delay: str = "delay_days",
                  name: str = "severity") -> DataFrame:
    """Add ``low`` / ``moderate`` / ``high`` severity; NULL when the delay is unknown."""
    if delay not in df.columns:
        df = with_delay(df, name=delay)
    return df.withColumn(name, dl.severity(delay, severe_after))


def order_details(df: DataFrame) -> DataFrame:
    """Report rows: id, city, ISO date text, signed delay, delay class and label."""
    d = dl.delay_days()
    return df.select(
        "order_id",
        "city",
        F.date_format("expected_date", "yyyy-MM-dd").alias("expected_date"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"),
        d.alias("delay_days"),
    ).select(
        "*",
        dl.delay_class("delay_days").alias("delay_class"),
        dl.delay_label("delay_days").alias("delay_label"),
    )


def order_listing(df: DataFrame) -> DataFrame:
    """Every stored order as plain text, exactly as stored, dates as ISO text."""
    return df.select(
        "order_id",
        "city",
        F.date_format("expected_date", "yyyy-MM-dd").alias("expected_date"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"),
    )
