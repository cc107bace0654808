"""Summary metrics and per-group means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import finish_kpis, kpi_aggregates, late_rate
from ontime.functions.numbers import rate_label


def _delay_col(df: DataFrame, delay: str):
    return F.col(delay) if delay in df.columns else dl.delay_days()


def delivery_summary(df: DataFrame, delay: str = "delay_days") -> DataFrame:
    """One row: total, delayed, on-time counts, delay rate and its ``74.1%`` label.

    A single global aggregate, so the orders are scanned once.  Empty input
    gives zero counts and a NULL rate.
    """
    d = _delay_col(df, delay)
    agg = df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(d > 0, F.lit(1))).alias("delayed_orders"),
    )
    return agg.select(
        "total_orders",
        "delayed_orders",
        (F.col("total_orders") - F.col("delayed_orders")).alias("on_time_orders"),
        late_rate("delayed_orders", "total_orders").alias("delay_rate"),
    ).withColumn("rate_label", rate_label("delay_rate"))


def average_delay(df: DataFrame, by="city", delay: str = "delay_days",
                  count_name: str | None = None) -> DataFrame:
    """Mean delay per group over late rows only; groups without a late row are absent.

    ``by`` is one column name or a list; NULL keys form their own group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    d = _delay_col(df, delay)
    late = df.select(*keys, d.alias("_d")).where(F.col("_d") > 0)
    aggs = [F.avg("_d").alias("avg_delay")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return late.groupBy(*keys).agg(*aggs)


def kpis_by(df: DataFrame, keys: list[str], delay: str = "delay_days") -> DataFrame:
    """The standard KPI columns per group of the named ``keys`` columns."""
    d = _delay_col(df, delay)
    agg = df.groupBy(*keys).agg(*kpi_aggregates(d))
    return finish_kpis(agg, keys)
