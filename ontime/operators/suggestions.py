"""Carrier suggestions for open orders, from how often carriers were late on comparable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate
from ontime.functions.text import carrier_key
from ontime.operators.partners import partner_intervals

LIKE = ["region", "priority"]


def suggest_carriers(orders: DataFrame, partners: DataFrame, least_orders: int = 30) -> DataFrame:
    """For every undelivered order, the carrier that was late least often on comparable orders.

    Comparable are delivered orders of the same region and priority.  A carrier needs ``least_orders``
    of them, and a partner record valid on the promised day that serves the region.  Ties go to the
    first name.  The suggestion is NULL where no carrier qualifies or region or priority are unknown.

    The choice is made once per region, priority and promised day, not per order, so open orders meet
    a small table and are never multiplied.
    """
    history = (
        orders.where(F.col("delivery_date").isNotNull() & F.col("carrier").isNotNull())
        .groupBy(*LIKE, carrier_key("carrier").alias("_ckey"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(dl.delay_days() > 0, F.lit(1))).alias("_late"))
        .where(F.col("_n") >= least_orders)
        .select(*LIKE, "_ckey", late_rate("_late", "_n").alias("late_rate"))
    )
    serving = partner_intervals(partners).select(
        "_ckey", F.col("carrier").alias("suggested_carrier"), "valid_from", "_valid_to",
        F.explode("service_regions").alias("region"))
    waiting = orders.where(F.col("delivery_date").isNull()).select("order_id", *LIKE, "expected_date")
    valid = (F.col("valid_from") <= F.col("expected_date")) & (
        F.col("_valid_to").isNull() | (F.col("expected_date") < F.col("_valid_to")))
    best = (
        waiting.select(*LIKE, "expected_date").distinct()
        .join(history.join(serving, ["_ckey", "region"]), LIKE).where(valid)
        .groupBy(*LIKE, "expected_date").agg(F.min(F.struct("late_rate", "suggested_carrier")).alias("_best"))
    )
    return waiting.join(best, [*LIKE, "expected_date"], "left").select(
        "order_id", *LIKE, "expected_date", "_best.suggested_carrier", "_best.late_rate")
