"""Deliveries beside their shipment updates: where late orders lose time, and promised time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate

ORDER = ["order_id", "order_date"]


def latest_updates(updates: DataFrame, columns: list[str]) -> DataFrame:
    """Per order, the given columns of its latest update (ties: the largest id).

    The aggregate keeps one candidate per order in each task, so repeated updates are reduced before
    they are shuffled, and a later join never multiplies deliveries.
    """
    best = updates.groupBy(*ORDER).agg(F.max(F.struct("updated_at", "update_id", *columns)).alias("_u"))
    return best.select(*ORDER, *[F.col(f"_u.{c}").alias(c) for c in columns])


def delay_by_stage(deliveries: DataFrame, updates: DataFrame, key: str = "carrier") -> DataFrame:
    """Per group, days late split into the depot's late hand-over and the transit after it.

    Orders without an update or a hand-over day count as late but are not split.  Late rows are added
    up per order first, so repeats of one order are joined once.
    """
    late = (deliveries.withColumn("_d", dl.delay_days()).where("_d > 0").groupBy(key, *ORDER)
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_d").alias("_days")))
    stages = latest_updates(updates, ["handover_due", "handed_over"])
    depot = F.datediff("handed_over", "handover_due") * F.col("_rows")
    per = late.join(stages, ORDER, "left").select(key, "_rows", "_days", depot.alias("_depot"))
    split = F.col("_depot").isNotNull()
    return per.groupBy(key).agg(
        F.sum("_rows").alias("late_orders"), F.sum(F.when(split, F.col("_rows")).otherwise(0)).alias("split_orders"),
        F.sum(F.coalesce("_depot", F.lit(0))).alias("depot_days"),
        F.sum(F.when(split, F.col("_days") - F.col("_depot")).otherwise(0)).alias("transit_days"))


def window_hit_rate(deliveries: DataFrame, updates: DataFrame, key: str = "carrier") -> DataFrame:
    """Per group and hour at which the promised window starts, the share of deliveries made inside it.

    The window is that of the order's latest update.  Both ends belong to it, and the day matters as
    well as the hour.  Windows lacking an end, or ending before they start, do not count.
    """
    delivered = (deliveries.where(F.col("delivered_at").isNotNull()).groupBy(key, *ORDER, "delivered_at")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    windows = latest_updates(updates, ["window_start", "window_end"]).where("window_start <= window_end")
    inside = F.col("delivered_at").between(F.col("window_start"), F.col("window_end"))
    per = delivered.join(windows, ORDER).groupBy(key, F.hour("window_start").alias("hour")).agg(
        F.sum("_rows").alias("deliveries"), F.sum(F.when(inside, F.col("_rows")).otherwise(0)).alias("hits"))
    return per.withColumn("hit_rate", late_rate("hits", "deliveries"))
