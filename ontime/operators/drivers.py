"""Combinations of order attributes that run late more often than any of their parts explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate

ATTRIBUTES = ("region", "carrier", "priority", "order_type")


def combination_counts(df: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Orders and late orders of every combination of attribute values among delivered orders.

    ``_fixed`` has one bit per attribute that a combination fixes; the others are NULL, and 0 is the
    row of all orders.  Rows lacking a fixed value do not count for it.  Orders are read and reduced
    to one row per full combination first, so only those rows are multiplied.
    """
    cells = df.where(F.col("delivery_date").isNotNull()).groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(dl.delay_days() > 0, F.lit(1))).alias("late_orders"))
    subsets = []
    for fixed in range(1 << len(attributes)):
        inside = [a for i, a in enumerate(attributes) if fixed >> i & 1]
        values = [F.col(a) if a in inside else F.lit(None).cast("string").alias(a) for a in attributes]
        subset = F.struct(F.lit(fixed).alias("_fixed"), *values)
        for a in inside:
            subset = F.when(F.col(a).isNotNull(), subset)
        subsets.append(subset)
    return (cells.select(F.explode(F.array_compact(F.array(*subsets))).alias("_c"), "orders", "late_orders")
            .groupBy(*[F.col(f"_c.{c}").alias(c) for c in ("_fixed", *attributes)])
            .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders")))


def driver_combinations(df: DataFrame, attributes=ATTRIBUTES, min_percent: int = 1) -> DataFrame:
    """Frequent combinations whose delay rate is above that of every combination with one attribute less.

    A combination is frequent if at least ``min_percent`` percent of the delivered orders have it; at
    most ``100 / min_percent`` values of each subset of attributes are, so the rows left to compare
    stay few at any size.  Single attributes are compared with the rate of all orders, as is ``lift``.
    Every part of a frequent combination is frequent too, so none is missing from the comparison.
    """
    counts = combination_counts(df, attributes)
    everything = counts.where("_fixed = 0")
    frequent = (counts.where(F.col("orders") * 100 >= min_percent * everything.select("orders").scalar())
                .withColumn("delay_rate", late_rate("late_orders", "orders")))
    parts = F.array(*[
        F.when(F.col("_fixed").bitwiseAND(F.lit(1 << i)) > 0, F.struct(
            F.col("_fixed").bitwiseXOR(F.lit(1 << i)).alias("_fixed"),
            *[(F.lit(None).cast("string") if other == a else F.col(other)).alias(other) for other in attributes]))
        for i, a in enumerate(attributes)])
    key = ["_fixed", *attributes]
    part = frequent.select(F.struct(*key).alias("_part"), F.col("delay_rate").alias("_part_rate"))
    return (frequent.select("*", F.explode(F.array_compact(parts)).alias("_part")).join(part, "_part")
            .groupBy(*key, "orders", "late_orders", "delay_rate").agg(F.max("_part_rate").alias("_highest"))
            .where("delay_rate > _highest")
            .select(*attributes, "orders", "late_orders", "delay_rate",
                    (F.col("delay_rate") / everything.select(late_rate("late_orders", "orders")).scalar()).alias("lift")))
