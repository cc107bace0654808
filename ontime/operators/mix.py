"""Delay rates that take the mix of orders into account: fair carrier comparison, and why a rate changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate

CLASS = ("region", "priority", "order_type")
ATTRIBUTES = ("region", "carrier", "priority", "order_type")


def _late():
    return F.when(dl.delay_days() > 0, F.lit(1))


def rates_for_equal_mix(df: DataFrame, key: str = "carrier", mix=CLASS) -> DataFrame:
    """Per group, its late orders beside the number expected for its own mix of orders.

    Each delivered order is expected to be late as often as all orders of its class (a combination of
    the ``mix`` columns, NULL a value).  ``late_ratio`` above 1 means later than the mix explains;
    ``adjusted_rate`` is that ratio times the rate of all orders.  Only class totals are compared, so
    orders are read once and reduced before anything else.
    """
    cells = (df.where(F.col(key).isNotNull() & F.col("delivery_date").isNotNull()).groupBy(key, *mix)
             .agg(F.count(F.lit(1)).alias("orders"), F.count(_late()).alias("late_orders")))
    same = Window.partitionBy(*mix)
    share = F.sum("late_orders").over(same) / F.sum("orders").over(same)
    per = cells.withColumn("_expected", F.col("orders") * share).groupBy(key).agg(
        F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"), F.sum("_expected").alias("expected_late"))
    overall = cells.agg(late_rate(F.sum("late_orders"), F.sum("orders"))).scalar()
    return (per.withColumn("late_ratio", F.try_divide(F.col("late_orders").cast("double"), "expected_late"))
            .withColumn("adjusted_rate", F.col("late_ratio") * overall))


def rate_change_causes(df: DataFrame, base: tuple, current: tuple, attributes=ATTRIBUTES) -> DataFrame:
    """Split the change of the delay rate between two periods by attribute value.

    ``rate_effect`` is what a value's own rate added, ``mix_effect`` what its growing or shrinking share
    added; per attribute they sum to the change of the overall rate.  Periods are inclusive ranges of
    the promised day, and only delivered orders count.  There are no rows when a period has no orders.
    """
    inside = [F.col("expected_date").between(*(F.lit(day).cast("date") for day in period)) for period in (base, current)]
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    rows = (df.where(F.col("delivery_date").isNotNull() & (inside[0] | inside[1]))
            .select(F.inline(pairs), *[flag.alias(name) for flag, name in zip(inside, ("_b", "_c"), strict=True)], _late().alias("_late")))
    per = rows.groupBy("attribute", "value").agg(
        *[F.count(F.when(F.col(p), F.lit(1))).alias(f"{p}_n") for p in ("_b", "_c")],
        *[F.count(F.when(F.col(p), F.col("_late"))).alias(f"{p}_late") for p in ("_b", "_c")])
    whole = Window.partitionBy("attribute")  # each attribute's values add up to all orders
    for name, p in (("base", "_b"), ("current", "_c")):
        per = (per.withColumn(f"{p}_all", F.sum(f"{p}_n").over(whole))
               .withColumn(f"{p}_overall", late_rate(F.sum(f"{p}_late").over(whole), f"{p}_all"))
               .withColumn(f"{name}_share", late_rate(f"{p}_n", f"{p}_all"))
               .withColumn(f"{name}_rate", late_rate(f"{p}_late", f"{p}_n")))
    before, after = F.coalesce("base_rate", "current_rate"), F.coalesce("current_rate", "base_rate")
    shares = (F.col("base_share") + F.col("current_share")) / 2
    typical = (F.col("_b_overall") + F.col("_c_overall")) / 2
    return per.where("_b_all > 0 AND _c_all > 0").select(
        "attribute", "value", "base_share", "current_share", "base_rate", "current_rate",
        (shares / 100 * (after - before)).alias("rate_effect"),
        ((F.col("current_share") - F.col("base_share")) / 100 * ((before + after) / 2 - typical)).alias("mix_effect"))
