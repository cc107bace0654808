"""Root-cause analysis of late orders by delay reason code.

Reason codes are normalised (outer white space removed, upper-cased) and
aggregated per code first; the small table of known codes is joined to the
aggregated rows, so the order table itself is never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.text import reason_key


def _late(df: DataFrame) -> DataFrame:
    d = df if "delay_days" in df.columns else df.withColumn("delay_days", dl.delay_days())
    return d.where(F.col("delay_days") > 0)


def cause_pareto(df: DataFrame, reason=None) -> DataFrame:
    """Per reason: late orders, days late, share and cumulative share of days late.

    ``reason`` is a Column or rule expression; by default the stored code,
    trimmed and upper-cased.  The cumulative share runs in order of days late
    descending, then reason ascending with NULL last, and ends at 100.
    """
    why = reason if reason is not None else reason_key("delay_reason")
    per = (_late(df).groupBy(why.alias("reason"))
           .agg(F.count(F.lit(1)).alias("late_orders"), F.sum("delay_days").alias("late_days")))
    whole = Window.partitionBy()
    share = F.col("late_days") / F.sum("late_days").over(whole) * F.lit(100.0)
    order = Window.orderBy(F.col("late_days").desc(), F.col("reason").asc_nulls_last())
    with_share = per.withColumn("share", share)
    return with_share.withColumn(
        "cumulative_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _by_code(df: DataFrame, keys: list[str]) -> DataFrame:
    return (_late(df).groupBy(*keys, reason_key("delay_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("late_orders"), F.sum("delay_days").alias("late_days")))


def category_breakdown(df: DataFrame, reasons: DataFrame, key: str = "carrier") -> DataFrame:
    """Per group and cause category: late orders, days late and share of the group's late orders.

    Codes that match no known reason, and missing codes, fall in ``unknown``.
    """
    codes = reasons.select(F.col("reason_code").alias("reason"), "category")
    per = _by_code(df, [key]).join(codes, "reason", "left")
    cat = (per.groupBy(key, F.coalesce("category", F.lit("unknown")).alias("category"))
           .agg(F.sum("late_orders").alias("late_orders"), F.sum("late_days").alias("late_days")))
    share = F.col("late_orders") / F.sum("late_orders").over(Window.partitionBy(key)) * F.lit(100.0)
    return cat.withColumn("share", share)


def top_reasons(df: DataFrame, reasons: DataFrame, key: str = "region", k: int = 3) -> DataFrame:
    """The ``k`` most frequent known reason codes among late orders per group."""
    codes = reasons.select(F.col("reason_code").alias("reason"))
    per = _by_code(df, [key]).join(codes, "reason", "left_semi")
    w = Window.partitionBy(key).orderBy(F.col("late_orders").desc(), F.col("reason").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int").alias("rank"), "reason", "late_orders"))


def unknown_codes(df: DataFrame, reasons: DataFrame) -> DataFrame:
    """Normalised reason codes that match no known code, with how many records carry each."""
    per = (df.where(F.col("delay_reason").isNotNull())
           .groupBy(reason_key("delay_reason").alias("reason"))
           .agg(F.count(F.lit(1)).alias("records")))
    codes = reasons.select(F.col("reason_code").alias("reason"))
    return per.join(codes, "reason", "left_anti")


def reason_coverage(df: DataFrame, reasons: DataFrame, key: str = "carrier") -> DataFrame:
    """How well late orders carry a cause code, per group.

    Per group: late orders, those whose normalised code is a known cause,
    those with a code that matches none (the empty text included) and those
    with no code, and the covered share in percent.
    """
    codes = reasons.select(F.col("reason_code").alias("reason"), F.lit(True).alias("_known"))
    per = _by_code(df, [key]).join(codes, "reason", "left")
    agg = per.groupBy(key).agg(
        F.sum("late_orders").alias("late_orders"),
        F.sum(F.when(F.col("_known"), F.col("late_orders")).otherwise(0)).alias("known_code"),
        F.sum(F.when(F.col("reason").isNotNull() & F.col("_known").isNull(), F.col("late_orders"))
              .otherwise(0)).alias("unknown_code"),
        F.sum(F.when(F.col("reason").isNull(), F.col("late_orders")).otherwise(0)).alias("missing_code"))
    return agg.withColumn("coverage", F.col("known_code") / F.col("late_orders") * F.lit(100.0))


def recurring_causes(df: DataFrame, key: str = "zone") -> DataFrame:
    """Runs of two or more consecutive weeks in which a group has late orders with the same cause code.

    Weeks start on Monday and follow the promised date.  Rows without a group or a code are left out.
    """
    per = (_late(df).withColumn("reason", reason_key("delay_reason"))
           .where(F.col(key).isNotNull() & (F.col("reason") != ""))
           .groupBy(key, "reason", F.trunc("expected_date", "week").alias("week"))
           .agg(F.count(F.lit(1)).alias("late_orders")))
    nth = F.row_number().over(Window.partitionBy(key, "reason").orderBy("week"))
    # Going back as many weeks as its number leads every week of a run to the same date.
    return (per.withColumn("_run", F.date_sub("week", nth * 7)).groupBy(key, "reason", "_run")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                 F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("late_orders").alias("late_orders"))
            .where("weeks >= 2").drop("_run"))


delay_causes = cause_pareto
