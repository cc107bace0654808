"""Lasting changes of the late share: the week from which a group runs later or better than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl


def delay_shifts(df: DataFrame, key: str = "city", least_rows: int = 30, least_score: float = 10.0) -> DataFrame:
    """Per group whose share of late orders changed lastingly, the week in which the change began.

    A group is split at each of its weeks (by promised day, from Monday) into the orders before and
    from then on, ``least_rows`` or more on both sides.  The score is the chi-squared statistic of the
    two late shares; the split with the highest one counts (ties: the earliest), if it reaches
    ``least_score``.  Only delivered orders of a known group count.

    Orders are reduced to one row per group and week first, so the running totals are short even for
    a group that holds most orders.
    """
    weekly = (df.where(F.col(key).isNotNull() & F.col("delivery_date").isNotNull())
              .groupBy(key, F.trunc("expected_date", "week").alias("shift_week"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(dl.delay_days() > 0, F.lit(1))).alias("_late")))
    whole = Window.partitionBy(key)
    so_far = whole.orderBy("shift_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = weekly.select(
        key, "shift_week",
        *[(F.sum(c).over(so_far) - F.col(c)).cast("double").alias(f"{c}_before") for c in ("_n", "_late")],
        *[F.sum(c).over(whole).cast("double").alias(f"{c}_all") for c in ("_n", "_late")])
    before, total, late = F.col("_n_before"), F.col("_n_all"), F.col("_late_all")
    after = total - before
    change = late * before - F.col("_late_before") * total  # whole numbers, so mirrored splits tie exactly
    scored = splits.where((before >= least_rows) & (after >= least_rows)).select(
        key, "shift_week", (F.col("_late_before") / before * 100).alias("rate_before"),
        ((late - F.col("_late_before")) / after * 100).alias("rate_after"),
        F.coalesce(F.try_divide(total * change * change, before * after * late * (total - late)), F.lit(0.0)).alias("score"))
    best = F.max(F.struct("score", (-dl.day_index("shift_week")).alias("_early"), "shift_week", "rate_before", "rate_after"))
    return (scored.where(F.col("score") >= least_score).groupBy(key).agg(best.alias("_b"))
            .select(key, *[f"_b.{c}" for c in ("shift_week", "rate_before", "rate_after", "score")]))
