"""Delay over time: trends, moving windows, running totals, streaks and anomalies.

Each operator aggregates first (one row per period, or per group and period)
and applies its windows to those rows.  Range frames run over integer day or
month indexes, so a calendar gap stays a gap instead of shifting the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate


def _late_one():
    """1 for a late row, NULL otherwise; ``count`` of it counts late rows."""
    return F.when(F.col("delay_days") > 0, F.lit(1))


def _with_d(df: DataFrame) -> DataFrame:
    return df if "delay_days" in df.columns else df.withColumn("delay_days", dl.delay_days())


def monthly_delay_trend(df: DataFrame, periods: int = 3, by=()) -> DataFrame:
    """Monthly rate, change from the previous calendar month, moving rate over ``periods`` months.

    ``moving_rate`` is summed late / summed total over the month and the
    ``periods - 1`` calendar months before it (a fraction, not a percentage);
    months without rows add nothing.  With ``by`` columns, each group gets
    its own trend.
    """
    keys = list(by)
    per = (_with_d(df).groupBy(*keys, dl.month_start("expected_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("total_orders"), F.count(_late_one()).alias("late_orders"))
           .withColumn("_m", dl.month_index("month"))
           .withColumn("delay_rate", late_rate("late_orders", "total_orders")))
    by_month = Window.partitionBy(*keys).orderBy("_m") if keys else Window.orderBy("_m")
    prev = by_month.rangeBetween(-1, -1)
    span = by_month.rangeBetween(-(periods - 1), 0)
    return per.select(
        *keys, "month", "total_orders", "late_orders", "delay_rate",
        (F.col("delay_rate") - F.first("delay_rate").over(prev)).alias("rate_change"),
        (F.sum("late_orders").over(span) / F.sum("total_orders").over(span)).alias("moving_rate"),
    )


def daily_moving_average(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean of known delays with a row-weighted trailing ``days``-day moving mean."""
    per = (_with_d(df).where(F.col("delay_days").isNotNull())
           .groupBy(F.col("expected_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("delay_days").alias("_sum"))
           .withColumn("_i", dl.day_index("day")))
    span = Window.orderBy("_i").rangeBetween(-(days - 1), 0)
    return per.select(
        "day", "orders", (F.col("_sum") / F.col("orders")).alias("mean_delay"),
        (F.sum("_sum").over(span) / F.sum("orders").over(span)).alias(f"moving_avg_{days}d"),
    )


def cumulative_late_by_month(df: DataFrame, key: str = "carrier") -> DataFrame:
    """Late orders per (group, month) and the running total since the group's first month."""
    per = (_with_d(df).groupBy(key, dl.month_start("expected_date").alias("month"))
           .agg(F.count(_late_one()).alias("late_orders")))
    run = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_late", F.sum("late_orders").over(run))


def monthly_rank_change(df: DataFrame, key: str = "carrier") -> DataFrame:
    """Groups ranked by delay rate each month (1 = lowest rate) and movement since last month.

    ``rank_change`` is last month's rank minus this month's, positive when the
    group improved; NULL when it had no rows in the preceding calendar month.
    """
    per = (_with_d(df).where(F.col(key).isNotNull())
           .groupBy(key, dl.month_start("expected_date").alias("month"))
           .agg(late_rate(F.count(_late_one()), F.count(F.lit(1))).alias("delay_rate"))
           .withColumn("_m", dl.month_index("month")))
    ranked = per.withColumn("rate_rank",
                            F.rank().over(Window.partitionBy("month").orderBy("delay_rate")).cast("int"))
    prev = Window.partitionBy(key).orderBy("_m").rangeBetween(-1, -1)
    return ranked.select(key, "month", "delay_rate", "rate_rank",
                         (F.first("rate_rank").over(prev) - F.col("rate_rank")).cast("int").alias("rank_change"))


def longest_bad_streak(df: DataFrame, key: str = "carrier") -> DataFrame:
    """Per group, the longest run of consecutive promised days on which most orders were late.

    A day is bad when more than half of the group's rows that day are late; a
    day without rows breaks a run.  Runs are found with the gaps-and-islands
    trick: on consecutive bad days, day index minus the running count of bad
    days is constant.  Days that are not bad form an empty run, so groups
    without any bad day still get a row (length 0) from the same single pass.
    """
    days = (_with_d(df).where(F.col(key).isNotNull())
            .groupBy(key, F.col("expected_date").alias("day"))
            .agg((F.count(_late_one()) * 2 > F.count(F.lit(1))).alias("bad")))
    bad_so_far = F.sum(F.col("bad").cast("int")).over(
        Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    island = F.when(F.col("bad"), dl.day_index("day") - bad_so_far)
    runs = (days.withColumn("_g", island).groupBy(key, "_g")
            .agg(F.when(F.col("_g").isNotNull(), F.count(F.lit(1))).otherwise(F.lit(0)).alias("len"),
                 F.min("day").alias("start"), F.max("day").alias("end")))
    ranked = F.struct(F.col("len"), (-dl.day_index("start")).alias("_neg"),
                      F.when(F.col("len") > 0, F.col("start")).alias("start"),
                      F.when(F.col("len") > 0, F.col("end")).alias("end"))
    best = runs.groupBy(key).agg(F.max(ranked).alias("_b"))
    return best.select(
        key,
        F.col("_b.len").cast("int").alias("longest_streak"),
        F.col("_b.start").alias("streak_start"),
        F.col("_b.end").alias("streak_end"),
    )


def month_anomalies(df: DataFrame, key: str = "city", min_months: int = 6,
                    z_limit: float = 2.0) -> DataFrame:
    """Group-months whose mean delay is more than ``z_limit`` sample deviations from the
    group's mean monthly level; groups need ``min_months`` months of data."""
    per = (_with_d(df).where(F.col(key).isNotNull() & F.col("delay_days").isNotNull())
           .groupBy(key, dl.month_start("expected_date").alias("month"))
           .agg(F.avg("delay_days").alias("mean_delay")))
    g = Window.partitionBy(key)
    scored = per.select(
        key, "month", "mean_delay",
        F.count(F.lit(1)).over(g).alias("_n"),
        ((F.col("mean_delay") - F.avg("mean_delay").over(g))
         / F.stddev_samp("mean_delay").over(g)).alias("z_score"),
        F.stddev_samp("mean_delay").over(g).alias("_sd"),
    )
    return (scored.where((F.col("_n") >= min_months) & (F.col("_sd") > 0)
                         & (F.abs("z_score") > z_limit))
            .select(key, "month", "mean_delay", "z_score"))


def compare_periods(df: DataFrame, key: str, base: tuple, current: tuple) -> DataFrame:
    """KPIs for two inclusive date ranges of the promised day side by side, with the change.

    Both ranges are one scan: the date filter reaches the Parquet reader and
    each period is a conditional aggregate in the same ``groupBy``.
    """
    d = F.col("delay_days")
    e = F.col("expected_date")
    in_base = e.between(F.lit(base[0]).cast("date"), F.lit(base[1]).cast("date"))
    in_cur = e.between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date"))
    rows = _with_d(df).where(in_base | in_cur)

    def period(flag, prefix):
        total = F.count(F.when(flag, F.lit(1)))
        late = F.count(F.when(flag & (d > 0), F.lit(1)))
        return [total.alias(f"{prefix}_total"),
                late_rate(late, F.when(total > 0, total)).alias(f"{prefix}_rate"),
                F.avg(F.when(flag & (d > 0), d)).alias(f"{prefix}_avg_late_delay")]

    agg = rows.groupBy(key).agg(*period(in_base, "base"), *period(in_cur, "current"))
    return agg.withColumn("rate_change", F.col("current_rate") - F.col("base_rate"))


def forecast_trend(df: DataFrame, key: str = "city", months=("2025-07-01", "2025-08-01", "2025-09-01")) -> DataFrame:
    """Least-squares line of monthly mean delay per group, evaluated at future ``months``.

    x is months since 1970-01 and each month weighs once.  Groups with fewer
    than two months get a NULL forecast.
    """
    per = (_with_d(df).where(F.col(key).isNotNull() & F.col("delay_days").isNotNull())
           .groupBy(key, dl.month_index("expected_date").alias("x"))
           .agg(F.avg("delay_days").alias("y")))
    fit = per.groupBy(key).agg(
        F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"),
        F.count(F.lit(1)).alias("months_used"))
    targets = F.array(*[F.lit(m).cast("date") for m in months])
    out = fit.select(key, F.explode(targets).alias("month"), "_slope", "_icpt", "months_used")
    forecast = F.col("_icpt") + F.col("_slope") * dl.month_index("month")
    return out.select(key, "month",
                      F.when(F.col("months_used") >= 2, forecast).alias("forecast_delay"),
                      "months_used")


def forecast_backtest(df: DataFrame, key: str = "city") -> DataFrame:
    """Per group, the typical error of the monthly trend line beside that of repeating the last month.

    Each month with at least two earlier ones is forecast from those alone.  The line comes from
    running sums over the earlier months, so nothing is fitted again for each month and a later month
    never changes an earlier forecast.  Months count from the group's first one, which keeps the sums
    small and exact.
    """
    per = (_with_d(df).where(F.col(key).isNotNull() & F.col("delay_days").isNotNull())
           .groupBy(key, dl.month_index("expected_date").alias("_m")).agg(F.avg("delay_days").alias("_y"))
           .withColumn("_x", F.col("_m") - F.min("_m").over(Window.partitionBy(key))))
    earlier = Window.partitionBy(key).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.count(F.lit(1)), "sx": F.sum("_x"), "sy": F.sum("_y"), "sxx": F.sum(F.col("_x") * F.col("_x")),
            "sxy": F.sum(F.col("_x") * F.col("_y")), "last": F.last("_y")}
    known = per.select(key, "_x", "_y", *[total.over(earlier).alias(name) for name, total in sums.items()]).where("n >= 2")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    line = F.col("sy") / F.col("n") + slope * (F.col("_x") - F.col("sx") / F.col("n"))
    return known.groupBy(key).agg(
        F.count(F.lit(1)).alias("months_tested"), F.median(F.abs(line - F.col("_y"))).alias("line_error"),
        F.median(F.abs(F.col("last") - F.col("_y"))).alias("last_error"))


delay_trend = monthly_delay_trend
forecast_delay = forecast_trend
