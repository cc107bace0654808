"""Orders that are still open: the daily backlog, and how long deliveries take when some are outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.quality import dedupe_projected


def daily_backlog(df: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of every calendar day from the first to the last order date.

    Records equal in all columns but ``recorded_at`` count once.  A record is open from its order date
    until the day before its delivery, and overdue from the day after its promised date on.  Each one
    adds an opening and a closing event; their running sums over the days give the backlog, so no
    record meets the days that it was open for.
    """
    records = dedupe_projected(df, ["order_date", "expected_date", "delivery_date"])
    overdue_from = F.greatest("order_date", F.date_add("expected_date", 1))

    def event(when, day, opened, overdue):
        return F.when(when, F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue")))

    closed = F.col("delivery_date")
    is_open, is_overdue = (closed.isNull() | (closed > day) for day in (F.col("order_date"), overdue_from))
    events = F.array(event(is_open, F.col("order_date"), 1, 0), event(is_open & closed.isNotNull(), closed, -1, 0),
                     event(is_overdue, overdue_from, 0, 1), event(is_overdue & closed.isNotNull(), closed, 0, -1))
    changes = (records.select(F.inline(F.array_compact(events)))
               .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue")))
    calendar = df.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    days = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day: a size that does not grow with the orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).alias("overdue_orders"))


def delivery_curve(df: DataFrame, as_of: str, key: str = "priority") -> DataFrame:
    """The share of a group's orders still undelivered after each number of days (Kaplan-Meier estimate).

    Orders open on ``as_of`` count for as long as they have been watched; leaving them out would make
    deliveries look faster than they are.  Orders placed after ``as_of`` or delivered before they were
    placed are left out.  One row per group and number of days after which an order was delivered.
    """
    ref = F.lit(as_of).cast("date")
    delivered = F.col("delivery_date") <= ref
    days = F.datediff(F.when(delivered, F.col("delivery_date")).otherwise(ref), "order_date")
    per = (df.where((F.col("order_date") <= ref) & (F.col("delivery_date").isNull() | (F.col("delivery_date") >= F.col("order_date"))))
           .groupBy(key, days.alias("days")).agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(delivered, F.lit(1))).alias("delivered")))
    group = Window.partitionBy(key).orderBy("days")
    at_risk = per.withColumn("at_risk", F.sum("_rows").over(group.rowsBetween(0, Window.unboundedFollowing)))
    stays = 1 - F.col("delivered") / F.col("at_risk")
    return (at_risk.withColumn("open_rate", 100 * F.product(stays).over(group.rowsBetween(Window.unboundedPreceding, 0)))
            .where("delivered > 0").select(key, "days", "at_risk", "delivered", "open_rate"))
