"""One growing order store: monthly loads, each stored once, with a log of what was loaded.

The store has two folders.  ``orders/commit=<id>/load_month=<day>`` holds the typed orders of the
loads that one call added; ``log/commit=<id>`` holds one row per load and is written last.  Only
commits whose log was finished count, so what a stopped call left behind is never read, and the
next call stores its months again.  Nothing that was stored is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate
from ontime.sources.entries import accepted_orders, validate_entries
from ontime.sources.sinks import finished_folders, write_table

LOG_COLUMNS = "load_month date, added_orders long, late_orders long"
ORDER_COLUMNS = "order_id string, city string, expected_date date, delivery_date date, load_month date"


def _commits(spark: SparkSession, store: str) -> list[str]:
    """The ids of the finished commits, one per call that added a load."""
    return [name.removeprefix("commit=") for name in finished_folders(spark, f"{store}/log")]


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored load: its month, the orders it added and how many of them were late."""
    commits = _commits(spark, store)
    if not commits:
        return spark.createDataFrame([], LOG_COLUMNS)
    return spark.read.schema(LOG_COLUMNS).parquet(*[f"{store}/log/commit={c}" for c in commits])


def read_orders(spark: SparkSession, store: str) -> DataFrame:
    """All orders of the store, with the month of their load."""
    commits = _commits(spark, store)
    if not commits:
        return spark.createDataFrame([], ORDER_COLUMNS)
    stored = spark.read.schema(f"{ORDER_COLUMNS}, commit string").parquet(f"{store}/orders")
    return stored.where(F.col("commit").isin(commits)).drop("commit")


def month_of_load(arrived: str = "arrived_at") -> Column:
    """The UTC calendar month in which a line arrived, as its first day."""
    return dl.month_start(dl.utc_date(arrived))


def add_monthly_loads(raw: DataFrame, store: str) -> DataFrame:
    """Add the accepted lines of every month that the store does not have yet; return its log.

    A load is all lines of ``raw`` that arrived in one month, so a month should be complete before it
    is loaded.  All new months are read and written in one pass and become visible together.
    """
    spark, store = raw.sparkSession, store.rstrip("/")
    # One row per calendar month, so this list stays small.
    known = [row[0] for row in load_log(spark, store).select("load_month").collect()]
    new = raw.withColumn("load_month", month_of_load()).where(~F.col("load_month").isin(known))
    if new.isEmpty():
        return load_log(spark, store)
    commit = f"commit={uuid.uuid4().hex}"
    orders = accepted_orders(validate_entries(new), ["load_month"])
    write_table(orders, f"{store}/orders/{commit}", partition_by=["load_month"])
    added = (spark.read.schema(ORDER_COLUMNS).parquet(f"{store}/orders/{commit}").groupBy("load_month")
             .agg(F.count(F.lit(1)).alias("added_orders"), F.count(F.when(dl.delay_days() > 0, F.lit(1))).alias("late_orders")))
    log = new.select("load_month").distinct().join(added, "load_month", "left").fillna(0)
    write_table(log.coalesce(1), f"{store}/log/{commit}")
    return load_log(spark, store)


def running_kpis(log: DataFrame) -> DataFrame:
    """KPIs over the whole store as they stood after each load, from the log alone."""
    so_far = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return log.select("load_month", "added_orders", F.sum("added_orders").over(so_far).alias("total_orders"),
                      F.sum("late_orders").over(so_far).alias("late_orders")).select(
        "*", (F.col("total_orders") - F.col("late_orders")).alias("on_time_orders"),
        late_rate("late_orders", "total_orders").alias("delay_rate"))
