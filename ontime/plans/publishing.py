"""Publishing jobs: dashboard datasets, exports, run history and partitioned refresh.

The dashboard used to be a page rendered from rows collected into one
process.  Here its three datasets - the summary, the ranked city table and
the per-order details - are tables written by the executors, ready for any
front end to read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate
from ontime.operators import delays, metrics, ranking
from ontime.plans.reports import DELAY_SQL, RANKED_CITIES_SQL
from ontime.session import work_dir
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries

RANKING_COLUMNS = ["city", "avg_delay", "rank", "share_of_worst", "tier", "rank_label", "delay_text"]


def publish_report(orders: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the ``details``, ``summary`` and ``ranking`` datasets under ``out_dir``.

    The orders are read once: the details (one row per order, with its delay)
    are written first, and the summary and ranking aggregate that written
    table, which holds only the columns they need.  Each run replaces the
    previous datasets.  ``fmt`` picks the format of the summary and ranking
    (the details stay Parquet, since the other two are computed from them).
    """
    out = out_dir.rstrip("/")
    paths = {"details": f"{out}/details", "summary": f"{out}/summary", "ranking": f"{out}/ranking"}
    sinks.write_table(delays.order_details(orders), paths["details"])
    details = orders.sparkSession.read.parquet(paths["details"])
    sinks.write_table(metrics.delivery_summary(details), paths["summary"], fmt)
    ranked = ranking.ranking_labels(ranking.rank_groups(metrics.average_delay(details, "city")))
    sinks.write_table(ranked.select(*RANKING_COLUMNS), paths["ranking"], fmt)
    return paths


def _orders(spark, data_dir):
    return read_deliveries(spark, data_dir).select("order_id", "city", "expected_date", "delivery_date")


def dashboard_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the dashboard datasets, replacing those under ``out_dir``; return the ranked city table read back."""
    paths = publish_report(_orders(spark, data_dir), out_dir or work_dir(spark, "dashboard"))
    return spark.read.parquet(paths["ranking"])


DASHBOARD_REPORT_SQL = f"""
SELECT city, avg_delay, rank, share_of_worst, tier,
  '#' || CAST(rank AS VARCHAR) || ' ' || coalesce(city, 'None') AS rank_label,
  CASE WHEN avg_delay = floor(avg_delay) THEN printf('%.1f', avg_delay) ELSE CAST(avg_delay AS VARCHAR) END
    || ' days' AS delay_text
FROM ({RANKED_CITIES_SQL})
"""


def menu_analysis_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The menu's analysis run: publish the datasets, replacing those under ``out_dir``; return the one-row summary."""
    paths = publish_report(_orders(spark, data_dir), out_dir or work_dir(spark, "menu-analysis"))
    return spark.read.parquet(paths["summary"])


def mean_late_delay_by_city(df: DataFrame) -> DataFrame:
    """The exported result: mean late delay and late orders per city as stored."""
    return metrics.average_delay(df, "city", count_name="late_orders")


EXPORT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("avg_delay", T.DoubleType()),
    T.StructField("late_orders", T.LongType()),
])


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export mean late delay per city as CSV and JSON Lines; return the JSON copy read back."""
    result = mean_late_delay_by_city(
        read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date"))
    paths = sinks.export_results(result, work_dir(spark, "export"))
    return sinks.read_export(spark, paths["json"], "json", EXPORT_SCHEMA)


EXPORT_RESULTS_SQL = f"""
SELECT city, avg({DELAY_SQL}) AS avg_delay, count(*) AS late_orders FROM deliveries
WHERE {DELAY_SQL} > 0 GROUP BY city
"""


def log_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log mean late delay per city for runs r1 and r2, retry r2, and read the history back."""
    per_city = metrics.average_delay(
        read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date"), "city")
    log = work_dir(spark, "run-log")
    for run_id in ("r1", "r2", "r2"):
        sinks.log_results(per_city, log, run_id)
    return sinks.read_results(spark, log, "city string, avg_delay double").select("run_id", "city", "avg_delay")


LOG_RUN_RESULTS_SQL = f"""
SELECT r.run_id, city, avg({DELAY_SQL}) AS avg_delay
FROM deliveries, (VALUES ('r1'), ('r2')) r(run_id) WHERE {DELAY_SQL} > 0 GROUP BY r.run_id, city
"""


def daily_metrics(df: DataFrame) -> DataFrame:
    """Daily KPIs by promised day with the month used to partition them."""
    d = dl.delay_days()
    agg = df.groupBy(F.col("expected_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count(F.when(d > 0, F.lit(1))).alias("late_orders"))
    return agg.select("day", "total_orders", "late_orders",
                      late_rate("late_orders", "total_orders").alias("delay_rate"),
                      dl.month_start("day").alias("month"))


def refresh_daily_metrics(orders: DataFrame, table: str, first_month: str, last_month: str) -> str:
    """Recompute the daily KPIs of months ``first_month``..``last_month`` and replace only them.

    The month filter reaches the Parquet reader, so only those months' orders
    are read.  A month without orders now ends up empty; every other partition
    of ``table`` stays byte-identical.
    """
    month, last = date.fromisoformat(first_month), date.fromisoformat(last_month)
    while month <= last:
        after = (month + timedelta(days=31)).replace(day=1)
        part = orders.where((F.col("expected_date") >= F.lit(month)) & (F.col("expected_date") < F.lit(after)))
        sinks.replace_partition(daily_metrics(part).drop("month"), table, "month", month.isoformat())
        month = after
    return table


def partitioned_daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-partitioned daily KPI table, refresh April-May 2025, read it back."""
    orders = read_deliveries(spark, data_dir).select("expected_date", "delivery_date")
    table = work_dir(spark, "daily-metrics")
    sinks.write_table(daily_metrics(orders), table, partition_by=["month"])
    refresh_daily_metrics(orders, table, "2025-04-01", "2025-05-01")
    return spark.read.parquet(table).select("day", "total_orders", "late_orders", "delay_rate")


PARTITIONED_DAILY_METRICS_REFRESH_SQL = f"""
SELECT expected_date AS day, count(*) AS total_orders, count(*) FILTER (WHERE {DELAY_SQL} > 0) AS late_orders,
  (count(*) FILTER (WHERE {DELAY_SQL} > 0))::DOUBLE / count(*) * 100 AS delay_rate
FROM deliveries GROUP BY 1
"""
