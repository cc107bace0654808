"""Streaming jobs run to completion over a stored table read as a stream.

Each job processes everything available (``availableNow``) and returns the
table it maintains, read back.  Run again with the same ``out_dir``, it picks
up only what arrived since; without one it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.session import work_dir
from ontime.sources.tables import DELIVERIES, ORDER_ENTRIES, table_path
from ontime.streaming import jobs


def streaming_city_delay_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per city, late and total records in daily windows of landing time, from the record stream."""
    out = out_dir or work_dir(spark, "city-windows")
    jobs.city_delay_windows(jobs.read_stream(spark, table_path(data_dir, DELIVERIES)),
                            f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("city", "window_start", "records", "late_records")


STREAMING_CITY_DELAY_WINDOWS_SQL = """
SELECT city, time_bucket(INTERVAL 1 DAY, recorded_at) AS window_start, count(*) AS records,
  count(*) FILTER (WHERE date_diff('day', expected_date, delivery_date) > 0) AS late_records
FROM deliveries GROUP BY 1, 2
"""


def streaming_daily_metrics_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A daily delay KPI table kept current from the record stream."""
    out = out_dir or work_dir(spark, "daily-upsert")
    jobs.daily_metrics_upsert(jobs.read_stream(spark, table_path(data_dir, DELIVERIES)),
                              f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("day", "total_orders", "late_orders", "delay_rate")


STREAMING_DAILY_METRICS_UPSERT_SQL = """
SELECT expected_date AS day, count(*) AS total_orders,
  count(*) FILTER (WHERE date_diff('day', expected_date, delivery_date) > 0) AS late_orders,
  (count(*) FILTER (WHERE date_diff('day', expected_date, delivery_date) > 0))::DOUBLE / count(*) * 100 AS delay_rate
FROM deliveries GROUP BY 1
"""


def streaming_delay_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay alerts from the record stream, each replayed record alerted once."""
    out = out_dir or work_dir(spark, "alerts")
    return jobs.delay_alerts(jobs.read_stream(spark, table_path(data_dir, DELIVERIES)),
                             f"{out}/table", f"{out}/checkpoint")


def streaming_entry_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw order lines from the landing stream with re-sent copies dropped."""
    out = out_dir or work_dir(spark, "entry-dedupe")
    return jobs.entry_dedupe(jobs.read_stream(spark, table_path(data_dir, ORDER_ENTRIES)),
                             f"{out}/table", f"{out}/checkpoint")


def streaming_order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed orders ingested continuously from arriving lines, re-sent copies dropped."""
    out = out_dir or work_dir(spark, "order-ingest")
    orders = jobs.order_ingest(jobs.read_stream(spark, table_path(data_dir, ORDER_ENTRIES)),
                               f"{out}/orders", f"{out}/quarantine", f"{out}/checkpoint")
    return orders.select("order_id", "city", "expected_date", "delivery_date", "arrived_at")


_D = "date_diff('day', expected_date, delivery_date)"
_RECORD = ("order_id, city, region, zone, carrier, priority, order_type, order_size, order_date, "
           "expected_date, delivery_date, delivered_at, delay_reason, notes")

# The replay rule stated over the whole table: a row is kept when the
# previous copy in (time, tie) order is absent or more than the horizon older.
STREAMING_DELAY_ALERTS_SQL = f"""
SELECT order_id, city, carrier, CAST({_D} AS INTEGER) AS delay_days,
  CASE WHEN {_D} <= 3 THEN 'moderate' ELSE 'high' END AS severity, recorded_at
FROM (SELECT *, lag(recorded_at) OVER (PARTITION BY {_RECORD} ORDER BY recorded_at) AS prev
      FROM deliveries WHERE {_D} > 0)
WHERE prev IS NULL OR prev < recorded_at - INTERVAL 30 DAY
"""

STREAMING_ENTRY_DEDUPE_SQL = """
SELECT source_file, line_no, order_id, city, expected_date, delivery_date, arrived_at
FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY order_id, city, expected_date, delivery_date
                                      ORDER BY arrived_at, source_file, line_no) AS prev
      FROM order_entries)
WHERE prev IS NULL OR prev < arrived_at - INTERVAL 7 DAY
"""
