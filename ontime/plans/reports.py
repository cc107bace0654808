"""The delivery report: delay per order, late orders, city means and rankings.

These jobs carry the original console report, dashboard and order screen as
DataFrame jobs that scan the orders once and never bring them to one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import delays, metrics, ranking
from ontime.sources.tables import read_deliveries

DELAY_SQL = "CAST(date_diff('day', expected_date, delivery_date) AS INTEGER)"


def orders_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order with its signed delay in calendar days."""
    return delays.with_delay(read_deliveries(spark, data_dir))


ORDERS_WITH_DELAY_SQL = f"""
SELECT order_id, city, expected_date, delivery_date, {DELAY_SQL} AS delay_days
FROM deliveries
"""


def delayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the orders delivered strictly after their promised day."""
    df = read_deliveries(spark, data_dir).select(
        "order_id", "city", "carrier", "expected_date", "delivery_date")
    return delays.delayed_orders(df)


DELAYED_ORDERS_SQL = f"""
SELECT order_id, city, carrier, expected_date, delivery_date, {DELAY_SQL} AS delay_days
FROM deliveries WHERE {DELAY_SQL} > 0
"""


def detect_delays_threshold(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Flag each order whose delay exceeds ``threshold`` days (two by default)."""
    df = read_deliveries(spark, data_dir).select("order_id", "expected_date", "delivery_date")
    return delays.detect_delays(df, threshold).select("order_id", "delay_days", "is_delayed")


DETECT_DELAYS_THRESHOLD_SQL = f"""
SELECT order_id, {DELAY_SQL} AS delay_days, {DELAY_SQL} > 2 AS is_delayed FROM deliveries
"""


def order_severity(spark: SparkSession, data_dir: str, severe_after: int = 3) -> DataFrame:
    """Each order's delay as ``low``, ``moderate`` (up to ``severe_after`` days) or ``high``."""
    df = read_deliveries(spark, data_dir).select("order_id", "expected_date", "delivery_date")
    return delays.with_severity(df, severe_after).select("order_id", "delay_days", "severity")


SEVERITY_SQL = f"""CASE WHEN {DELAY_SQL} <= 0 THEN 'low' WHEN {DELAY_SQL} <= 3 THEN 'moderate'
  WHEN {DELAY_SQL} > 3 THEN 'high' END"""

ORDER_SEVERITY_SQL = f"""
SELECT order_id, {DELAY_SQL} AS delay_days, {SEVERITY_SQL} AS severity FROM deliveries
"""


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order report rows with ISO dates, delay, delay class and signed label."""
    return delays.order_details(read_deliveries(spark, data_dir))


ORDER_DETAILS_SQL = f"""
SELECT order_id, city, strftime(expected_date, '%Y-%m-%d') AS expected_date,
  strftime(delivery_date, '%Y-%m-%d') AS delivery_date, {DELAY_SQL} AS delay_days,
  CASE WHEN {DELAY_SQL} > 0 THEN 'positive' WHEN {DELAY_SQL} <= 0 THEN 'zero' END AS delay_class,
  CASE WHEN {DELAY_SQL} > 0 THEN '+' || CAST({DELAY_SQL} AS VARCHAR)
       ELSE CAST({DELAY_SQL} AS VARCHAR) END AS delay_label
FROM deliveries
"""


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order as text; its row count is the total the order screen reports."""
    return delays.order_listing(read_deliveries(spark, data_dir))


ORDER_LISTING_SQL = """
SELECT order_id, city, strftime(expected_date, '%Y-%m-%d') AS expected_date,
  strftime(delivery_date, '%Y-%m-%d') AS delivery_date FROM deliveries
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of KPIs: total, delayed, on time, delay rate and its label."""
    df = read_deliveries(spark, data_dir).select("expected_date", "delivery_date")
    return metrics.delivery_summary(df)


DELIVERY_SUMMARY_SQL = f"""
SELECT count(*) AS total_orders,
  count(*) FILTER (WHERE {DELAY_SQL} > 0) AS delayed_orders,
  count(*) - count(*) FILTER (WHERE {DELAY_SQL} > 0) AS on_time_orders,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {DELAY_SQL} > 0))::DOUBLE / count(*) * 100 END
    AS delay_rate,
  CASE WHEN count(*) > 0 THEN printf('%.1f',
    (count(*) FILTER (WHERE {DELAY_SQL} > 0))::DOUBLE / count(*) * 100) || '%' END AS rate_label
FROM deliveries
"""


def average_delay_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per city (exact stored text) over late orders only."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return metrics.average_delay(df, "city")


AVERAGE_DELAY_BY_CITY_SQL = f"""
SELECT city, avg({DELAY_SQL}) AS avg_delay FROM deliveries WHERE {DELAY_SQL} > 0 GROUP BY city
"""


def console_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console report: delay per order, late orders, city means, five worst cities.

    The steps are the same lazy plan, so the final top-five reads the orders
    once and sorts only the per-city rows.
    """
    with_delay = delays.with_delay(read_deliveries(spark, data_dir))
    late = delays.delayed_orders(with_delay)
    per_city = metrics.average_delay(late, "city")
    return ranking.worst_groups(per_city, "city", 5)


CONSOLE_DELAY_REPORT_SQL = f"""
SELECT city, avg({DELAY_SQL}) AS avg_delay FROM deliveries WHERE {DELAY_SQL} > 0 GROUP BY city
ORDER BY avg_delay DESC, city ASC NULLS LAST LIMIT 5
"""


def worst_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five carriers with the largest mean delay over their late orders."""
    df = read_deliveries(spark, data_dir).select("carrier", "expected_date", "delivery_date")
    per_carrier = metrics.average_delay(df, "carrier", count_name="late_orders")
    return ranking.worst_groups(per_carrier, "carrier", 5)


WORST_CARRIERS_SQL = f"""
SELECT carrier, avg({DELAY_SQL}) AS avg_delay, count(*) AS late_orders FROM deliveries
WHERE {DELAY_SQL} > 0 GROUP BY carrier ORDER BY avg_delay DESC, carrier ASC NULLS LAST LIMIT 5
"""


def city_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities with late orders ranked, with rounded mean, share of the worst and tier."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return ranking.rank_groups(metrics.average_delay(df, "city"), "city")


RANKED_CITIES_SQL = f"""
WITH m AS (SELECT city, avg({DELAY_SQL}) AS mean FROM deliveries WHERE {DELAY_SQL} > 0 GROUP BY city),
r AS (SELECT city, row_number() OVER (ORDER BY mean DESC, city ASC NULLS LAST) AS rank,
        CAST(printf('%.2f', mean) AS DOUBLE) AS avg_delay, count(*) OVER () AS n FROM m)
SELECT city, CAST(rank AS INTEGER) AS rank, avg_delay,
  avg_delay / max(avg_delay) OVER () * 100 AS share_of_worst,
  CASE WHEN rank = 1 THEN 'worst' WHEN rank <= n // 2 THEN 'bad' ELSE 'good' END AS tier
FROM r
"""

CITY_DELAY_RANKING_SQL = RANKED_CITIES_SQL


def carrier_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All carriers with late orders ranked like the city table: rounded mean, share, tier."""
    df = read_deliveries(spark, data_dir).select("carrier", "expected_date", "delivery_date")
    return ranking.rank_groups(metrics.average_delay(df, "carrier"), "carrier")


CARRIER_DELAY_RANKING_SQL = RANKED_CITIES_SQL.replace("city", "carrier")


def severity_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per region and delay severity."""
    df = read_deliveries(spark, data_dir).select("region", "expected_date", "delivery_date")
    return (delays.with_severity(df)
            .groupBy("region", "severity").agg(F.count(F.lit(1)).alias("orders")))


SEVERITY_COUNTS_BY_REGION_SQL = f"""
SELECT region, {SEVERITY_SQL} AS severity, count(*) AS orders FROM deliveries GROUP BY ALL
"""


def cities_by_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city with late orders and its unrounded mean delay, worst first."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return ranking.sort_by_delay(metrics.average_delay(df, "city"))


CITIES_BY_MEAN_DELAY_SQL = f"""
SELECT city, avg({DELAY_SQL}) AS avg_delay FROM deliveries WHERE {DELAY_SQL} > 0 GROUP BY city
ORDER BY avg_delay DESC, city ASC NULLS LAST
"""
