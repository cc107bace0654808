"""Breakdown jobs: delay KPIs by time, geography, attributes and carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import breakdowns as bd
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries

D = DELAY_SQL
LATE = f"count(*) FILTER (WHERE {D} > 0)"
KPI_SQL = f"""count(*) AS total_orders, {LATE} AS late_orders, count(*) - {LATE} AS on_time_orders,
  {LATE}::DOUBLE / count(*) * 100 AS delay_rate, avg({D}) FILTER (WHERE {D} > 0) AS avg_late_delay"""

_BASE = ["order_id", "expected_date", "delivery_date"]


def _read(spark, data_dir, *cols):
    return read_deliveries(spark, data_dir).select(*cols, "expected_date", "delivery_date")


def delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs by hour of day of the actual delivery time (NULL time is its own group)."""
    return bd.delays_by_period(_read(spark, data_dir, "delivered_at"), "hour")


DELAYS_BY_HOUR_SQL = f"SELECT CAST(hour(delivered_at) AS INTEGER) AS hour, {KPI_SQL} FROM deliveries GROUP BY 1"


def delays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs by weekday of the promised day, 1 = Monday to 7 = Sunday."""
    return bd.delays_by_period(_read(spark, data_dir), "weekday")


DELAYS_BY_WEEKDAY_SQL = f"SELECT CAST(isodow(expected_date) AS INTEGER) AS weekday, {KPI_SQL} FROM deliveries GROUP BY 1"


def delays_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delay KPIs by promised day."""
    return bd.delays_by_period(_read(spark, data_dir), "day")


DELAYS_BY_DAY_SQL = f"SELECT expected_date AS day, {KPI_SQL} FROM deliveries GROUP BY 1"


def delays_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly delay KPIs; weeks start on the Monday on or before the promised day."""
    return bd.delays_by_period(_read(spark, data_dir), "week")


DELAYS_BY_WEEK_SQL = f"SELECT CAST(date_trunc('week', expected_date) AS DATE) AS week_start, {KPI_SQL} FROM deliveries GROUP BY 1"


def delays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay KPIs by promised month."""
    return bd.delays_by_period(_read(spark, data_dir), "month")


DELAYS_BY_MONTH_SQL = f"SELECT CAST(date_trunc('month', expected_date) AS DATE) AS month, {KPI_SQL} FROM deliveries GROUP BY 1"


def delays_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs by region, zone and city with zone and region subtotals and a grand total."""
    return bd.delays_by_geography(_read(spark, data_dir, "region", "zone", "city"))


DELAYS_BY_GEOGRAPHY_SQL = f"""
SELECT region, zone, city, CAST(bit_count(GROUPING(region, zone, city)) AS INTEGER) AS level, {KPI_SQL}
FROM deliveries GROUP BY ROLLUP (region, zone, city)
"""


def delays_by_order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs by size band, order type and priority, each separately, in one result."""
    return bd.delays_by_attributes(_read(spark, data_dir, "order_size", "order_type", "priority"))


_BAND = "CASE WHEN order_size <= 5 THEN 'small' WHEN order_size <= 50 THEN 'medium' WHEN order_size > 50 THEN 'large' END"
DELAYS_BY_ORDER_ATTRIBUTES_SQL = f"""
SELECT 'size_band' AS attribute, {_BAND} AS value, {KPI_SQL} FROM deliveries GROUP BY 2
UNION ALL SELECT 'order_type', order_type, {KPI_SQL} FROM deliveries GROUP BY 2
UNION ALL SELECT 'priority', priority, {KPI_SQL} FROM deliveries GROUP BY 2
"""


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per carrier, rank by delay rate and gap to the overall rate."""
    return bd.carrier_scorecard(_read(spark, data_dir, "carrier"))


CARRIER_SCORECARD_SQL = f"""
WITH k AS (SELECT carrier, {KPI_SQL} FROM deliveries WHERE carrier IS NOT NULL GROUP BY carrier)
SELECT *, CAST(rank() OVER (ORDER BY delay_rate) AS INTEGER) AS rate_rank,
  delay_rate - sum(late_orders) OVER ()::DOUBLE / sum(total_orders) OVER () * 100 AS rate_gap
FROM k
"""


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full delay statistics per carrier."""
    return bd.delay_statistics(_read(spark, data_dir, "carrier"), ["carrier"])


DELAY_STATISTICS_SQL = f"""
SELECT carrier, {KPI_SQL.replace(', avg(' + D + ') FILTER (WHERE ' + D + ' > 0) AS avg_late_delay', '')},
  count(*) FILTER (WHERE {D} < 0) AS early_orders, count(*) FILTER (WHERE {D} = 0) AS exact_orders,
  count(*) FILTER (WHERE {D} IS NULL) AS unknown_orders, min({D}) AS min_delay, max({D}) AS max_delay,
  avg({D}) AS mean_delay, stddev_samp({D}) AS stddev_delay, quantile_cont({D}, 0.5) AS median_delay,
  quantile_cont({D}, 0.9) AS p90_delay, avg({D}) FILTER (WHERE {D} > 0) AS avg_late_delay
FROM deliveries GROUP BY carrier
"""


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at each signed delay in days, with their share of known delays."""
    return bd.delay_histogram(_read(spark, data_dir))


DELAY_HISTOGRAM_SQL = f"""
SELECT {D} AS delay_days, count(*) AS orders, count(*)::DOUBLE / sum(count(*)) OVER () * 100 AS share
FROM deliveries WHERE {D} IS NOT NULL GROUP BY 1
"""


def delay_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of known delays per promised month."""
    return bd.delay_quantiles(_read(spark, data_dir), "month")


DELAY_QUANTILES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', expected_date) AS DATE) AS month, count(*) AS orders,
  quantile_cont({D}, 0.5) AS p50, quantile_cont({D}, 0.9) AS p90, quantile_cont({D}, 0.99) AS p99
FROM deliveries WHERE {D} IS NOT NULL GROUP BY 1
"""


def lead_time_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised lead time and delay rate per order priority."""
    return bd.lead_time_by_priority(_read(spark, data_dir, "priority", "order_date"))


_LEAD = "CAST(date_diff('day', order_date, expected_date) AS INTEGER)"
LEAD_TIME_BY_PRIORITY_SQL = f"""
SELECT priority, count(*) AS orders, min({_LEAD}) AS min_lead, max({_LEAD}) AS max_lead,
  avg({_LEAD}) AS mean_lead, {LATE}::DOUBLE / count(*) * 100 AS delay_rate
FROM deliveries GROUP BY priority
"""


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and late orders by weekday and hour of the actual delivery time."""
    return bd.weekday_hour_heatmap(_read(spark, data_dir, "delivered_at"))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow(delivered_at) AS INTEGER) AS weekday, CAST(hour(delivered_at) AS INTEGER) AS hour,
  count(*) AS orders, {LATE} AS late_orders
FROM deliveries WHERE delivered_at IS NOT NULL GROUP BY 1, 2
"""

REGIONS = ("Northreach", "Eastvale", "Sunmarch", "Lowfields", "Highmoor", "Westmere")


def carrier_region_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate of every carrier in each region, one column per region."""
    return bd.rate_matrix(_read(spark, data_dir, "carrier", "region"), "carrier", "region", REGIONS)


CARRIER_REGION_RATE_MATRIX_SQL = "SELECT carrier, " + ", ".join(
    f"(count(*) FILTER (WHERE region = '{r}' AND {D} > 0))::DOUBLE"
    f" / nullif(count(*) FILTER (WHERE region = '{r}'), 0) * 100 AS {r.lower()}" for r in REGIONS
) + " FROM deliveries WHERE carrier IS NOT NULL AND region IN (" + ", ".join(
    f"'{r}'" for r in REGIONS) + ") GROUP BY carrier"


def worst_zone_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region, the zone with the highest delay rate."""
    return bd.worst_per_group(_read(spark, data_dir, "region", "zone"), "region", "zone")


WORST_ZONE_PER_REGION_SQL = f"""
WITH z AS (SELECT region, zone, count(*) AS orders, {LATE}::DOUBLE / count(*) * 100 AS delay_rate
           FROM deliveries WHERE region IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2)
SELECT region, zone, orders, delay_rate FROM z
QUALIFY row_number() OVER (PARTITION BY region ORDER BY delay_rate DESC, zone) = 1
"""
