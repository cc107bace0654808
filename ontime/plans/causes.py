"""Cause jobs: which delay reasons drive lateness, by carrier and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import causes as ca
from ontime.operators import drivers
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries, read_reasons

D = DELAY_SQL
REASON = "upper(regexp_replace(delay_reason, '^\\s+|\\s+$', '', 'g'))"


def _read(spark, data_dir, *cols):
    return read_deliveries(spark, data_dir).select(*cols, "delay_reason", "expected_date", "delivery_date")


def delay_cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reason code: late orders, days late, share and cumulative share of all days late."""
    return ca.cause_pareto(_read(spark, data_dir))


DELAY_CAUSE_PARETO_SQL = f"""
WITH r AS (SELECT {REASON} AS reason, count(*) AS late_orders, sum({D}) AS late_days
           FROM deliveries WHERE {D} > 0 GROUP BY 1),
s AS (SELECT *, late_days::DOUBLE / sum(late_days) OVER () * 100 AS share FROM r)
SELECT *, sum(share) OVER (ORDER BY late_days DESC, reason ASC NULLS LAST ROWS UNBOUNDED PRECEDING)
  AS cumulative_share FROM s
"""


def carrier_reason_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and cause category: late orders, days late and share of the carrier's late orders."""
    return ca.category_breakdown(_read(spark, data_dir, "carrier"), read_reasons(spark, data_dir), "carrier")


CARRIER_REASON_CATEGORY_BREAKDOWN_SQL = f"""
WITH c AS (SELECT d.carrier, coalesce(r.category, 'unknown') AS category, {D.replace('expected_date', 'd.expected_date').replace('delivery_date', 'd.delivery_date')} AS dd
           FROM deliveries d LEFT JOIN delay_reasons r ON r.reason_code = {REASON.replace('delay_reason', 'd.delay_reason')}
           WHERE {D.replace('expected_date', 'd.expected_date').replace('delivery_date', 'd.delivery_date')} > 0),
g AS (SELECT carrier, category, count(*) AS late_orders, sum(dd) AS late_days FROM c GROUP BY 1, 2)
SELECT *, late_orders::DOUBLE / sum(late_orders) OVER (PARTITION BY carrier) * 100 AS share FROM g
"""


def top_reasons_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent known delay causes among late orders in each region."""
    return ca.top_reasons(_read(spark, data_dir, "region"), read_reasons(spark, data_dir), "region", 3)


TOP_REASONS_PER_REGION_SQL = f"""
WITH g AS (SELECT region, {REASON} AS reason, count(*) AS late_orders FROM deliveries
           WHERE {D} > 0 AND {REASON} IN (SELECT reason_code FROM delay_reasons) GROUP BY 1, 2)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY late_orders DESC, reason) AS INTEGER) AS rank,
  reason, late_orders FROM g
QUALIFY rank <= 3
"""


def unknown_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason codes on records that match no known cause code, with how often each appears."""
    return ca.unknown_codes(read_deliveries(spark, data_dir).select("delay_reason"),
                            read_reasons(spark, data_dir))


UNKNOWN_REASON_CODES_SQL = f"""
SELECT {REASON} AS reason, count(*) AS records FROM deliveries
WHERE delay_reason IS NOT NULL AND {REASON} NOT IN (SELECT reason_code FROM delay_reasons) GROUP BY 1
"""


def reason_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, how many late orders carry a known, an unknown or no cause code."""
    return ca.reason_coverage(_read(spark, data_dir, "carrier"), read_reasons(spark, data_dir), "carrier")


REASON_CODE_COVERAGE_SQL = f"""
WITH l AS (SELECT carrier, {REASON} AS reason FROM deliveries WHERE {D} > 0)
SELECT carrier, count(*) AS late_orders,
  count(*) FILTER (WHERE reason IN (SELECT reason_code FROM delay_reasons)) AS known_code,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason NOT IN (SELECT reason_code FROM delay_reasons)) AS unknown_code,
  count(*) FILTER (WHERE reason IS NULL) AS missing_code,
  (count(*) FILTER (WHERE reason IN (SELECT reason_code FROM delay_reasons)))::DOUBLE / count(*) * 100 AS coverage
FROM l GROUP BY carrier
"""


def zone_reason_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones where the same cause code recurs on late orders in consecutive weeks."""
    return ca.recurring_causes(_read(spark, data_dir, "zone"))


ZONE_REASON_RECURRENCE_SQL = f"""
WITH w AS (SELECT zone, {REASON} AS reason, CAST(date_trunc('week', expected_date) AS DATE) AS week,
             count(*) AS late_orders
           FROM deliveries WHERE {D} > 0 AND zone IS NOT NULL AND {REASON} <> '' GROUP BY 1, 2, 3),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY zone, reason ORDER BY week) AS run FROM (
  SELECT *, CASE WHEN lag(week) OVER (PARTITION BY zone, reason ORDER BY week) = week - 7 THEN 0 ELSE 1 END AS fresh
  FROM w))
SELECT zone, reason, min(week) AS first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS weeks,
  CAST(sum(late_orders) AS BIGINT) AS late_orders
FROM s GROUP BY zone, reason, run HAVING count(*) >= 2
"""


def delay_driver_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent combinations of order attributes that run late more often than any of their parts."""
    return drivers.driver_combinations(_read(spark, data_dir, *drivers.ATTRIBUTES))


DELAY_DRIVER_COMBINATIONS_SQL = f"""
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE {D} > 0) AS late FROM deliveries WHERE delivery_date IS NOT NULL),
c AS (SELECT region, carrier, priority, order_type, grouping_id(region, carrier, priority, order_type) AS open,
        count(*) AS orders, count(*) FILTER (WHERE {D} > 0) AS late_orders
      FROM deliveries WHERE delivery_date IS NOT NULL GROUP BY CUBE (region, carrier, priority, order_type)),
f AS (SELECT c.*, late_orders::DOUBLE / orders * 100 AS delay_rate FROM c, t WHERE orders * 100 >= n
        AND (open & 8 > 0 OR region IS NOT NULL) AND (open & 4 > 0 OR carrier IS NOT NULL)
        AND (open & 2 > 0 OR priority IS NOT NULL) AND (open & 1 > 0 OR order_type IS NOT NULL))
SELECT region, carrier, priority, order_type, orders, late_orders, delay_rate,
  delay_rate / (late::DOUBLE / n * 100) AS lift
FROM f, t WHERE open < 15 AND NOT EXISTS (
  SELECT 1 FROM f p WHERE p.open & f.open = f.open AND bit_count(xor(p.open, f.open)) = 1
    AND (p.open & 8 > 0 OR p.region = f.region) AND (p.open & 4 > 0 OR p.carrier = f.carrier)
    AND (p.open & 2 > 0 OR p.priority = f.priority) AND (p.open & 1 > 0 OR p.order_type = f.order_type)
    AND p.delay_rate >= f.delay_rate)
"""
