"""Jobs that prepare decisions: the analysis table, lasting changes per city, and carriers for open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.functions import delay as dl
from ontime.operators import prepared, shifts, suggestions
from ontime.plans import partners, quality, shipments
from ontime.plans.reports import DELAY_SQL
from ontime.session import work_dir
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries, read_partners, read_reasons, read_updates


def store_prepared_orders(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the analysis table by promised month, replacing an earlier run, and read it back."""
    by_month = orders.withColumn("month", dl.month_start()).hint("rebalance", "month")
    sinks.write_table(by_month, out_dir, partition_by=["month"])
    return orders.sparkSession.read.schema(by_month.schema).parquet(out_dir)


def analysis_ready_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the table all analyses start from: one clean, enriched row per distinct record."""
    orders = prepared.prepared_orders(read_deliveries(spark, data_dir), read_reasons(spark, data_dir),
                                      read_updates(spark, data_dir), read_partners(spark, data_dir))
    return store_prepared_orders(orders, out_dir or work_dir(spark, "prepared-orders")).drop("month")


ANALYSIS_READY_ORDERS_SQL = f"""
WITH {partners._INTERVALS}, {shipments._LATEST},
d AS (SELECT DISTINCT {quality._ALL} FROM deliveries)
SELECT order_id, trim(regexp_replace(lower(nfc_normalize(d.city)), '\\s+', ' ', 'g')) AS city_key, region,
  {partners._KEY.format(c='d.carrier')} AS carrier_key, priority, order_type, order_date, expected_date, delivery_date,
  {DELAY_SQL} AS delay_days,
  CASE WHEN {DELAY_SQL} <= 0 THEN 'low' WHEN {DELAY_SQL} <= 3 THEN 'moderate' WHEN {DELAY_SQL} > 3 THEN 'high' END AS severity,
  category AS reason_category, handed_over, partner_id
FROM d LEFT JOIN delay_reasons ON reason_code = upper(regexp_replace(delay_reason, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN u USING (order_id, order_date) LEFT JOIN p ON {partners._MATCH}
"""


def city_delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose share of late orders changed lastingly, and the week in which the change began."""
    return shifts.delay_shifts(read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date"))


CITY_DELAY_SHIFTS_SQL = f"""
WITH r AS (SELECT city, CAST(date_trunc('week', expected_date) AS DATE) AS week, CAST({DELAY_SQL} > 0 AS INTEGER) AS late
           FROM deliveries WHERE city IS NOT NULL AND delivery_date IS NOT NULL),
w AS (SELECT city, week, count(*) AS n, sum(late) AS late FROM r GROUP BY 1, 2),
s AS (SELECT w.city, w.week, sum(o.n) FILTER (WHERE o.week < w.week) AS b, sum(o.n) FILTER (WHERE o.week >= w.week) AS a,
        sum(o.late) FILTER (WHERE o.week < w.week) / b AS p, sum(o.late) FILTER (WHERE o.week >= w.week) / a AS q,
        sum(o.late) / sum(o.n) AS r
      FROM w JOIN w o USING (city) GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN r IN (0, 1) THEN 0 ELSE b * a * (q - p) ^ 2 / ((b + a) * r * (1 - r)) END AS score
      FROM s WHERE b >= 30 AND a >= 30)
SELECT city, week AS shift_week, p * 100 AS rate_before, q * 100 AS rate_after, score FROM c WHERE score >= 10
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(score, 9) DESC, week) = 1
"""


def carrier_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every undelivered order, the serving carrier that was late least often on comparable orders."""
    orders = read_deliveries(spark, data_dir).select(
        "order_id", "region", "priority", "carrier", "expected_date", "delivery_date")
    return suggestions.suggest_carriers(orders, read_partners(spark, data_dir))


CARRIER_SUGGESTIONS_SQL = f"""
WITH {partners._INTERVALS},
h AS (SELECT region, priority, {partners._KEY.format(c='carrier')} AS k,
        (count(*) FILTER (WHERE {DELAY_SQL} > 0))::DOUBLE / count(*) * 100 AS late_rate
      FROM deliveries WHERE delivery_date IS NOT NULL AND carrier IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 30),
c AS (SELECT h.region, h.priority, h.late_rate, p.carrier, p.valid_from, p.vt
      FROM h JOIN p ON h.k = p.k AND list_contains(p.service_regions, h.region)),
o AS (SELECT row_number() OVER () AS i, order_id, region, priority, expected_date FROM deliveries WHERE delivery_date IS NULL)
SELECT o.order_id, o.region, o.priority, o.expected_date, c.carrier AS suggested_carrier, c.late_rate
FROM o LEFT JOIN c ON o.region = c.region AND o.priority = c.priority AND c.valid_from <= o.expected_date
  AND (c.vt IS NULL OR o.expected_date < c.vt)
QUALIFY row_number() OVER (PARTITION BY i ORDER BY c.late_rate, c.carrier) = 1
"""
