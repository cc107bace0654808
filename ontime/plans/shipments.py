"""Jobs that read shipment updates beside the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import shipments
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries, read_updates

_LATEST = """u AS (SELECT * FROM shipment_updates QUALIFY row_number() OVER (
  PARTITION BY order_id, order_date ORDER BY updated_at DESC, update_id DESC) = 1)"""


def delay_split_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, days late split into the depot's late hand-over and the transit after it."""
    late = read_deliveries(spark, data_dir).select("carrier", "order_id", "order_date", "expected_date", "delivery_date")
    return shipments.delay_by_stage(late, read_updates(spark, data_dir))


DELAY_SPLIT_BY_STAGE_SQL = f"""
WITH {_LATEST},
d AS (SELECT carrier, {DELAY_SQL} AS d, date_diff('day', handover_due, handed_over) AS depot
      FROM deliveries LEFT JOIN u USING (order_id, order_date) WHERE {DELAY_SQL} > 0)
SELECT carrier, count(*) AS late_orders, count(depot) AS split_orders, coalesce(sum(depot), 0)::BIGINT AS depot_days,
  coalesce(sum(d - depot), 0)::BIGINT AS transit_days
FROM d GROUP BY carrier
"""


def promised_window_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and hour at which the promised window starts, the share of deliveries made inside it."""
    delivered = read_deliveries(spark, data_dir).select("carrier", "order_id", "order_date", "delivered_at")
    return shipments.window_hit_rate(delivered, read_updates(spark, data_dir))


PROMISED_WINDOW_HIT_RATE_SQL = f"""
WITH {_LATEST}
SELECT carrier, hour(window_start)::INTEGER AS hour, count(*) AS deliveries,
  count(*) FILTER (WHERE delivered_at <= window_end AND delivered_at >= window_start) AS hits,
  (count(*) FILTER (WHERE delivered_at <= window_end AND delivered_at >= window_start))::DOUBLE / count(*) * 100 AS hit_rate
FROM deliveries JOIN u USING (order_id, order_date)
WHERE delivered_at IS NOT NULL AND window_end >= window_start GROUP BY 1, 2
"""
