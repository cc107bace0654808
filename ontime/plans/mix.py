"""Jobs that compare delay rates with the mix of orders taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import mix
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries

COLUMNS = ["region", "carrier", "priority", "order_type", "expected_date", "delivery_date"]
BASE, CURRENT = ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30")


def carrier_rates_for_equal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's late orders beside the number expected for its own mix of orders."""
    return mix.rates_for_equal_mix(read_deliveries(spark, data_dir).select(*COLUMNS))


CARRIER_RATES_FOR_EQUAL_MIX_SQL = f"""
WITH r AS (SELECT carrier, region, priority, order_type, CAST({DELAY_SQL} > 0 AS INTEGER) AS late FROM deliveries
           WHERE carrier IS NOT NULL AND delivery_date IS NOT NULL),
e AS (SELECT *, avg(late) OVER (PARTITION BY region, priority, order_type) AS share FROM r)
SELECT carrier, count(*) AS orders, sum(late)::BIGINT AS late_orders, sum(share) AS expected_late,
  sum(late) / nullif(sum(share), 0) AS late_ratio,
  sum(late) / nullif(sum(share), 0) * (SELECT avg(late) * 100 FROM r) AS adjusted_rate
FROM e GROUP BY carrier
"""


def delay_rate_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the delay rate's change between two half-years comes from later groups, and from their mix."""
    return mix.rate_change_causes(read_deliveries(spark, data_dir).select(*COLUMNS), BASE, CURRENT)


DELAY_RATE_CHANGE_CAUSES_SQL = f"""
WITH r AS (SELECT *, {DELAY_SQL} > 0 AS late, expected_date < DATE '2024-07-01' AS old FROM deliveries
           WHERE delivery_date IS NOT NULL AND (expected_date BETWEEN DATE '{BASE[0]}' AND DATE '{BASE[1]}'
             OR expected_date BETWEEN DATE '{CURRENT[0]}' AND DATE '{CURRENT[1]}')),
t AS (SELECT count(*) FILTER (WHERE old) AS n0, count(*) FILTER (WHERE NOT old) AS n1,
        100.0 * count(*) FILTER (WHERE old AND late) / n0 AS all0, 100.0 * count(*) FILTER (WHERE NOT old AND late) / n1 AS all1 FROM r),
v AS ({' UNION ALL '.join(f"SELECT '{a}' AS attribute, {a} AS value, old, late FROM r" for a in mix.ATTRIBUTES)}),
g AS (SELECT attribute, value, 100.0 * count(*) FILTER (WHERE old) / any_value(n0) AS s0, 100.0 * count(*) FILTER (WHERE NOT old) / any_value(n1) AS s1,
        100.0 * count(*) FILTER (WHERE old AND late) / nullif(count(*) FILTER (WHERE old), 0) AS r0,
        100.0 * count(*) FILTER (WHERE NOT old AND late) / nullif(count(*) FILTER (WHERE NOT old), 0) AS r1,
        any_value((all0 + all1) / 2) AS typical FROM v, t WHERE n0 > 0 AND n1 > 0 GROUP BY 1, 2)
SELECT attribute, value, s0 AS base_share, s1 AS current_share, r0 AS base_rate, r1 AS current_rate,
  (s0 + s1) / 200 * (coalesce(r1, r0) - coalesce(r0, r1)) AS rate_effect,
  (s1 - s0) / 100 * ((coalesce(r0, r1) + coalesce(r1, r0)) / 2 - typical) AS mix_effect
FROM g
"""
