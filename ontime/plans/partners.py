"""Partner jobs: contact lookups for orders and alerts, and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import partners as pa
from ontime.operators import quality as qa
from ontime.plans.reports import DELAY_SQL
from ontime.session import work_dir
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries, read_partners

D = DELAY_SQL
_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_INTERVALS = f"""p AS (SELECT *, {_KEY.format(c='carrier')} AS k,
  lead(valid_from) OVER (PARTITION BY {_KEY.format(c='carrier')} ORDER BY valid_from, partner_id DESC) AS vt
  FROM carrier_partners)"""
_MATCH = (f"p.k = {_KEY.format(c='d.carrier')} AND p.valid_from <= d.expected_date "
          "AND (p.vt IS NULL OR d.expected_date < p.vt)")


def orders_with_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its carrier's partner contact valid on the promised day."""
    df = read_deliveries(spark, data_dir).select("order_id", "carrier", "expected_date")
    return pa.with_partner(df, read_partners(spark, data_dir)).select(
        "order_id", "carrier", "expected_date", "partner_id", "partner_name", "contact_email",
        "emergency_phone")


ORDERS_WITH_PARTNER_SQL = f"""
WITH {_INTERVALS}
SELECT d.order_id, d.carrier, d.expected_date, p.partner_id, p.partner_name, p.contact_email, p.emergency_phone
FROM deliveries d LEFT JOIN p ON {_MATCH}
"""


def partner_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers that deliver orders but have no partner contact record."""
    df = read_deliveries(spark, data_dir).select("carrier")
    return pa.coverage_gaps(df, read_partners(spark, data_dir))


PARTNER_COVERAGE_GAPS_SQL = f"""
SELECT {_KEY.format(c='carrier')} AS carrier_key, count(*) AS orders FROM deliveries
WHERE carrier IS NOT NULL AND {_KEY.format(c='carrier')} NOT IN
  (SELECT {_KEY.format(c='carrier')} FROM carrier_partners)
GROUP BY 1
"""


def medical_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late medical orders with the carrier's emergency contact, one alert per distinct record."""
    df = read_deliveries(spark, data_dir).where(F.col("order_type") == "medical")
    alerts = qa.delay_alerts(df)
    return pa.with_partner(alerts, read_partners(spark, data_dir),
                           columns=["partner_name", "emergency_phone"]).select(
        "order_id", "city", "carrier", "delay_days", "severity", "partner_name", "emergency_phone")


_ALL = ("order_id, city, region, zone, carrier, priority, order_type, order_size, order_date, "
        "expected_date, delivery_date, delivered_at, delay_reason, notes")
MEDICAL_DELAY_ALERTS_SQL = f"""
WITH {_INTERVALS},
d AS (SELECT DISTINCT {_ALL} FROM deliveries WHERE order_type = 'medical' AND {D} > 0)
SELECT d.order_id, d.city, d.carrier, {D.replace('expected_date', 'd.expected_date').replace('delivery_date', 'd.delivery_date')} AS delay_days,
  CASE WHEN {D.replace('expected_date', 'd.expected_date').replace('delivery_date', 'd.delivery_date')} <= 3 THEN 'moderate' ELSE 'high' END AS severity,
  p.partner_name, p.emergency_phone
FROM d LEFT JOIN p ON {_MATCH}
"""


DIGEST_COLUMNS = ["partner_id", "alert_day", "contact_email", "moderate_alerts", "high_alerts", "order_ids"]


def partner_alert_digest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One digest per partner and day with that day's late orders, written so that each partner's lie apart.

    A partner's digests are in the folder ``partner_id=<id>``; alerts that no partner answers for are in
    the folder of the NULL partition.  Each run replaces the digests under ``out_dir``.
    """
    digest = pa.alert_digest(read_deliveries(spark, data_dir), read_partners(spark, data_dir)).select(*DIGEST_COLUMNS)
    path = sinks.write_table(digest, out_dir or work_dir(spark, "partner-digests"), partition_by=["partner_id"])
    return spark.read.schema(digest.schema).parquet(path).select(*DIGEST_COLUMNS)


PARTNER_ALERT_DIGEST_SQL = f"""
WITH {_INTERVALS},
d AS (SELECT *, date_diff('day', expected_date, delivery_date) AS late FROM (SELECT DISTINCT {_ALL} FROM deliveries WHERE {D} > 0))
SELECT p.partner_id, d.delivery_date AS alert_day, p.contact_email, count(*) FILTER (WHERE late <= 3) AS moderate_alerts,
  count(*) FILTER (WHERE late > 3) AS high_alerts, list(d.order_id ORDER BY d.order_id) AS order_ids
FROM d LEFT JOIN p ON {_MATCH} GROUP BY ALL
"""
