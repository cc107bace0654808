"""Data-quality jobs: spelling variants, repeated ids, replays, stale and overdue records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import quality as qa
from ontime.operators import ranking
from ontime.plans.reports import DELAY_SQL
from ontime.session import work_dir
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries

D = DELAY_SQL
# Python's str.split() white space, written for DuckDB's regular expressions.
_WS = r"[\s\pZ\x{1c}-\x{1f}\x{85}]+"
CITY_KEY_SQL = f"trim(regexp_replace(lower(nfc_normalize(city)), '{_WS}', ' ', 'g'))"


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored spellings each city has once case, spacing and accent encoding are ignored."""
    return qa.city_variants(read_deliveries(spark, data_dir).select("city"), "city")


CITY_NAME_VARIANTS_SQL = f"""
SELECT {CITY_KEY_SQL} AS city_key, count(DISTINCT city) AS spellings, count(*) AS records
FROM deliveries WHERE city IS NOT NULL GROUP BY 1
"""


def average_delay_by_city_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean late delay per city with spelling variants counted as one city."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return qa.average_delay_by_key(df, "city")


AVERAGE_DELAY_BY_CITY_KEY_SQL = f"""
SELECT {CITY_KEY_SQL} AS city_key, avg({D}) AS avg_delay, count(*) AS late_orders
FROM deliveries WHERE {D} > 0 GROUP BY 1
"""


def city_key_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city ranking over spelling-insensitive city keys, so variants do not split a city."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return ranking.rank_groups(qa.average_delay_by_key(df, "city"), "city_key")


CITY_KEY_DELAY_RANKING_SQL = f"""
WITH m AS (SELECT {CITY_KEY_SQL} AS city_key, avg({D}) AS mean FROM deliveries WHERE {D} > 0 GROUP BY 1),
r AS (SELECT city_key, row_number() OVER (ORDER BY mean DESC, city_key ASC NULLS LAST) AS rank,
        CAST(printf('%.2f', mean) AS DOUBLE) AS avg_delay, count(*) OVER () AS n FROM m)
SELECT city_key, CAST(rank AS INTEGER) AS rank, avg_delay,
  avg_delay / max(avg_delay) OVER () * 100 AS share_of_worst,
  CASE WHEN rank = 1 THEN 'worst' WHEN rank <= n // 2 THEN 'bad' ELSE 'good' END AS tier
FROM r
"""


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found in more than one record, with record and distinct-version counts."""
    return qa.duplicate_ids(read_deliveries(spark, data_dir), "order_id")


DUPLICATE_ORDER_IDS_SQL = """
WITH v AS (SELECT order_id, count(*) AS n FROM deliveries GROUP BY ALL_COLUMNS)
SELECT order_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_versions FROM v GROUP BY order_id
HAVING sum(n) >= 2
"""


def late_arriving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery records that landed more than a week after the delivery day."""
    df = read_deliveries(spark, data_dir).select("order_id", "delivery_date", "recorded_at")
    return qa.late_arriving(df, 7)


LATE_ARRIVING_RECORDS_SQL = """
SELECT order_id, delivery_date, recorded_at,
  CAST(date_diff('day', delivery_date, CAST(timezone('UTC', recorded_at) AS DATE)) AS INTEGER) AS lag_days
FROM deliveries WHERE delivery_date IS NOT NULL
  AND date_diff('day', delivery_date, CAST(timezone('UTC', recorded_at) AS DATE)) > 7
"""

AS_OF = "2025-06-30"


def overdue_undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undelivered orders already past their promised day on 2025-06-30, with days overdue."""
    df = read_deliveries(spark, data_dir).select("order_id", "city", "priority", "expected_date",
                                                 "delivery_date")
    return qa.overdue_undelivered(df, AS_OF).drop("delivery_date")


OVERDUE_UNDELIVERED_ORDERS_SQL = f"""
SELECT order_id, city, priority, expected_date,
  CAST(date_diff('day', expected_date, DATE '{AS_OF}') AS INTEGER) AS days_overdue
FROM deliveries WHERE delivery_date IS NULL AND expected_date < DATE '{AS_OF}'
"""

ALERT_COLUMNS = ["order_id", "city", "carrier", "delay_days", "severity", "recorded_at"]


def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per late record of moderate or higher severity; replays alert once."""
    return qa.delay_alerts(read_deliveries(spark, data_dir)).select(*ALERT_COLUMNS)


DELAY_ALERTS_SQL = f"""
SELECT order_id, city, carrier, {D} AS delay_days,
  CASE WHEN {D} <= 3 THEN 'moderate' ELSE 'high' END AS severity, min(recorded_at) AS recorded_at
FROM deliveries WHERE {D} > 0 GROUP BY ALL_BUT_RECORDED
"""


def dedupe_replayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove replayed records, keep each once at its first landing time, store and read back."""
    clean = qa.dedupe_records(read_deliveries(spark, data_dir))
    path = sinks.write_table(clean, work_dir(spark, "deduped-deliveries"))
    return spark.read.parquet(path)


DEDUPE_REPLAYED_ORDERS_SQL = """
SELECT order_id, city, carrier, expected_date, delivery_date, delay_reason, min(recorded_at) AS recorded_at
FROM deliveries GROUP BY ALL_BUT_RECORDED
"""


def upsert_latest(spark: SparkSession, updates: DataFrame, table_dir: str,
                  key: str = "order_id", landed: str = "recorded_at") -> DataFrame:
    """Merge ``updates`` into the current-state table at ``table_dir``; returns the new state.

    The new state keeps, per key, the latest landed version among the old
    state and the updates, and is committed as the table's next version.
    """
    current = sinks.read_current(spark, table_dir)
    merged = updates if current is None else current.unionByName(updates)
    path = sinks.commit_version(spark, qa.latest_versions(merged, key, landed), table_dir)
    return spark.read.parquet(path)


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current-state table with one row per order id, the latest recorded version winning."""
    table = work_dir(spark, "order-state")
    return upsert_latest(spark, read_deliveries(spark, data_dir), table)


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "city region zone carrier priority order_type order_size order_date expected_date "
    "delivery_date delivered_at delay_reason notes").split())

# Ties at the latest recorded_at go to the greatest remaining columns, in table order.
LATEST_ORDER_VERSIONS_SQL = f"""
SELECT order_id, city, carrier, expected_date, delivery_date, recorded_at FROM deliveries
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC, {_TIE_ORDER}) = 1
"""

_ALL = ("order_id, city, region, zone, carrier, priority, order_type, order_size, order_date, "
        "expected_date, delivery_date, delivered_at, delay_reason, notes")
DUPLICATE_ORDER_IDS_SQL = DUPLICATE_ORDER_IDS_SQL.replace("ALL_COLUMNS", _ALL + ", recorded_at")
DELAY_ALERTS_SQL = DELAY_ALERTS_SQL.replace("ALL_BUT_RECORDED", _ALL)
DEDUPE_REPLAYED_ORDERS_SQL = DEDUPE_REPLAYED_ORDERS_SQL.replace("ALL_BUT_RECORDED", _ALL)


def quarantine(orders: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split stored orders by whether their own dates contradict each other; return clean and quarantined rows.

    The parts are written one after the other, as ``failed=false`` and ``failed=true`` under ``out_dir``,
    replacing an earlier run.  Rows so go to their part as they are read; one write of both would first
    sort them in memory.  An error says so if the parts do not add up to the orders.
    """
    spark = orders.sparkSession
    checked = orders.withColumn("failed_checks", qa.failed_date_checks())
    failed = F.size("failed_checks") > 0
    sinks.replace_partition(checked.where(~failed), out_dir, "failed", "false")
    sinks.replace_partition(checked.where(failed), out_dir, "failed", "true")
    both = spark.read.schema(checked.schema.add("failed", "boolean")).parquet(out_dir)
    written, expected = both.count(), orders.count()
    if written != expected:
        raise RuntimeError(f"{written} rows were written for {expected} orders")
    return both.where("NOT failed").drop("failed", "failed_checks"), both.where("failed").drop("failed")


def quarantine_contradictory_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set apart stored orders whose own dates contradict each other, and store the clean rest."""
    _, failed = quarantine(read_deliveries(spark, data_dir), out_dir or work_dir(spark, "date-checks"))
    return failed.select("order_id", "order_date", "expected_date", "delivery_date", "delivered_at", "recorded_at", "failed_checks")


QUARANTINE_CONTRADICTORY_ORDERS_SQL = """
SELECT order_id, order_date, expected_date, delivery_date, delivered_at, recorded_at, failed_checks
FROM (SELECT *, list_filter([
    CASE WHEN expected_date < order_date THEN 'promised_before_order' END,
    CASE WHEN delivery_date < order_date THEN 'delivered_before_order' END,
    CASE WHEN delivered_at IS NOT NULL AND delivery_date IS DISTINCT FROM CAST(delivered_at AS DATE) THEN 'time_contradicts_date' END,
    CASE WHEN delivery_date > CAST(timezone('UTC', recorded_at) AS DATE) + 1 THEN 'landed_before_delivery' END],
    lambda x: x IS NOT NULL) AS failed_checks FROM deliveries)
WHERE len(failed_checks) > 0
"""
