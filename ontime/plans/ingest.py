"""Order-entry jobs over raw entered lines: trim, validate, audit and append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.session import work_dir
from ontime.sources import entries, loads
from ontime.sources.tables import read_order_entries

# Java's Unicode white space, written for DuckDB's regular expressions.
_WS = r"[\t\n\x{0B}\f\r\pZ\x{85}]"


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def parse_sql(c: str) -> str:
    """SQL for the strict date check: DATE or NULL."""
    t = trim_sql(c)
    y, m, d = (f"TRY_CAST(split_part({t}, '-', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {y} >= 1 "
            f"AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
            f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END")


def trim_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entered order lines with outer white space stripped from the four order fields."""
    raw = read_order_entries(spark, data_dir).select(
        "source_file", "line_no", "order_id", "city", "expected_date", "delivery_date")
    return entries.trim_fields(raw)


TRIM_ORDER_FIELDS_SQL = f"""
SELECT source_file, line_no, {trim_sql('order_id')} AS order_id, {trim_sql('city')} AS city,
  {trim_sql('expected_date')} AS expected_date, {trim_sql('delivery_date')} AS delivery_date
FROM order_entries
"""


def validate_order_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entered line's two dates checked after trimming, with parsed dates and an accepted flag."""
    raw = read_order_entries(spark, data_dir).select(
        "source_file", "line_no", "expected_date", "delivery_date")
    return entries.validate_entries(raw).select(
        "source_file", "line_no", "expected", "delivered", "valid", "reject_reason")


VALIDATE_ORDER_ENTRIES_SQL = f"""
SELECT source_file, line_no, e AS expected, dd AS delivered, e IS NOT NULL AND dd IS NOT NULL AS valid
FROM (SELECT *, {parse_sql('expected_date')} AS e, {parse_sql('delivery_date')} AS dd FROM order_entries)
"""


def ingest_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, accepted lines and rejected lines after trimming and validation."""
    return entries.audit_by_file(read_order_entries(spark, data_dir))


INGEST_AUDIT_BY_FILE_SQL = f"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE {parse_sql('expected_date')} IS NOT NULL AND {parse_sql('delivery_date')} IS NOT NULL) AS accepted_lines,
  count(*) FILTER (WHERE {parse_sql('expected_date')} IS NULL OR {parse_sql('delivery_date')} IS NULL) AS rejected_lines
FROM order_entries GROUP BY source_file
"""


def order_entry_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid entered lines to an order store; return the rejected lines."""
    raw = read_order_entries(spark, data_dir).select(
        "source_file", "line_no", "order_id", "city", "expected_date", "delivery_date")
    return entries.append_orders(raw, work_dir(spark, "order-store"))


ORDER_ENTRY_APPEND_SQL = f"""
SELECT source_file, line_no, {trim_sql('order_id')} AS order_id, {trim_sql('city')} AS city,
  {trim_sql('expected_date')} AS expected_date, {trim_sql('delivery_date')} AS delivery_date
FROM order_entries WHERE {parse_sql('expected_date')} IS NULL OR {parse_sql('delivery_date')} IS NULL
"""


def order_store_monthly_loads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add every month of arrived order lines that the store lacks; report its KPIs after each load.

    Called again with the same ``store``, it adds only months that are not stored yet.
    """
    log = loads.add_monthly_loads(read_order_entries(spark, data_dir), store or work_dir(spark, "order-store"))
    return loads.running_kpis(log)


ORDER_STORE_MONTHLY_LOADS_SQL = f"""
WITH l AS (SELECT CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS load_month, expected, delivered,
             expected IS NOT NULL AND delivered IS NOT NULL AS ok
           FROM (SELECT arrived_at, {parse_sql('expected_date')} AS expected, {parse_sql('delivery_date')} AS delivered
                 FROM order_entries)),
m AS (SELECT load_month, count(*) FILTER (WHERE ok) AS added_orders,
        count(*) FILTER (WHERE ok AND delivered > expected) AS late FROM l GROUP BY 1),
r AS (SELECT load_month, added_orders, sum(added_orders) OVER (ORDER BY load_month)::BIGINT AS total_orders,
        sum(late) OVER (ORDER BY load_month)::BIGINT AS late_orders FROM m)
SELECT *, total_orders - late_orders AS on_time_orders,
  CASE WHEN total_orders > 0 THEN late_orders::DOUBLE / total_orders * 100 END AS delay_rate
FROM r
"""
