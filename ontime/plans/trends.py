"""Trend jobs: how delay evolves month by month and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontime.operators import backlog
from ontime.operators import trends as tr
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries

D = DELAY_SQL
LATE = f"count(*) FILTER (WHERE {D} > 0)"
MONTH = "CAST(date_trunc('month', expected_date) AS DATE)"
MI = "((year({c}) - 1970) * 12 + month({c}) - 1)"


def _read(spark, data_dir, *cols):
    return read_deliveries(spark, data_dir).select(*cols, "expected_date", "delivery_date")


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay rate, change from the previous month and a three-month moving rate."""
    return tr.monthly_delay_trend(_read(spark, data_dir), 3)


MONTHLY_DELAY_TREND_SQL = f"""
WITH m AS (SELECT {MONTH} AS month, count(*) AS total_orders, {LATE} AS late_orders
           FROM deliveries GROUP BY 1),
x AS (SELECT *, {MI.format(c='month')} AS mi, late_orders::DOUBLE / total_orders * 100 AS delay_rate FROM m)
SELECT a.month, a.total_orders, a.late_orders, a.delay_rate, a.delay_rate - p.delay_rate AS rate_change,
  (SELECT sum(b.late_orders)::DOUBLE / sum(b.total_orders) FROM x b
   WHERE b.mi BETWEEN a.mi - 2 AND a.mi) AS moving_rate
FROM x a LEFT JOIN x p ON p.mi = a.mi - 1
"""


def daily_delay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean delay by promised day with a seven-day trailing, row-weighted moving mean."""
    return tr.daily_moving_average(_read(spark, data_dir), 7)


DAILY_DELAY_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT expected_date AS day, count(*) AS orders, sum({D}) AS s FROM deliveries
           WHERE {D} IS NOT NULL GROUP BY 1)
SELECT day, orders, s::DOUBLE / orders AS mean_delay,
  sum(s) OVER w::DOUBLE / sum(orders) OVER w AS moving_avg_7d
FROM d WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def cumulative_late_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, late orders per month and the running total since its first month."""
    return tr.cumulative_late_by_month(_read(spark, data_dir, "carrier"), "carrier")


CUMULATIVE_LATE_BY_MONTH_SQL = f"""
WITH m AS (SELECT carrier, {MONTH} AS month, {LATE} AS late_orders FROM deliveries GROUP BY 1, 2)
SELECT carrier, month, late_orders,
  sum(late_orders) OVER (PARTITION BY carrier ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_late
FROM m
"""


def carrier_monthly_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by delay rate each month, with movement from the previous month."""
    return tr.monthly_rank_change(_read(spark, data_dir, "carrier"), "carrier")


CARRIER_MONTHLY_RANK_CHANGE_SQL = f"""
WITH m AS (SELECT carrier, {MONTH} AS month, {LATE}::DOUBLE / count(*) * 100 AS delay_rate
           FROM deliveries WHERE carrier IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY delay_rate) AS INTEGER) AS rate_rank FROM m)
SELECT a.carrier, a.month, a.delay_rate, a.rate_rank, CAST(p.rate_rank - a.rate_rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r p ON p.carrier = a.carrier AND p.month = a.month - INTERVAL 1 MONTH
"""


def consecutive_late_days_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the longest run of consecutive promised days on which most orders were late."""
    return tr.longest_bad_streak(_read(spark, data_dir, "carrier"), "carrier")


CONSECUTIVE_LATE_DAYS_BY_CARRIER_SQL = f"""
WITH d AS (SELECT carrier, expected_date AS day, {LATE} * 2 > count(*) AS bad FROM deliveries
           WHERE carrier IS NOT NULL GROUP BY 1, 2),
i AS (SELECT carrier, day, date_diff('day', DATE '1970-01-01', day)
        - row_number() OVER (PARTITION BY carrier ORDER BY day) AS g FROM d WHERE bad),
r AS (SELECT carrier, count(*) AS len, min(day) AS s, max(day) AS e FROM i GROUP BY carrier, g),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY len DESC, s) = 1)
SELECT c.carrier, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, b.s AS streak_start, b.e AS streak_end
FROM (SELECT DISTINCT carrier FROM d) c LEFT JOIN b USING (carrier)
"""


def city_month_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-months whose mean delay departs more than two deviations from the city's usual level."""
    return tr.month_anomalies(_read(spark, data_dir, "city"), "city", 6, 2.0)


CITY_MONTH_DELAY_ANOMALIES_SQL = f"""
WITH m AS (SELECT city, {MONTH} AS month, avg({D}) AS mean_delay FROM deliveries
           WHERE city IS NOT NULL AND {D} IS NOT NULL GROUP BY 1, 2),
z AS (SELECT *, count(*) OVER (PARTITION BY city) AS n, stddev_samp(mean_delay) OVER (PARTITION BY city) AS sd,
        (mean_delay - avg(mean_delay) OVER (PARTITION BY city)) / stddev_samp(mean_delay) OVER (PARTITION BY city) AS z_score
      FROM m)
SELECT city, month, mean_delay, z_score FROM z WHERE n >= 6 AND sd > 0 AND abs(z_score) > 2
"""

BASE_PERIOD = ("2024-01-01", "2024-06-30")
CURRENT_PERIOD = ("2025-01-01", "2025-06-30")


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, KPIs in the first half of 2024 and of 2025 side by side, with the change."""
    return tr.compare_periods(_read(spark, data_dir, "carrier"), "carrier", BASE_PERIOD, CURRENT_PERIOD)


def _period_sql(lo, hi, p):
    f = f"expected_date BETWEEN DATE '{lo}' AND DATE '{hi}'"
    return (f"count(*) FILTER (WHERE {f}) AS {p}_total, "
            f"(count(*) FILTER (WHERE {f} AND {D} > 0))::DOUBLE / nullif(count(*) FILTER (WHERE {f}), 0) * 100 AS {p}_rate, "
            f"avg({D}) FILTER (WHERE {f} AND {D} > 0) AS {p}_avg_late_delay")


COMPARE_PERIODS_SQL = f"""
SELECT *, current_rate - base_rate AS rate_change FROM (
SELECT carrier, {_period_sql(*BASE_PERIOD, 'base')}, {_period_sql(*CURRENT_PERIOD, 'current')}
FROM deliveries WHERE expected_date BETWEEN DATE '{BASE_PERIOD[0]}' AND DATE '{BASE_PERIOD[1]}'
   OR expected_date BETWEEN DATE '{CURRENT_PERIOD[0]}' AND DATE '{CURRENT_PERIOD[1]}'
GROUP BY carrier)
"""

FORECAST_MONTHS = ("2025-07-01", "2025-08-01", "2025-09-01")


def forecast_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, a straight-line trend of monthly mean delay projected three months ahead."""
    return tr.forecast_trend(_read(spark, data_dir, "city"), "city", FORECAST_MONTHS)


FORECAST_MONTHLY_DELAY_SQL = f"""
WITH m AS (SELECT city, {MI.format(c='expected_date')} AS x, avg({D}) AS y FROM deliveries
           WHERE city IS NOT NULL AND {D} IS NOT NULL GROUP BY 1, 2),
f AS (SELECT city, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, count(*) AS months_used FROM m GROUP BY city),
t AS (SELECT unnest([DATE '2025-07-01', DATE '2025-08-01', DATE '2025-09-01']) AS month)
SELECT city, month, CASE WHEN months_used >= 2 THEN a + b * {MI.format(c='month')} END AS forecast_delay, months_used
FROM f, t
"""


def delay_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the past error of the monthly trend forecast beside that of repeating the last month."""
    return tr.forecast_backtest(_read(spark, data_dir, "city"))


DELAY_FORECAST_BACKTEST_SQL = f"""
WITH m AS (SELECT city, {MI.format(c='expected_date')} AS x, avg({D}) AS y FROM deliveries
           WHERE city IS NOT NULL AND {D} IS NOT NULL GROUP BY 1, 2),
t AS (SELECT a.city, a.x, a.y, regr_intercept(b.y, b.x - a.x) AS line, max_by(b.y, b.x) AS last
      FROM m a JOIN m b ON b.city = a.city AND b.x < a.x GROUP BY ALL HAVING count(*) >= 2)
SELECT city, count(*) AS months_tested, median(abs(line - y)) AS line_error, median(abs(last - y)) AS last_error
FROM t GROUP BY city
"""


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every calendar day, how many orders were open at its end and how many of those overdue."""
    return backlog.daily_backlog(read_deliveries(spark, data_dir))


DAILY_ORDER_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (recorded_at) FROM deliveries),
g AS (SELECT order_date, expected_date, delivery_date, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT day, coalesce(sum(n), 0)::BIGINT AS open_orders,
  coalesce(sum(n) FILTER (WHERE expected_date < day), 0)::BIGINT AS overdue_orders
FROM d LEFT JOIN g ON order_date <= day AND (delivery_date IS NULL OR delivery_date > day) GROUP BY day
"""

AS_OF = "2025-06-30"


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priority, the share of orders still undelivered after each number of days, open orders included."""
    df = read_deliveries(spark, data_dir).select("priority", "order_date", "delivery_date")
    return backlog.delivery_curve(df, AS_OF)


DELIVERY_TIME_CURVE_SQL = f"""
WITH r AS (SELECT priority, coalesce(delivery_date <= DATE '{AS_OF}', false) AS done,
             date_diff('day', order_date, CASE WHEN delivery_date <= DATE '{AS_OF}' THEN delivery_date ELSE DATE '{AS_OF}' END) AS days
           FROM deliveries WHERE order_date <= DATE '{AS_OF}' AND (delivery_date IS NULL OR delivery_date >= order_date)),
e AS (SELECT priority, days, count(*) AS delivered FROM r WHERE done GROUP BY 1, 2),
k AS (SELECT e.*, (SELECT count(*) FROM r WHERE r.priority IS NOT DISTINCT FROM e.priority AND r.days >= e.days) AS at_risk FROM e)
SELECT priority, CAST(days AS INTEGER) AS days, at_risk, delivered,
  100 * product(1 - delivered / at_risk) OVER (PARTITION BY priority ORDER BY days) AS open_rate
FROM k
"""
