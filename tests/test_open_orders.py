"""Backlog, delivery curve, forecast backtest and date checks on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from ontime.operators import backlog, trends
from ontime.plans import quality

UTC = dt.timezone.utc


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_backlog_counts_open_and_overdue_orders(spark):
    rows = [("a", 0, 1, 3), ("a", 0, 1, 3), ("a", 0, 1, 4), ("b", 1, 0, None), ("c", 2, 9, 2), ("d", 5, 6, 2), ("e", 6, 6, None)]
    df = spark.createDataFrame([(i, day(o), day(e), None if d is None else day(d), dt.datetime(2024, 2, n + 1, tzinfo=UTC))
                                for n, (i, o, e, d) in enumerate(rows)],
                               "order_id string, order_date date, expected_date date, delivery_date date, recorded_at timestamp")
    # The second row repeats the first; b was overdue when placed; c and d were delivered by their order date.
    assert [tuple(r) for r in backlog.daily_backlog(df).orderBy("day").collect()] == [
        (day(0), 2, 0), (day(1), 3, 1), (day(2), 3, 3), (day(3), 2, 2), (day(4), 1, 1), (day(5), 1, 1), (day(6), 2, 1)]
    assert backlog.daily_backlog(df.limit(0)).collect() == []


def test_delivery_curve_counts_orders_still_open(spark):
    # Watched until day 10: deliveries after 1, 2, 2 and 5 days; open for 3 and 10 days; one delivered later counts as open for 4.
    rows = [("x", 0, 1), ("x", 0, 2), ("x", 3, 5), ("x", 1, 6), ("x", 7, None), ("x", 0, None), ("x", 6, 12),
            ("x", 11, 12), ("x", 5, 4), (None, 0, 0), (None, 10, None), ("open", 0, None)]
    df = spark.createDataFrame([(p, day(o), None if d is None else day(d)) for p, o, d in rows],
                               "priority string, order_date date, delivery_date date")
    got = {(r.priority, r.days): tuple(r)[2:] for r in backlog.delivery_curve(df, day(10).isoformat()).collect()}
    assert {k: v[:2] for k, v in got.items()} == {("x", 1): (7, 1), ("x", 2): (6, 2), ("x", 5): (2, 1), (None, 0): (2, 1)}
    assert [got["x", n][2] for n in (1, 2, 5)] == pytest.approx([100 * 6 / 7, 100 * 4 / 7, 100 * 2 / 7])
    assert got[None, 0][2] == pytest.approx(50)


def test_backtest_uses_earlier_months_only(spark):
    def order(city, month, delay):
        promised = dt.date(2024, month, 10)
        return city, promised, None if delay is None else promised + dt.timedelta(delay)

    # Means 1, 2 and 6 in months 1, 2 and 4: the line says 4, the last month 2.  Then 5 in month 5: the line through
    # the first three gives 15/2 - 5/14 = 50/7, the last month 6.
    rows = [order("A", 1, 1), order("A", 2, 1), order("A", 2, 3), order("A", 4, 6), order("A", 5, 5), order("A", 5, None),
            order("B", 1, 1), order("B", 9, 1), order(None, 1, 1), order(None, 2, 1), order(None, 3, 1)]
    df = spark.createDataFrame(rows, "city string, expected_date date, delivery_date date")
    found = trends.forecast_backtest(df).collect()
    xs, ys = (1, 2, 4), (1, 2, 6)
    slope = (3 * sum(x * y for x, y in zip(xs, ys)) - sum(xs) * sum(ys)) / (3 * sum(x * x for x in xs) - sum(xs) ** 2)
    second = abs(sum(ys) / 3 + slope * (5 - sum(xs) / 3) - 5)
    assert [(r.city, r.months_tested) for r in found] == [("A", 2)]
    assert found[0].line_error == pytest.approx((2 + second) / 2)
    assert found[0].last_error == pytest.approx((4 + 1) / 2)


def test_quarantine_splits_all_orders(spark, scratch):
    noon = dt.timedelta(hours=12)

    def row(i, ordered, promised, delivered, at, landed):
        clock = None if at is None else dt.datetime.combine(day(at), dt.time(12))
        return (i, day(ordered), day(promised), None if delivered is None else day(delivered), clock,
                dt.datetime.combine(day(landed), dt.time(), UTC) + noon)

    rows = [row("fine", 1, 2, 40, 40, 40), row("fine", 1, 2, 40, 40, 40), row("zone", 1, 2, 3, None, 2), row("open", 1, 2, None, None, 1),
            row("all", 5, 4, 3, 2, 1), row("early", 5, 4, None, None, 9), row("clock", 1, 2, None, 3, 9)]
    df = spark.createDataFrame(rows, "order_id string, order_date date, expected_date date, delivery_date date, "
                                     "delivered_at timestamp_ntz, recorded_at timestamp")
    for _ in range(2):
        clean, failed = quality.quarantine(df, f"{scratch}/checks")
    assert clean.columns == df.columns
    assert sorted(r.order_id for r in clean.collect()) == ["fine", "fine", "open", "zone"]
    assert {r.order_id: r.failed_checks for r in failed.collect()} == {
        "all": ["promised_before_order", "delivered_before_order", "time_contradicts_date", "landed_before_delivery"],
        "early": ["promised_before_order"], "clock": ["time_contradicts_date"]}


def test_quarantine_does_not_sort_orders_to_write_them(spark, scratch, monkeypatch):
    def partitioned(*_):
        raise AssertionError("a write that splits rows by value sorts them all first")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partitioned)
    df = spark.sql("SELECT date'2024-01-02' AS order_date, date'2024-01-01' + int(id) AS expected_date, NULL::date AS delivery_date, "
                   "NULL::timestamp_ntz AS delivered_at, timestamp'2024-01-02 00:00:00' AS recorded_at FROM range(5)")
    clean, failed = quality.quarantine(df, f"{scratch}/checks")
    assert (clean.count(), failed.count()) == (4, 1)
