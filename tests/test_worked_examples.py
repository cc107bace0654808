"""Breakdowns, trends, causes, alerts and rankings on hand-worked orders with NULL keys, ties and calendar gaps."""

import datetime as dt

import pytest

from ontime.operators import breakdowns as bd
from ontime.operators import causes, delays, metrics, partners, quality, ranking, trends
from ontime.plans import publishing

UTC = dt.timezone.utc
SCHEMA = ("order_id string, city string, region string, zone string, carrier string, priority string, order_size int, "
          "expected_date date, delivery_date date, delivered_at timestamp_ntz, delay_reason string, recorded_at timestamp")


def order(i, promised, delay, city="A", region="N", zone="N1", carrier="X", priority="economy", size=1, hour=9, reason=None, landed=1):
    delivered = None if delay is None else promised + dt.timedelta(delay)
    at = None if delay is None or hour is None else dt.datetime.combine(delivered, dt.time(hour))
    return (i, city, region, zone, carrier, priority, size, promised, delivered, at, reason, dt.datetime(2025, 1, landed, tzinfo=UTC))


MON, SUN = dt.date(2024, 1, 1), dt.date(2024, 1, 7)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        order("1", MON, 4, reason=" wx-01 "), order("2", MON, 2, city="B", zone="N2", reason="WX-01", size=5),
        order("3", SUN, 0, city=None, carrier=None, hour=None, size=6), order("4", SUN, -3, city="B", carrier="Y", priority=None, size=50),
        order("5", dt.date(2024, 3, 31), 3, city=None, region="S", zone="S1", carrier="Y", reason="??", size=51, hour=23),
        order("6", dt.date(2024, 3, 31), None, region=None, zone=None, size=None)], SCHEMA)


def kpis(frame, *keys):
    """Total, late and on-time orders, rate and mean late delay by key."""
    return {tuple(r[k] for k in keys): (r.total_orders, r.late_orders, r.on_time_orders, round(r.delay_rate, 3), r.avg_late_delay)
            for r in frame.collect()}


def test_periods(orders):
    def by(grain):
        rows = bd.delays_by_period(orders, grain)
        return {key[0]: value for key, value in kpis(rows, rows.columns[0]).items()}

    late, gap = (2, 2, 0, 100.0, 3.0), (2, 1, 1, 50.0, 3.0)
    none = (2, 0, 2, 0.0, None)
    assert by("day") == {MON: late, SUN: none, dt.date(2024, 3, 31): gap}
    assert by("week") == {MON: (4, 2, 2, 50.0, 3.0), dt.date(2024, 3, 25): gap}
    assert by("month") == {MON: (4, 2, 2, 50.0, 3.0), dt.date(2024, 3, 1): gap}
    assert by("weekday") == {1: late, 7: (4, 1, 3, 25.0, 3.0)}
    assert {k: v[:2] for k, v in by("hour").items() if k is not None} == {9: (3, 2), 23: (1, 1)}


def test_geography_has_subtotals_and_tells_missing_keys_from_totals(orders):
    found = bd.delays_by_geography(orders).collect()
    totals = sorted((r.total_orders, r.late_orders) for r in found)
    # Cities: 1, 1, 1, 1, 1, 1; zones: N1 3, N2 1, S1 1, none 1; regions: N 4, S 1, none 1; and all.
    assert totals == sorted([(1, 1), (1, 1), (1, 0), (1, 0), (1, 1), (1, 0), (3, 1), (1, 1), (1, 1), (1, 0), (4, 2), (1, 1), (1, 0), (6, 3)])


def test_attributes(orders):
    got = kpis(bd.delays_by_attributes(orders, {"size_band": bd.size_band(), "priority": orders.priority}), "attribute", "value")
    assert {k: v[:2] for k, v in got.items()} == {
        ("size_band", "small"): (2, 2), ("size_band", "medium"): (2, 0), ("size_band", "large"): (1, 1), ("size_band", None): (1, 0),
        ("priority", "economy"): (5, 3), ("priority", None): (1, 0)}


def test_scorecard_ranks_and_gaps(orders):
    got = {r.carrier: (r.total_orders, r.rate_rank, r.rate_gap) for r in bd.carrier_scorecard(orders).collect()}
    # X: 2 of 3 late, Y: 1 of 2, all with a carrier: 3 of 5.
    assert got == {"X": (3, 2, pytest.approx(200 / 3 - 60)), "Y": (2, 1, pytest.approx(-10))}


def test_statistics(orders):
    row = bd.delay_statistics(orders, []).first()
    assert (row.early_orders, row.exact_orders, row.unknown_orders, row.min_delay, row.max_delay) == (1, 1, 1, -3, 4)
    assert (row.mean_delay, row.median_delay) == (pytest.approx(1.2), 2.0)  # of -3, 0, 2, 3 and 4
    assert row.p90_delay == pytest.approx(3.6)
    assert row.stddev_delay == pytest.approx((30.8 / 4) ** 0.5)


def test_causes(spark, orders):
    pareto = causes.cause_pareto(orders).collect()
    assert {r.reason: (r.late_orders, r.late_days, round(r.cumulative_share, 2)) for r in pareto} == {
        "WX-01": (2, 6, 66.67), "??": (1, 3, 100.0)}
    reasons = spark.createDataFrame([("WX-01", "weather")], "reason_code string, category string")
    assert {(r.carrier, r.category): (r.late_orders, r.late_days, r.share) for r in causes.category_breakdown(orders, reasons).collect()} == {
        ("X", "weather"): (2, 6, 100.0), ("Y", "unknown"): (1, 3, 100.0)}


def test_trend_over_a_calendar_gap(orders):
    got = {r.month.month: (r.delay_rate, r.rate_change, r.moving_rate) for r in trends.monthly_delay_trend(orders).collect()}
    assert got == {1: (50.0, None, 0.5), 3: (50.0, None, 0.5)}  # no change across the missing February
    average = {r.day: (r.mean_delay, r.moving_avg_7d) for r in trends.daily_moving_average(orders).collect()}
    assert average == {MON: (3.0, 3.0), SUN: (-1.5, 0.75), dt.date(2024, 3, 31): (3.0, 3.0)}


def test_forecast_follows_the_line_through_gaps(spark):
    rows = [order(str(m), dt.date(2025, m, 1), d) for m, d in ((1, 1), (3, 3), (4, 4))] + [order("9", dt.date(2025, 1, 1), 5, city="one")]
    got = {(r.city, r.month.month): (r.forecast_delay, r.months_used) for r in trends.forecast_trend(
        spark.createDataFrame(rows, SCHEMA), months=("2025-07-01",)).collect()}
    assert got == {("A", 7): (pytest.approx(7.0), 3), ("one", 7): (None, 1)}


def test_periods_side_by_side(orders):
    got = {r.carrier: (r.base_total, r.base_rate, r.current_total, r.current_rate, r.rate_change) for r in trends.compare_periods(
        orders, "carrier", ("2024-01-01", "2024-01-07"), ("2024-03-01", "2024-03-31")).collect()}
    assert got == {"X": (2, 100.0, 1, 0.0, -100.0), "Y": (1, 0.0, 1, 100.0, 100.0), None: (1, 0.0, 0, None, None)}


def test_flags_and_severity(orders):
    flagged = {r.order_id: r.is_delayed for r in delays.detect_delays(orders, 2).collect()}
    assert flagged == {"1": True, "2": False, "3": False, "4": False, "5": True, "6": None}
    assert {r.order_id for r in delays.delayed_orders(orders).collect()} == {"1", "2", "5"}
    severity = {r.order_id: r.severity for r in delays.with_severity(orders).collect()}
    assert severity == {"1": "high", "2": "moderate", "3": "low", "4": "low", "5": "moderate", "6": None}


def test_alerts_by_least_severity(spark, orders):
    again = orders.unionByName(spark.createDataFrame([order("1", MON, 4, reason=" wx-01 ", landed=9)], SCHEMA))
    for least, ids in (("low", ["1", "2", "3", "4", "5"]), ("moderate", ["1", "2", "5"]), ("high", ["1"])):
        alerts = quality.delay_alerts(again, min_severity=least).collect()
        assert sorted(r.order_id for r in alerts) == ids
        assert {r.recorded_at.astimezone(UTC).day for r in alerts} == {1}
    with pytest.raises(ValueError, match="severe"):
        quality.delay_alerts(orders, min_severity="severe")


def test_partner_of_the_promised_day(spark, orders):
    # Made-up partner records; the first starts the day after the first orders were promised.
    contacts = spark.createDataFrame([(1, " x ", dt.date(2024, 1, 2)), (2, "X", dt.date(2024, 3, 31)), (3, "Y", MON)],
                                     "partner_id long, carrier string, valid_from date")
    found = partners.with_partner(orders, contacts, columns=["partner_id"]).collect()
    assert {r.order_id: r.partner_id for r in found} == {"1": None, "2": None, "3": None, "4": 3, "5": 3, "6": 2}


def test_all_cities_worst_first(spark, orders):
    more = orders.unionByName(spark.createDataFrame([order("7", MON, 3, city="C"), order("8", MON, 3, city="")], SCHEMA))
    rows = ranking.sort_by_delay(metrics.average_delay(more, "city")).collect()
    assert [(r.city, r.avg_delay) for r in rows] == [("A", 4.0), ("", 3.0), ("C", 3.0), (None, 3.0), ("B", 2.0)]


def test_each_run_replaces_the_dashboard(spark, sf001, scratch):
    first = publishing.dashboard_report(spark, sf001, scratch).count()
    assert publishing.dashboard_report(spark, sf001, scratch).count() == first
    total = publishing.menu_analysis_summary(spark, sf001, scratch).first().total_orders
    assert spark.read.parquet(f"{scratch}/details").count() == total
