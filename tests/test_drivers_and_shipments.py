"""Root-cause combinations, shipment stages and windows, and partner digests on hand-worked rows."""

import datetime as dt

import pytest

from ontime.operators import drivers, partners, shipments
from ontime.plans import partners as partner_jobs

UTC = dt.timezone.utc


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_only_combinations_above_all_their_parts(spark):
    # 20 of 100 orders are late: all 10 that are both north and by post, and 10 of the 40 others by post.
    rows = ([("north", "post", 1)] * 10 + [("south", "post", 1)] * 10 + [("south", "post", 0)] * 30
            + [("north", "rail", 0)] * 30 + [("south", "rail", 0)] * 19 + [(None, "rail", 0)] + [("south", "air", None)] * 50)
    df = spark.createDataFrame([(r, c, day(0), None if late is None else day(late)) for r, c, late in rows],
                               "region string, carrier string, expected_date date, delivery_date date")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in drivers.driver_combinations(df, ("region", "carrier")).collect()}
    assert got == {("north", None): (40, 10, 25.0, pytest.approx(1.25)), (None, "post"): (50, 20, 40.0, pytest.approx(2.0)),
                   ("north", "post"): (10, 10, 100.0, pytest.approx(5.0))}
    rare = drivers.driver_combinations(df, ("region", "carrier"), min_percent=11)
    assert {tuple(r)[:2] for r in rare.collect()} == {("north", None), (None, "post")}
    assert drivers.driver_combinations(df.limit(0), ("region", "carrier")).collect() == []


UPDATES = "update_id long, order_id string, order_date date, handover_due date, handed_over date, updated_at timestamp, " \
          "window_start timestamp_ntz, window_end timestamp_ntz"


def update(i, order, due, handed, at, window=None):
    start, end = window or (None, None)
    return i, order, day(0), day(due), None if handed is None else day(handed), dt.datetime(2024, 1, 1, at, tzinfo=UTC), start, end


def test_days_late_by_stage(spark):
    deliveries = spark.createDataFrame(
        [("X", "1", day(0), day(5), day(9)), ("X", "1", day(0), day(5), day(9)), ("X", "01", day(0), day(5), day(6)),
         ("X", "1", day(1), day(5), day(6)), (None, "2", day(0), day(5), day(7)), ("Y", "2", day(0), day(5), day(5))],
        "carrier string, order_id string, order_date date, expected_date date, delivery_date date")
    updates = spark.createDataFrame([update(1, "1", 2, 9, 1), update(2, "1", 2, 8, 5), update(3, "1", 2, 3, 5),
                                     update(4, "2", 2, 1, 1), update(5, "01", 2, 4, 1), update(6, "01", 2, None, 2)], UPDATES)
    got = {r.carrier: tuple(r)[1:] for r in shipments.delay_by_stage(deliveries, updates).collect()}
    # Order 1: the later update, then the larger id, says one day late at the depot, so three of four in transit, twice.
    assert got == {"X": (4, 2, 2, 6), None: (1, 1, -1, 3)}


def test_deliveries_inside_the_promised_window(spark):
    def clock(n, hour, minute=0):
        return dt.datetime.combine(day(n), dt.time(hour, minute))

    deliveries = spark.createDataFrame(
        [("X", "1", day(0), clock(3, 9)), ("X", "1", day(0), clock(3, 11)), ("X", "1", day(0), clock(3, 11, 1)), ("X", "1", day(0), clock(4, 10)),
         ("X", "1", day(0), None), ("X", "2", day(0), clock(4, 1)), ("X", "3", day(0), clock(3, 9)), ("X", "4", day(0), clock(3, 9))],
        "carrier string, order_id string, order_date date, delivered_at timestamp_ntz")
    updates = spark.createDataFrame(
        [update(1, "1", 1, 1, 2, (clock(3, 9), clock(3, 11))), update(2, "2", 1, 1, 2, (clock(3, 22), clock(4, 2))),
         update(3, "3", 1, 1, 2, (clock(3, 9), clock(3, 8))), update(4, "4", 1, 1, 2, (clock(3, 9), clock(3, 11))),
         update(5, "4", 1, 1, 3, (clock(3, 9), None))], UPDATES)
    got = {(r.carrier, r.hour): tuple(r)[2:] for r in shipments.window_hit_rate(deliveries, updates).collect()}
    assert got == {("X", 9): (4, 2, 50.0), ("X", 22): (1, 1, 100.0)}


def alert_rows(spark):
    rows = [("9", " post ", 1, 3, 1), ("10", "POST", 1, 5, 1), ("10", "POST", 1, 5, 2), ("10", "Post", 0, 5, 1), ("7", "rail", 1, 3, 1),
            ("7", None, 1, 3, 1), ("8", "Post", 3, 3, 1)]
    deliveries = spark.createDataFrame([(i, "Oslo", c, day(e), day(d), dt.datetime(2024, 3, landed, tzinfo=UTC)) for i, c, e, d, landed in rows],
                                       "order_id string, city string, carrier string, expected_date date, delivery_date date, recorded_at timestamp")
    # Made-up partner addresses.
    contacts = spark.createDataFrame(
        [(3, "Post", "old@example.com", day(-9)), (2, "Post", "new@example.com", day(1)), (4, "Post", "tie@example.com", day(1)),
         (5, "rail", "rail@example.com", day(2))], "partner_id long, carrier string, contact_email string, valid_from date")
    return deliveries, contacts


def test_partner_digest(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in partners.alert_digest(*alert_rows(spark)).collect()}
    assert got == {(2, day(3), "new@example.com"): (1, 0, ["9"]), (2, day(5), "new@example.com"): (0, 1, ["10"]),
                   (3, day(5), "old@example.com"): (0, 1, ["10"]), (None, day(3), None): (2, 0, ["7", "7"])}


def test_each_partner_digest_lies_apart(spark, sf001, scratch):
    out = f"{scratch}/digests"
    digests = partner_jobs.partner_alert_digest(spark, sf001, out)
    first = digests.where("partner_id IS NOT NULL").first().partner_id
    alone = spark.read.parquet(f"{out}/partner_id={first}")
    total = digests.count()
    assert alone.count() == digests.where(f"partner_id = {first}").count() > 0
    assert partner_jobs.partner_alert_digest(spark, sf001, out).count() == total
