"""Lasting changes, carrier suggestions and the analysis table, on hand-worked orders."""

import datetime as dt

import pytest

from ontime.operators import prepared, shifts, suggestions
from ontime.plans import planning

MONDAY = dt.date(2024, 1, 8)


def week_rows(city, week, late, on_time):
    promised = MONDAY + dt.timedelta(7 * week + 3)
    return [(city, promised, promised + dt.timedelta(n < late)) for n in range(late + on_time)]


def test_the_week_of_a_lasting_change(spark):
    found = week_rows("A", 0, 0, 20) + week_rows("A", 1, 0, 20) + week_rows("A", 5, 40, 0)
    found += week_rows("always late", 0, 40, 0) + week_rows("always late", 1, 40, 0)
    found += week_rows("few", 0, 0, 29) + week_rows("few", 1, 40, 0)
    found += week_rows("same", 0, 10, 30) + week_rows("same", 1, 11, 29)
    # Two equally strong changes: the earlier week counts.
    found += week_rows("back", 0, 0, 40) + week_rows("back", 1, 40, 0) + week_rows("back", 2, 0, 40)
    found += week_rows(None, 0, 0, 40) + week_rows(None, 1, 40, 0) + [("A", MONDAY, None)] * 50
    df = spark.createDataFrame(found, "city string, expected_date date, delivery_date date")
    got = {r.city: tuple(r)[1:] for r in shifts.delay_shifts(df).collect()}
    assert got == {"A": (MONDAY + dt.timedelta(35), 0, 100, pytest.approx(80)),
                   "back": (MONDAY + dt.timedelta(7), 0, 50, pytest.approx(30))}


PARTNERS = "partner_id long, carrier string, service_regions array<string>, valid_from date"


def test_suggested_carriers(spark):
    early, later = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    partners = spark.createDataFrame([
        (1, "Swift", ["north"], early), (2, "Swift", ["south"], later), (3, "Calm", ["north", "south"], early),
        (4, "Brisk", ["north"], early), (5, "New", ["north"], early)], PARTNERS)

    def past(carrier, late, on_time):
        return [("old", "north", "high", carrier, early, early + dt.timedelta(n < late)) for n in range(late + on_time)]

    found = past(" SWIFT ", 1, 9) + past("Calm", 2, 8) + past("Brisk", 4, 16) + past("New", 0, 9)
    asked = [("a", "north", "high", early), ("a", "north", "high", early), ("b", "north", "high", later),
             ("c", "south", "high", early), ("d", None, "high", early), ("e", "north", None, early)]
    found += [(i, region, priority, None, day, None) for i, region, priority, day in asked]
    orders = spark.createDataFrame(
        found, "order_id string, region string, priority string, carrier string, expected_date date, delivery_date date")
    got = sorted((r.order_id, r.suggested_carrier, r.late_rate)
                 for r in suggestions.suggest_carriers(orders, partners, least_orders=10).collect())
    # From 2025 on Swift no longer serves the north; Brisk and Calm tie at 20 percent.
    assert got == [("a", "Swift", 10), ("a", "Swift", 10), ("b", "Brisk", 20), ("c", None, None), ("d", None, None),
                   ("e", None, None)]


def test_prepared_orders_are_neither_lost_nor_multiplied(spark, scratch):
    day = dt.date(2024, 3, 30)
    noon = dt.datetime(2024, 4, 9, 12)
    first = ("7", " Sa\u0303o  Paulo ", "south", " Calm", "high", "food", day, day, day + dt.timedelta(4), " wx-01 ", "n")
    other = (*first[:-1], "another note")
    blank = ("8", None, None, None, None, "food", day, dt.date(2024, 4, 2), None, None, None)
    deliveries = spark.createDataFrame(
        [(*first, noon), (*first, noon + dt.timedelta(1)), (*other, noon), (*blank, noon)],
        "order_id string, city string, region string, carrier string, priority string, order_type string, order_date date, "
        "expected_date date, delivery_date date, delay_reason string, notes string, recorded_at timestamp")
    reasons = spark.createDataFrame([("WX-01", "weather")], "reason_code string, category string")
    updates = spark.createDataFrame(
        [(1, "7", day, noon, None), (2, "7", day, noon, day), (3, "7", day, noon - dt.timedelta(1), None)],
        "update_id long, order_id string, order_date date, updated_at timestamp, handed_over date")
    partners = spark.createDataFrame([(5, "CALM", [], day), (4, "Calm", [], day), (6, "Calm", [], day + dt.timedelta(1))], PARTNERS)
    orders = prepared.prepared_orders(deliveries, reasons, updates, partners)
    for _ in range(2):  # a second run replaces the first
        stored = planning.store_prepared_orders(orders, f"{scratch}/orders")
    got = sorted(map(tuple, stored.drop("month").collect()))
    known = ("7", "são paulo", "south", "calm", "high", "food", day, day, day + dt.timedelta(4), 4, "high", "weather", day, 4)
    assert got == [known, known, ("8", None, None, None, None, "food", day, dt.date(2024, 4, 2), *[None] * 6)]
    assert {r.month for r in stored.collect()} == {dt.date(2024, 3, 1), dt.date(2024, 4, 1)}
