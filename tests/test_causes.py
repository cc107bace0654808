"""Cause analysis on hand-worked rows."""

import datetime as dt

from ontime.operators.causes import recurring_causes


def test_runs_of_weeks_with_the_same_cause(spark):
    monday = dt.date(2024, 12, 23)
    # Weeks 0, 1 and 2 run over the turn of the year; week 4 stands alone; week 1 has two late orders.
    late = [("Z", " rain", 0), ("Z", "RAIN ", 7), ("Z", "rain", 13), ("Z", "rain", 14), ("Z", "rain", 28),
            ("Z", "snow", 21), (None, "rain", 0), (None, "rain", 7), ("Y", None, 0), ("Y", None, 7), ("Y", " ", 0), ("Y", "", 7)]
    rows = [(zone, why, monday + dt.timedelta(day), monday + dt.timedelta(day + 1)) for zone, why, day in late]
    rows.append(("Z", "rain", monday + dt.timedelta(21), monday + dt.timedelta(21)))  # on time
    df = spark.createDataFrame(rows, "zone string, delay_reason string, expected_date date, delivery_date date")
    assert [tuple(r) for r in recurring_causes(df).collect()] == [
        ("Z", "RAIN", monday, monday + dt.timedelta(14), 3, 4)]
