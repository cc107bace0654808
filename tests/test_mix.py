"""Rates for an equal mix, and the causes of a changed rate, on hand-worked orders."""

import datetime as dt

import pytest

from ontime.operators import mix

PROMISED = dt.date(2024, 1, 9)


def rows(carrier, region, late, on_time, promised=PROMISED):
    """Delivered orders of one carrier and region."""
    return [(carrier, region, promised, promised + dt.timedelta(n < late)) for n in range(late + on_time)]


def frame(spark, found):
    return spark.createDataFrame(found, "carrier string, region string, expected_date date, delivery_date date")


def test_a_carrier_with_hard_orders_is_not_worse(spark):
    # Half of the orders in the hills are late, a tenth of those elsewhere, with either carrier.
    found = rows("X", "hills", 4, 4) + rows("Y", "hills", 1, 1) + rows("X", None, 1, 9) + rows("Y", None, 3, 27)
    found += [("X", "hills", PROMISED, None), (None, "hills", PROMISED, PROMISED)]
    got = {r.carrier: tuple(r)[1:] for r in mix.rates_for_equal_mix(frame(spark, found), mix=("region",)).collect()}
    assert got == {"X": (18, 5, pytest.approx(5), pytest.approx(1), pytest.approx(18)),
                   "Y": (32, 4, pytest.approx(4), pytest.approx(1), pytest.approx(18))}
    on_time = mix.rates_for_equal_mix(frame(spark, rows("X", "hills", 0, 3)), mix=("region",)).first()
    assert (on_time.expected_late, on_time.late_ratio, on_time.adjusted_rate) == (0, None, None)


def test_effects_add_up_to_the_change(spark):
    later = dt.date(2025, 1, 9)
    # X: 1 of 2 late, then 3 of 4; Y: 0 of 2, then gone; no carrier: new, 1 of 4.  Overall 25, then 50 percent.
    found = rows("X", "a", 1, 1) + rows("Y", "a", 0, 2) + rows("X", "a", 3, 1, later) + rows(None, "a", 1, 3, later)
    periods = ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30")
    got = {r.value: tuple(r)[2:] for r in mix.rate_change_causes(frame(spark, found), *periods, ("carrier",)).collect()}
    assert got["X"] == (50, 50, 50, 75, pytest.approx(12.5), pytest.approx(0))
    assert got["Y"] == (50, 0, 0, None, 0, pytest.approx(-0.5 * (0 - 37.5)))
    assert got[None] == (0, 50, None, 25, 0, pytest.approx(0.5 * (25 - 37.5)))
    assert sum(r[4] + r[5] for r in got.values()) == pytest.approx(50 - 25)
    assert mix.rate_change_causes(frame(spark, rows("X", "a", 1, 1)), *periods, ("carrier",)).collect() == []
