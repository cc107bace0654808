"""Order entry: trimming, strict date validation and appending accepted lines."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.functions.dates import parse_strict_date
from ontime.schema import RAW_ORDER_SCHEMA
from ontime.sources import entries

VALID = {
    "2024-01-05": dt.date(2024, 1, 5),
    "2024-02-29": dt.date(2024, 2, 29),
    "2024-1-5": dt.date(2024, 1, 5),
    " 2024-01-05 ": dt.date(2024, 1, 5),
    "\t2024-01-05\n": dt.date(2024, 1, 5),
    " 2024-01-05 ": dt.date(2024, 1, 5),
    "0001-01-01": dt.date(1, 1, 1),
}
INVALID = ["2023-02-29", "0000-01-01", "24-01-05", "2024/01/05", "2024", "2024-01", "2024-001-05",
           "+12024-01-05", "2024-01-05 10:00:00", "2024-01-05x", "", "   ", None, "2024-13-01",
           "2024-02-30", "07-03-2024"]


def test_strict_dates(spark):
    cases = [(k,) for k in VALID] + [(v,) for v in INVALID]
    df = spark.createDataFrame(cases, "s string").select("s", parse_strict_date("s").alias("d"))
    got = {r.s: r.d for r in df.collect()}
    for k, v in VALID.items():
        assert got[k] == v, k
    for k in INVALID:
        assert got[k] is None, k


def test_trim_keeps_inner_text(spark):
    # Made-up entered lines for the test.
    df = spark.createDataFrame([(" 007 ", "\tNew  York\n", " 2024-1-5", None)], RAW_ORDER_SCHEMA)
    r = entries.trim_fields(df).first()
    assert (r.order_id, r.city, r.expected_date, r.delivery_date) == ("007", "New  York", "2024-1-5", None)


def test_ids_and_cities_are_not_checked(spark):
    rows = [("", "", "2024-01-05", "2024-01-06"), ("abc", "x", "2024-01-05", "2024-01-06"),
            ("abc", "y", "2024-01-05", "2024-01-07")]
    df = spark.createDataFrame(rows, RAW_ORDER_SCHEMA)
    assert entries.validate_entries(df).where("valid").count() == 3


def test_append_keeps_earlier_orders(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([("1", "A", "2024-01-05", "2024-01-06")], RAW_ORDER_SCHEMA)
    assert entries.append_orders(first, store).count() == 0
    before = sorted(spark.read.parquet(store).collect())
    second = spark.createDataFrame([("2", "B", "2024-1-7", "2024-01-09"),
                                    ("3", "C", "2024-02-30", "2024-03-01")], RAW_ORDER_SCHEMA)
    rejected = entries.append_orders(second, store).collect()
    assert [r.order_id for r in rejected] == ["3"] and rejected[0].reject_reason
    after = spark.read.parquet(store).collect()
    assert len(after) == 2 and all(r in after for r in before)
    assert {r.order_id: r.expected_date for r in after}["2"] == dt.date(2024, 1, 7)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(list(VALID) + INVALID),
                          st.sampled_from(list(VALID) + INVALID)), max_size=12))
def test_accepted_plus_rejected_is_everything(spark, pairs):
    df = spark.createDataFrame([(str(i), "c", a, b) for i, (a, b) in enumerate(pairs)],
                               RAW_ORDER_SCHEMA)
    checked = entries.validate_entries(df).collect()
    assert len(checked) == len(pairs)
    for r in checked:
        assert r.valid == (r.reject_reason is None)
        assert r.valid == (r.expected is not None and r.delivered is not None)
