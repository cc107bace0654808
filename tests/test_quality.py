"""Spelling-insensitive city keys, repeated ids and replay removal."""

import datetime as dt
import unicodedata

from ontime.operators import quality
from tests.conftest import ORDER_DDL

D = dt.date(2024, 1, 1)


def _rows(spark, cities, delay=2):
    """Made-up orders for the test, one per city spelling, all two days late."""
    return spark.createDataFrame(
        [(str(i), c, D, D + dt.timedelta(days=delay)) for i, c in enumerate(cities)], ORDER_DDL)


def test_city_key_ignores_case_spacing_and_accent_form(spark):
    composed = "Sévrac"
    decomposed = unicodedata.normalize("NFD", composed)
    cities = [composed, decomposed, " sévrac", "SÉVRAC\t", "São  Brevo", "são brevo ", "", None]
    got = {r.city_key: (r.spellings, r.records)
           for r in quality.city_variants(_rows(spark, cities)).collect()}
    assert got == {"sévrac": (4, 4), "são brevo": (2, 2), "": (1, 1)}
    means = {r.city_key: (r.avg_delay, r.late_orders)
             for r in quality.average_delay_by_key(_rows(spark, cities)).collect()}
    assert means == {"sévrac": (2.0, 4), "são brevo": (2.0, 2), "": (2.0, 1), None: (2.0, 1)}


def test_duplicate_ids_count_versions(spark):
    rows = [("0070", "A", D, D), ("0070", "A", D, D), ("0070", "B", D, None), ("70", "A", D, D),
            ("9", None, D, None), ("9", None, D, None)]
    df = spark.createDataFrame(rows, ORDER_DDL)
    got = {r.order_id: (r.row_count, r.distinct_versions) for r in quality.duplicate_ids(df).collect()}
    assert got == {"0070": (3, 2), "9": (2, 1)}


def test_dedupe_keeps_first_landing(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("1", "A", D, D, t + dt.timedelta(hours=2)), ("1", "A", D, D, t),
            ("1", "B", D, D, t + dt.timedelta(hours=1)), ("2", None, D, None, t), ("2", None, D, None, t)]
    df = spark.createDataFrame(rows, ORDER_DDL + ", recorded_at timestamp")
    got = sorted((r.order_id, r.city, r.recorded_at.astimezone(dt.timezone.utc))
                 for r in quality.dedupe_records(df).collect())
    assert got == [("1", "A", t), ("1", "B", t + dt.timedelta(hours=1)), ("2", None, t)]


def test_dedupe_deals_records_before_comparing_them(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("1", "A", D, D, t)], ORDER_DDL + ", recorded_at timestamp")
    plan = quality.dedupe_records(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_dedupe_of_a_record_that_landed_very_often(spark):
    t = "timestamp'2024-01-01 00:00:00'"
    df = spark.range(6_000).selectExpr(
        "IF(id < 4000, 'often', string(id DIV 2)) AS order_id", "IF(id < 4000, NULL, 'A') AS city",
        f"{t} + make_interval(0, 0, 0, 0, 0, 0, id) AS recorded_at")
    got = quality.dedupe_records(df)
    assert got.count() == 1_001
    assert got.where(f"order_id = 'often' AND city IS NULL AND recorded_at = {t}").count() == 1
