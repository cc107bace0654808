"""Sinks: exports, run history, partition refresh and the current-state table."""

import datetime as dt
import hashlib
import os

from ontime.plans import publishing, quality
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries


def _digest(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            p = os.path.join(root, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_export_round_trip_and_overwrite(spark, sf001, scratch):
    result = publishing.mean_late_delay_by_city(read_deliveries(spark, sf001))
    want = sorted(result.collect(), key=str)
    sinks.export_results(result, scratch)
    paths = sinks.export_results(result, scratch)
    js = sinks.read_export(spark, paths["json"], "json", publishing.EXPORT_SCHEMA)
    assert sorted(js.collect(), key=str) == want
    csv = sinks.read_export(spark, paths["csv"], "csv", publishing.EXPORT_SCHEMA)
    fixed = [(None if r.city == "" else r.city, r.avg_delay, r.late_orders) for r in want]
    assert sorted(map(tuple, csv.collect()), key=str) == sorted(fixed, key=str)


def test_retry_replaces_only_its_run(spark, scratch):
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "city string, avg_delay double")
    b = spark.createDataFrame([("x", 9.0)], "city string, avg_delay double")
    sinks.log_results(a, scratch, "r1")
    sinks.log_results(a, scratch, "r2")
    before = {k: v for k, v in _digest(scratch).items() if k.startswith("run_id=r1")}
    sinks.log_results(b, scratch, "r2")
    got = sorted(map(tuple, spark.read.parquet(scratch).select("run_id", "city", "avg_delay").collect()))
    assert got == [("r1", "x", 1.0), ("r1", "y", 2.0), ("r2", "x", 9.0)]
    assert {k: v for k, v in _digest(scratch).items() if k.startswith("run_id=r1")} == before


def test_empty_retry_and_run_ids_that_look_like_numbers(spark, scratch):
    rows = spark.createDataFrame([("x", 1.0)], "city string, avg_delay double")
    for run_id in ("01", "1", "a/b=c"):
        sinks.log_results(rows, scratch, run_id)
    sinks.log_results(rows.limit(0), scratch, "1")
    got = sinks.read_results(spark, scratch, "city string, avg_delay double")
    assert sorted(r.run_id for r in got.collect()) == ["01", "a/b=c"]


def test_refresh_empties_a_month_that_lost_its_orders(spark, scratch):
    orders = spark.createDataFrame([(dt.date(2025, m, 9), dt.date(2025, m, 9)) for m in (4, 5, 6)],
                                   "expected_date date, delivery_date date")
    sinks.write_table(publishing.daily_metrics(orders), scratch, partition_by=["month"])
    publishing.refresh_daily_metrics(orders.where("month(expected_date) <> 5"), scratch, "2025-04-01", "2025-05-01")
    assert sorted(r.day.month for r in spark.read.parquet(scratch).collect()) == [4, 6]


def test_refresh_leaves_other_months_byte_identical(spark, sf001, scratch):
    orders = read_deliveries(spark, sf001)
    sinks.write_table(publishing.daily_metrics(orders), scratch, partition_by=["month"])
    before = _digest(scratch)
    publishing.refresh_daily_metrics(orders, scratch, "2025-04-01", "2025-05-01")
    after = _digest(scratch)
    refreshed = ("month=2025-04-01", "month=2025-05-01")
    assert {k: v for k, v in before.items() if not k.startswith(refreshed) and "=" in k} == \
        {k: v for k, v in after.items() if not k.startswith(refreshed) and "=" in k}
    assert any(k.startswith("month=2025-04-01") for k in after)
    days = spark.read.parquet(scratch).groupBy("day").count().where("count > 1").count()
    assert days == 0


def _keyed_rows(spark, rows):
    return spark.createDataFrame(rows, "day int, month string, v double")


def test_upsert_by_key_rewrites_touched_partitions_including_null(spark, scratch):
    table = os.path.join(scratch, "keyed")
    first = [(i, None if i % 10 == 0 else f"2024-0{1 + i % 3}", float(i)) for i in range(30)]
    sinks.upsert_by_key(_keyed_rows(spark, first), table, ["day"], "month")
    before = _digest(table)
    # Key 5 changes, key 100 is new in a touched month, key 200 joins the NULL partition.
    batch = [(100, "2024-02", 1.0), (5, "2024-03", 9.0), (200, None, 2.0)]
    for _ in range(2):
        sinks.upsert_by_key(_keyed_rows(spark, batch), table, ["day"], "month")
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("day", "month", "v").collect())
    want = sorted({r[0]: r for r in first + batch}.values(), key=lambda r: r[0])
    assert got == sorted(want)
    after = _digest(table)
    untouched = "month=2024-01"
    assert {k: v for k, v in before.items() if k.startswith(untouched)} == \
        {k: v for k, v in after.items() if k.startswith(untouched)}


def test_upsert_is_idempotent_and_latest_wins(spark, scratch):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    schema = "order_id string, city string, recorded_at timestamp"
    first = spark.createDataFrame([("1", "A", t), ("2", "B", t)], schema)
    later = spark.createDataFrame([("1", "A2", t + dt.timedelta(hours=1)), ("2", "old", t - dt.timedelta(1))], schema)
    quality.upsert_latest(spark, first, scratch)
    state = quality.upsert_latest(spark, later, scratch)
    assert sorted((r.order_id, r.city) for r in state.collect()) == [("1", "A2"), ("2", "B")]
    again = quality.upsert_latest(spark, later, scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))
    assert len(sinks.committed_versions(spark, scratch)) == 3


def test_dashboard_and_menu_jobs(spark, sf001):
    ranked = publishing.dashboard_report(spark, sf001)
    assert ranked.columns == publishing.RANKING_COLUMNS
    n = ranked.count()
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, n + 1))
    summary = publishing.menu_analysis_summary(spark, sf001).first()
    total = read_deliveries(spark, sf001).count()
    assert summary.total_orders == total
    assert summary.on_time_orders + summary.delayed_orders == total
