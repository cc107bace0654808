"""Streams: restart safety and replay rules, compared with the same rules over a batch."""

import datetime as dt
import glob
import random
import shutil

import pandas as pd

from ontime.plans import streams
from ontime.streaming import jobs
from ontime.streaming.dedupe import first_copies

UTC = dt.timezone.utc


def _records(rows):
    """Delivery records (made-up for the test) as a pandas frame with every stored column."""
    out = []
    for oid, city, exp, deliv, landed in rows:
        out.append(dict(order_id=oid, city=city, region="R", zone="Z", carrier="C", priority="standard",
                        order_type="parcel", order_size=1, order_date=exp - dt.timedelta(days=3),
                        expected_date=exp, delivery_date=deliv, delivered_at=None, delay_reason=None,
                        recorded_at=landed, notes=None))
    return pd.DataFrame(out)


def _drop(spark, folder, name, rows):
    schema = ("order_id string, city string, region string, zone string, carrier string, "
              "priority string, order_type string, order_size int, order_date date, "
              "expected_date date, delivery_date date, delivered_at timestamp_ntz, "
              "delay_reason string, recorded_at timestamp, notes string")
    spark.createDataFrame(_records(rows), schema).coalesce(1).write.mode("append").parquet(folder)


def _ts(day, hour=0):
    return dt.datetime(2024, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


D0 = dt.date(2024, 1, 1)
LATE = dt.date(2024, 1, 6)


def _alerts(spark, scratch):
    """Run the alert job over what has landed and return its current alerts."""
    found = jobs.delay_alerts(jobs.read_stream(spark, f"{scratch}/src"), f"{scratch}/alerts", f"{scratch}/ckpt")
    return sorted((r.recorded_at.astimezone(UTC), r.city, r.severity, r.delay_days) for r in found.collect())


def test_alerts_replays_and_restart(spark, scratch):
    _drop(spark, f"{scratch}/src", "b1", [("1", "A", D0, LATE, _ts(5)), ("1", "A", D0, LATE, _ts(5)),
                                          ("2", "B", D0, D0, _ts(5))])
    assert _alerts(spark, scratch) == [(_ts(5), "A", "high", 5)]
    # Restart with nothing new: no alert twice.
    assert _alerts(spark, scratch) == [(_ts(5), "A", "high", 5)]
    # A replay 20 days later is dropped; one 40 days after that copy is a new alert;
    # a different order sharing the id is its own alert.
    _drop(spark, f"{scratch}/src", "b2", [("1", "A", D0, LATE, _ts(25)), ("1", "A", D0, LATE, _ts(65)),
                                          ("1", "Other", D0, LATE, _ts(25))])
    assert _alerts(spark, scratch) == [(_ts(5), "A", "high", 5), (_ts(25), "Other", "high", 5),
                                       (_ts(65), "A", "high", 5)]


def test_alerts_are_withdrawn_when_an_earlier_copy_lands_later(spark, scratch):
    _drop(spark, f"{scratch}/src", "b1", [("1", "A", D0, LATE, _ts(0)), ("1", "A", D0, LATE, _ts(40)),
                                          ("2", "B", D0, LATE, _ts(10))])
    assert [(t, city) for t, city, *_ in _alerts(spark, scratch)] == [(_ts(0), "A"), (_ts(10), "B"), (_ts(40), "A")]
    # Day 20 links day 40 to day 0; a record far ahead changes nothing for others.
    _drop(spark, f"{scratch}/src", "b2", [("1", "A", D0, LATE, _ts(20)), ("2", "B", D0, LATE, _ts(5)),
                                          ("3", "C", D0, LATE, _ts(9000))])
    _drop(spark, f"{scratch}/src", "b3", [("1", "A", D0, LATE, _ts(15))])
    assert [(t, city) for t, city, *_ in _alerts(spark, scratch)] == [(_ts(0), "A"), (_ts(5), "B"), (_ts(9000), "C")]


def test_chained_copies_are_dropped(spark, scratch):
    # Copies 6 days apart: each is within 7 days of the previous one, so only the first stays.
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    lines = pd.DataFrame([
        dict(source_file="f1", line_no=2, order_id="9", city="X", expected_date="2024-01-01",
             delivery_date="2024-01-02", arrived_at=_ts(0)),
        dict(source_file="f2", line_no=2, order_id="9", city="X", expected_date="2024-01-01",
             delivery_date="2024-01-02", arrived_at=_ts(6)),
        dict(source_file="f3", line_no=2, order_id="9", city="X", expected_date="2024-01-01",
             delivery_date="2024-01-02", arrived_at=_ts(12)),
        dict(source_file="f0", line_no=5, order_id="9", city="X", expected_date="2024-01-01",
             delivery_date="2024-01-02", arrived_at=_ts(30)),
        dict(source_file="f0", line_no=3, order_id="9", city="X", expected_date="2024-01-01",
             delivery_date="2024-01-02", arrived_at=_ts(30)),
    ])
    schema = ("source_file string, line_no int, order_id string, city string, expected_date string, "
              "delivery_date string, arrived_at timestamp")
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(src)
    found = jobs.entry_dedupe(jobs.read_stream(spark, src), out, ckpt)
    kept = sorted((r.source_file, r.line_no) for r in found.collect())
    assert kept == [("f0", 3), ("f1", 2)]


def test_daily_upsert_merges_late_records(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/daily", f"{scratch}/ckpt"
    _drop(spark, src, "b1", [("1", "A", D0, LATE, _ts(5)), ("2", "A", D0, D0, _ts(5))])
    jobs.daily_metrics_upsert(jobs.read_stream(spark, src), out, ckpt)
    _drop(spark, src, "b2", [("3", "A", D0, LATE, _ts(60)), ("4", "A", LATE, LATE, _ts(60))])
    jobs.daily_metrics_upsert(jobs.read_stream(spark, src), out, ckpt)
    jobs.daily_metrics_upsert(jobs.read_stream(spark, src), out, ckpt)
    got = {r.day: (r.total_orders, r.late_orders) for r in spark.read.parquet(out).collect()}
    assert got == {D0: (3, 2), LATE: (1, 0)}


def test_city_windows_count_out_of_order(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/win", f"{scratch}/ckpt"
    _drop(spark, src, "b1", [("1", "A", D0, LATE, _ts(5, 3)), ("2", "A", D0, D0, _ts(5, 20))])
    jobs.city_delay_windows(jobs.read_stream(spark, src), out, ckpt)
    _drop(spark, src, "b2", [("3", "A", D0, LATE, _ts(5, 1)), ("4", None, D0, LATE, _ts(1))])
    jobs.city_delay_windows(jobs.read_stream(spark, src), out, ckpt)
    got = {(r.city, r.window_start.astimezone(UTC)): (r.records, r.late_records)
           for r in spark.read.parquet(out).collect()}
    assert got == {("A", _ts(5)): (3, 2), (None, _ts(1)): (1, 1)}


def _brute_force(rows, horizon):
    """Kept rows by the rule itself: drop when any copy is at most ``horizon`` earlier,
    or at the same time and earlier in tie order."""
    kept = []
    for i, (k, t, tie) in enumerate(rows):
        dup = any(k2 == k and (t - horizon <= t2 < t or (t2 == t and tie2 < tie))
                  for j, (k2, t2, tie2) in enumerate(rows) if j != i)
        if not dup:
            kept.append(i)
    return kept


def test_copies_are_dropped_as_the_rule_says(spark):
    # Few keys (one NULL), times around cell edges and equal times; each row a line of its own.
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", "c", None]), group, draw.choice([7 * draw.randint(0, 9), draw.randint(0, 60)]), i)
            for group in range(60) for i in range(draw.randint(1, 14))]
    landed = spark.createDataFrame([(k, g, _ts(t), i) for k, g, t, i in rows],
                                   "key string, group int, at timestamp, line int").repartition(5)
    found = first_copies(landed, ["key", "group"], "at", ["line"], 7).collect()
    want = [rows[i] for i in _brute_force([((k, g), t, line) for k, g, t, line in rows], 7)]
    assert sorted(((r.key, r.group, r["at"].astimezone(UTC), r.line) for r in found), key=str) == \
        sorted(((k, g, _ts(t), i) for k, g, t, i in want), key=str)


def test_streams_read_a_file_or_a_folder_and_resume(spark, sf001, scratch):
    folder = f"{scratch}/tables"
    for table in ("deliveries", "order_entries"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").limit(3000)
        rows.coalesce(1).write.parquet(f"{scratch}/one/{table}")
        shutil.copy(*glob.glob(f"{scratch}/one/{table}/part-*"), f"{scratch}/{table}.parquet")
        spark.read.parquet(f"{scratch}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    for job in (streams.streaming_city_delay_windows, streams.streaming_daily_metrics_upsert,
                streams.streaming_delay_alerts, streams.streaming_entry_dedupe, streams.streaming_order_ingest):
        out = f"{scratch}/{job.__name__}"
        first, again = (sorted(job(spark, folder, out).collect(), key=str) for _ in range(2))
        assert first and first == again
        assert sorted(job(spark, scratch).collect(), key=str) == first


def test_order_ingest_quarantines_dedupes_and_restarts(spark, scratch):
    src, out, bad, ckpt = f"{scratch}/src", f"{scratch}/orders", f"{scratch}/bad", f"{scratch}/ckpt"
    schema = ("source_file string, line_no int, order_id string, city string, expected_date string, "
              "delivery_date string, arrived_at timestamp")

    def land(rows):
        spark.createDataFrame(pd.DataFrame(rows, columns=schema_cols), schema).coalesce(1) \
            .write.mode("append").parquet(src)

    schema_cols = [c.split()[0] for c in schema.split(", ")]
    # Made-up order lines for the test: a valid line, the same line re-sent padded with
    # blanks two days later, a bad date, and one with an unpadded date.
    land([("a.csv", 2, "1", "Oslo", "2024-01-05", "2024-01-07", _ts(0)),
          ("a.csv", 3, "2", "Oslo", "2024-02-30", "2024-03-01", _ts(0))])
    jobs.order_ingest(jobs.read_stream(spark, src), out, bad, ckpt)
    jobs.order_ingest(jobs.read_stream(spark, src), out, bad, ckpt)
    land([("a_retry1.csv", 2, " 1 ", "Oslo ", "2024-01-05", "2024-1-7", _ts(2)),
          ("b.csv", 2, "3", "Bergen", "2024-3-1", "2024-03-02", _ts(2))])
    orders = jobs.order_ingest(jobs.read_stream(spark, src), out, bad, ckpt)
    got = sorted((r.order_id, r.city, r.expected_date, r.delivery_date) for r in orders.collect())
    assert got == [("1", "Oslo", dt.date(2024, 1, 5), dt.date(2024, 1, 7)),
                   ("3", "Bergen", dt.date(2024, 3, 1), dt.date(2024, 3, 2))]
    rejected = spark.read.parquet(bad).collect()
    assert [(r.order_id, r.line_no) for r in rejected] == [("2", 3)] and rejected[0].reject_reason


def test_null_keys_are_merged_not_repeated(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/win", f"{scratch}/ckpt"
    _drop(spark, src, "b1", [("1", None, D0, LATE, _ts(3, 1))])
    jobs.city_delay_windows(jobs.read_stream(spark, src), out, ckpt)
    _drop(spark, src, "b2", [("2", None, D0, D0, _ts(3, 5))])
    jobs.city_delay_windows(jobs.read_stream(spark, src), out, ckpt)
    got = [(r.city, r.records, r.late_records) for r in spark.read.parquet(out).collect()]
    assert got == [(None, 2, 1)]
