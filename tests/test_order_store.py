"""The growing order store and keyed tables, also when a write was stopped half-way."""

import datetime as dt
import os

import pytest

from ontime.sources import loads, sinks

COLUMNS = "order_id string, city string, expected_date string, delivery_date string, arrived_at timestamp"


def lines(spark, rows):
    """Made-up entered lines: month of arrival, id, promised and actual day."""
    return spark.createDataFrame([(i, "Oslo", promised, delivered, dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc))
                                  for month, i, promised, delivered in rows], COLUMNS)


FIRST = [(1, "1", "2024-1-2", " 2024-01-05"), (1, "1", "2024-1-2", "2024-01-05"), (1, "2", "2024-02-30", "2024-03-01"),
         (2, "3", "never", "2024-03-01")]


def test_loads_are_stored_once_and_added_later(spark, scratch):
    store = f"{scratch}/store"
    want = [(dt.date(2024, 1, 1), 2, 2, 2, 0, 100.0), (dt.date(2024, 2, 1), 0, 2, 2, 0, 100.0)]
    for _ in range(2):
        log = loads.add_monthly_loads(lines(spark, FIRST), store)
        assert [tuple(r) for r in loads.running_kpis(log).orderBy("load_month").collect()] == want
    more = FIRST + [(3, "4", "2024-03-05", "2024-03-05"), (3, "5", "2024-03-05", "2024-03-04")]
    kpis = loads.running_kpis(loads.add_monthly_loads(lines(spark, more), store))
    assert [tuple(r) for r in kpis.orderBy("load_month").collect()] == [*want, (dt.date(2024, 3, 1), 2, 4, 2, 2, 50.0)]
    orders = loads.read_orders(spark, store)
    assert sorted(r.order_id for r in orders.collect()) == ["1", "1", "4", "5"]
    assert {f.name: f.dataType.simpleString() for f in orders.schema}["delivery_date"] == "date"


def test_store_without_accepted_orders_has_no_rate(spark, scratch):
    log = loads.add_monthly_loads(lines(spark, FIRST[3:]), scratch + "/store")
    assert [tuple(r) for r in loads.running_kpis(log).collect()] == [(dt.date(2024, 2, 1), 0, 0, 0, 0, None)]


def test_a_load_stopped_before_its_log_is_stored_once(spark, scratch, monkeypatch):
    store, write = f"{scratch}/store", loads.write_table

    def stop_at_log(df, path, **options):
        if "/log/" in path:
            raise OSError("stopped")
        return write(df, path, **options)

    monkeypatch.setattr(loads, "write_table", stop_at_log)
    with pytest.raises(OSError):
        loads.add_monthly_loads(lines(spark, FIRST), store)
    assert loads.read_orders(spark, store).count() == 0
    monkeypatch.setattr(loads, "write_table", write)
    loads.add_monthly_loads(lines(spark, FIRST), store)
    assert loads.read_orders(spark, store).count() == 2


def keyed(spark, rows):
    return spark.createDataFrame(rows, "day int, month string, v double")


def test_no_key_is_lost_when_replacing_partitions_is_stopped(spark, scratch, monkeypatch):
    table, replace = os.path.join(scratch, "keyed"), sinks.replace_partitions
    sinks.upsert_by_key(keyed(spark, [(1, "a", 1.0), (2, "a", 1.0), (3, "b", 1.0), (4, None, 1.0)]), table, ["day"], "month")

    def stop_half_way(df, path, partition_by):
        # What a stopped replacement leaves: one partition replaced, another emptied.
        replace(df.where("month = 'b'"), path, partition_by)
        replace(df.where("month = 'a'").limit(0).unionByName(keyed(df.sparkSession, [(0, "a", 0.0)])), path, partition_by)
        raise OSError("stopped")

    monkeypatch.setattr(sinks, "replace_partitions", stop_half_way)
    with pytest.raises(OSError):
        sinks.upsert_by_key(keyed(spark, [(2, "a", 2.0), (3, "b", 2.0)]), table, ["day"], "month")
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    sinks.upsert_by_key(keyed(spark, [(4, None, 3.0)]), table, ["day"], "month")
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("day", "v").collect())
    assert got == [(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0)]


def test_an_upsert_stopped_while_writing_its_journal_changes_nothing(spark, scratch, monkeypatch):
    table, write = os.path.join(scratch, "keyed"), sinks.write_table
    sinks.upsert_by_key(keyed(spark, [(1, "a", 1.0)]), table, ["day"], "month")

    def stop(df, path, *options):
        write(df, path, *options)
        os.remove(f"{path}/_SUCCESS")
        raise OSError("stopped")

    monkeypatch.setattr(sinks, "write_table", stop)
    with pytest.raises(OSError):
        sinks.upsert_by_key(keyed(spark, [(1, "a", 2.0)]), table, ["day"], "month")
    monkeypatch.setattr(sinks, "write_table", write)
    sinks.upsert_by_key(keyed(spark, [(5, "b", 5.0)]), table, ["day"], "month")
    assert sorted(tuple(r) for r in spark.read.parquet(table).select("day", "v").collect()) == [(1, 1.0), (5, 5.0)]
