"""CSV order files: typed reads, round trips, malformed lines and restartable ingest."""

import datetime as dt
import os

from ontime.sources import orders_csv
from ontime.sources.sinks import read_export, write_table
from ontime.schema import ORDER_SCHEMA

HEADER = "order_id,city,expected_date,delivery_date"


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as f:
        f.write(text)


def test_crlf_without_final_newline(spark, scratch):
    # Made-up order lines for the test, in the original file's layout.
    _write(scratch, "a.csv", f"{HEADER}\r\n1001,Houston,2024-01-10,2024-01-14\r\n1002,Miami,2024-01-11,2024-01-11")
    rows = orders_csv.read_orders(spark, scratch).orderBy("order_id").collect()
    assert [(r.order_id, r.city, r.delivery_date) for r in rows] == [
        ("1001", "Houston", dt.date(2024, 1, 14)), ("1002", "Miami", dt.date(2024, 1, 11))]


def test_header_only_is_empty_and_typed(spark, scratch):
    _write(scratch, "a.csv", HEADER + "\n")
    df = orders_csv.read_orders(spark, scratch)
    assert df.count() == 0 and df.schema == ORDER_SCHEMA


def test_leading_zeros_kept(spark, scratch):
    _write(scratch, "a.csv", f"{HEADER}\n007,Oslo,2024-01-10,2024-01-12\n")
    assert orders_csv.read_orders(spark, scratch).first().order_id == "007"
    assert orders_csv.list_orders(spark, scratch).first().order_id == "007"


def test_comma_and_quotes_round_trip(spark, scratch):
    # Made-up city text with a comma, doubled quotes and outer blanks.
    df = spark.createDataFrame([("1", ' Port "Old", Town ', dt.date(2024, 1, 1), dt.date(2024, 1, 2))],
                               ORDER_SCHEMA)
    write_table(df, f"{scratch}/out", "csv")
    back = read_export(spark, f"{scratch}/out", "csv", ORDER_SCHEMA).first()
    assert back.city == ' Port "Old", Town '


def _ingest(spark, root):
    orders_csv.ingest_landing_folder(spark, f"{root}/land", f"{root}/orders", f"{root}/quarantine",
                                     f"{root}/ckpt")
    return spark.read.parquet(f"{root}/orders"), spark.read.parquet(f"{root}/quarantine")


def test_ingest_quarantines_and_restarts(spark, scratch):
    land = f"{scratch}/land"
    _write(land, "f1.csv", f"{HEADER}\n1, A ,2024-1-5,2024-01-07\n2,B,2024-01-05\n"
                           f"3,C,2024-01-05,2024-01-06,extra\n4,D,2024-02-30,2024-03-01\n")
    orders, bad = _ingest(spark, scratch)
    assert [(r.order_id, r.city, r.expected_date, r.source_file) for r in orders.collect()] == [
        ("1", "A", dt.date(2024, 1, 5), "f1.csv")]
    reasons = {r.order_id: r.reject_reason for r in bad.collect()}
    assert set(reasons) == {"2", "3", "4"}
    assert reasons["2"] == reasons["3"] == "wrong number of fields"
    # A rerun with nothing new adds nothing; a new file is taken exactly once.
    _ingest(spark, scratch)
    _write(land, "f2.csv", f"{HEADER}\n5,E,2024-03-01,2024-03-02\n")
    orders, bad = _ingest(spark, scratch)
    assert sorted(r.order_id for r in orders.collect()) == ["1", "5"]
    assert bad.count() == 3


def test_inferred_read_follows_the_data(spark, scratch):
    _write(scratch, "a.csv", f"{HEADER}\n1001,Houston,2024-01-10,2024-01-14\n")
    df = orders_csv.read_orders(spark, scratch, infer=True)
    assert dict(df.dtypes)["order_id"] == "int"
