"""Hand-derived results for the original 27-order sample, edge orders, rounding and empty input."""

import datetime as dt

import pytest

from ontime.operators import delays, metrics, ranking
from ontime.plans.publishing import publish_report

from tests.conftest import ORDER_DDL, orders_from_delays

# Per-city delays of the original sample file (made-up orders for a demo).
SAMPLE = [
    ("Seattle", [5]),
    ("Houston", [4, 5, 5, 5]),
    ("Dallas", [4]),
    ("Los Angeles", [0, 5, 5, 1]),
    ("Chicago", [3, 3, 0, 3, 5]),
    ("Miami", [3]),
    ("New York", [2, 0, 4, 2, 0, 0]),
    ("Boston", [2]),
    ("Phoenix", [0, 1, 3]),
    ("new york", [0]),
]

RANKING = [
    ("Seattle", 1, 5.0, 100.0, "worst"),
    ("Houston", 2, 4.75, 95.0, "bad"),
    ("Dallas", 3, 4.0, 80.0, "bad"),
    ("Los Angeles", 4, 3.67, 73.4, "bad"),
    ("Chicago", 5, 3.5, 70.0, "good"),
    ("Miami", 6, 3.0, 60.0, "good"),
    ("New York", 7, 2.67, 53.4, "good"),
    ("Boston", 8, 2.0, 40.0, "good"),
    ("Phoenix", 9, 2.0, 40.0, "good"),
]


@pytest.fixture(scope="module")
def sample(spark):
    return orders_from_delays(spark, SAMPLE)


def test_sample_summary(sample):
    r = metrics.delivery_summary(sample).first()
    assert (r.total_orders, r.delayed_orders, r.on_time_orders) == (27, 20, 7)
    assert r.rate_label == "74.1%"
    assert r.delay_rate == pytest.approx(20 / 27 * 100)


def test_sample_five_worst(sample):
    got = ranking.worst_groups(metrics.average_delay(sample, "city"), "city", 5).collect()
    assert [r.city for r in got] == ["Seattle", "Houston", "Dallas", "Los Angeles", "Chicago"]
    assert [round(r.avg_delay, 2) for r in got] == [5.0, 4.75, 4.0, 3.67, 3.5]


def test_sample_ranking(sample):
    ranked = ranking.rank_groups(metrics.average_delay(sample, "city")).orderBy("rank").collect()
    assert [(r.city, r.rank, r.avg_delay, r.tier) for r in ranked] == [
        (c, k, a, t) for c, k, a, _, t in RANKING]
    for r, want in zip(ranked, RANKING):
        assert r.share_of_worst == pytest.approx(want[3])


def test_sample_labels(sample):
    ranked = ranking.ranking_labels(ranking.rank_groups(metrics.average_delay(sample, "city")))
    labels = {r.city: (r.rank_label, r.delay_text) for r in ranked.collect()}
    assert labels["Houston"] == ("#2 Houston", "4.75 days")
    assert labels["Seattle"] == ("#1 Seattle", "5.0 days")
    assert labels["Chicago"] == ("#5 Chicago", "3.5 days")
    assert labels["Los Angeles"] == ("#4 Los Angeles", "3.67 days")


# Edge cases the sample lacks (made-up orders for the test).
EDGE = [
    ("1", "Alder", dt.date(2030, 3, 10), dt.date(2030, 3, 8), -2, "zero", "-2"),
    ("2", "Alder", dt.date(2030, 3, 10), dt.date(2030, 3, 10), 0, "zero", "0"),
    ("3", "Alder", dt.date(2028, 2, 28), dt.date(2028, 3, 1), 2, "positive", "+2"),
    ("4", "alder", dt.date(2030, 12, 31), dt.date(2031, 1, 1), 1, "positive", "+1"),
    ("5", None, dt.date(2030, 3, 10), dt.date(2030, 3, 14), 4, "positive", "+4"),
    ("6", "Birch", dt.date(2030, 3, 10), None, None, None, None),
    ("6", "Cedar", dt.date(2030, 3, 10), dt.date(2030, 3, 12), 2, "positive", "+2"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame([r[:4] for r in EDGE], ORDER_DDL)


def test_edge_details(edge):
    got = {(r.order_id, r.city): (r.delay_days, r.delay_class, r.delay_label, r.expected_date)
           for r in delays.order_details(edge).collect()}
    for oid, city, exp, _, d, cls, label in EDGE:
        assert got[(oid, city)] == (d, cls, label, exp.isoformat())


def test_edge_summary(edge):
    r = metrics.delivery_summary(edge).first()
    assert (r.total_orders, r.delayed_orders, r.on_time_orders, r.rate_label) == (7, 4, 3, "57.1%")


def test_edge_ranking(edge):
    ranked = ranking.rank_groups(metrics.average_delay(edge, "city")).orderBy("rank").collect()
    assert [(r.city, r.avg_delay, r.tier) for r in ranked] == [
        (None, 4.0, "worst"), ("Alder", 2.0, "bad"), ("Cedar", 2.0, "good"), ("alder", 1.0, "good")]


def test_null_city_label(edge):
    ranked = ranking.ranking_labels(ranking.rank_groups(metrics.average_delay(edge, "city")))
    assert ranked.where("city IS NULL").first().rank_label == "#1 None"


@pytest.mark.parametrize("n,total,want", [(8, 17, 2.12), (40, 107, 2.67)])
def test_rounding_is_half_even_on_binary_value(spark, n, total, want):
    base = [1] * (n - 1)
    df = orders_from_delays(spark, [("X", base + [total - sum(base)])])
    r = ranking.rank_groups(metrics.average_delay(df, "city")).first()
    assert r.avg_delay == want


def test_empty_input(spark):
    empty = spark.createDataFrame([], ORDER_DDL)
    r = metrics.delivery_summary(empty).first()
    assert (r.total_orders, r.delayed_orders, r.on_time_orders) == (0, 0, 0)
    assert r.delay_rate is None and r.rate_label is None
    assert ranking.rank_groups(metrics.average_delay(empty, "city")).count() == 0


def test_published_datasets_read_back(spark, sample, scratch):
    paths = publish_report(sample, scratch)
    summary = spark.read.parquet(paths["summary"]).first()
    assert (summary.total_orders, summary.delayed_orders) == (27, 20)
    ranked = spark.read.parquet(paths["ranking"]).orderBy("rank").collect()
    assert [r.city for r in ranked] == [c for c, *_ in RANKING]
    assert spark.read.parquet(paths["details"]).count() == 27
    # A second run replaces, not appends.
    publish_report(sample, scratch)
    assert spark.read.parquet(paths["details"]).count() == 27


def test_kpi_column_functions(edge):
    from ontime.functions import delay_days, delay_rate, delayed_count, on_time_count, total_orders

    r = edge.withColumn("delay_days", delay_days()).agg(
        total_orders().alias("t"), delayed_count().alias("d"), on_time_count().alias("o"),
        delay_rate().alias("r")).first()
    assert (r.t, r.d, r.o) == (7, 4, 3)
    assert r.r == pytest.approx(4 / 7 * 100)
