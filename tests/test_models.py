"""Model quality on time-based holdouts, clustering laws and the exact AUC."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ontime.functions.delay import delay_days
from ontime.operators import models as md
from ontime.plans import models as pm
from ontime.sources.tables import read_deliveries, read_reasons


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return read_deliveries(spark, sf001).select(*pm.MODEL_COLUMNS, "carrier", "delay_reason")


def test_exact_auc_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), float(rnd.randint(0, 6)), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: r.auc for r in md.ranking_auc(df, ["g"]).collect()}
    for g in "ab":
        pos = [s for k, s, y in rows if k == g and y == 1]
        neg = [s for k, s, y in rows if k == g and y == 0]
        want = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(want)


def test_risk_model_holdout(spark, orders):
    delivered = orders.where(F.col("delivery_date").isNotNull())
    train, held = md.holdout_split(delivered, 90)
    model = md.fit_risk_model(train)
    scored = md.score_risk(model, md.late_label(held), "score")
    auc = md.ranking_auc(scored.withColumn("_all", F.lit(1)), ["_all"]).first().auc
    assert auc >= 0.65


def test_holdout_outcome_is_stored(spark, sf001, scratch):
    pm.predict_delay_risk(spark, sf001, scratch)
    held = spark.read.parquet(f"{scratch}/holdout").first()
    assert held.held_out_orders > 0 and held.auc >= pm.LEAST_AUC


def test_holdout_of_orders_that_are_all_on_time(spark, orders):
    on_time = orders.where(delay_days() <= 0)
    assert md.risk_holdout(on_time).first().auc is None
    assert md.risk_holdout(on_time.limit(0)).first().held_out_orders == 0


def test_risk_scores_economy_highest(spark, sf001):
    scores = pm.predict_delay_risk(spark, sf001)
    pend = read_deliveries(spark, sf001).where("delivery_date IS NULL").select("order_id", "priority")
    assert scores.count() == pend.count()
    means = {r.priority: r.m for r in scores.join(pend, "order_id").groupBy("priority")
             .agg(F.avg("late_probability").alias("m")).collect()}
    assert all(0 <= v <= 1 for v in means.values())
    assert all(means["economy"] > v for k, v in means.items() if k != "economy")


def test_delay_days_holdout(spark, orders):
    delivered = orders.where(F.col("delivery_date").isNotNull())
    train, held = md.holdout_split(delivered, 90)
    mean = train.agg(F.avg(delay_days())).first()[0]
    pred = md.fit_days_model(train).transform(md.order_time_features(held))
    err = pred.agg(F.avg(F.abs(F.col("prediction") - delay_days())).alias("m"),
                   F.avg(F.abs(F.lit(mean) - delay_days())).alias("b")).first()
    assert err.m <= 0.9 * err.b


def test_evaluation_table(spark, sf001, orders):
    ev = {r.segment: r for r in pm.delay_risk_model_evaluation(spark, sf001).collect()}
    assert ev["all"].auc >= 0.65
    test = orders.where("delivery_date IS NOT NULL AND order_date >= DATE'2025-01-01'")
    assert ev["all"].rows == test.count()
    late = test.where(delay_days() > 0).count()
    assert ev["all"].actual_rate == pytest.approx(late / test.count() * 100)
    assert sum(r.rows for k, r in ev.items() if k != "all") == ev["all"].rows


def test_reason_classifier_beats_majority(spark, sf001, orders):
    labelled, _ = pm.labelled_late_orders(orders, read_reasons(spark, sf001))
    train = labelled.where("order_date < DATE'2025-01-01'")
    test = labelled.where("order_date >= DATE'2025-01-01'")
    predict = md.fit_reason_classifier(train, validate_from="2024-07-01")
    acc = predict(test).agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    top = test.groupBy("category").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert acc >= top
    cats = {r.category for r in read_reasons(spark, sf001).collect()}
    assert {r.predicted_category for r in pm.delay_reason_classifier(spark, sf001).collect()} <= cats


def test_cluster_laws(spark, sf001):
    rows = pm.city_delay_clusters(spark, sf001).collect()
    pts = {r.city: (r.late_share, r.early_share, r.mean_delay / 10) for r in rows}
    members = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(pts[r.city])
    assert sorted(members) == [0, 1, 2, 3]
    cent = {k: tuple(sum(x) / len(v) for x in zip(*v)) for k, v in members.items()}
    assert [cent[k][0] for k in range(4)] == sorted(cent[k][0] for k in range(4))
    for r in rows:
        d = {k: sum((a - b) ** 2 for a, b in zip(pts[r.city], c)) for k, c in cent.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_no_cluster_stays_empty(spark):
    # Three tight groups for four clusters, and then too few different points for four.
    rows = [(f"{g}{i}", 0.1 * g + 0.0001 * i, 0.2, float(g)) for g in range(3) for i in range(5)]
    schema = "city string, late_share double, early_share double, mean_delay double"
    found = md.cluster_profiles(spark.createDataFrame(rows, schema), 4).collect()
    assert {r.cluster for r in found} == {0, 1, 2, 3}
    same = md.cluster_profiles(spark.createDataFrame([(r[0], 0.1, 0.2, 1.0) for r in rows], schema), 4).collect()
    assert {r.cluster for r in same} == {0}
    one_lost = md._with_empty_refilled(spark.createDataFrame([([0.0, 0.0],), ([1.0, 0.0],), ([5.0, 5.0],)], "_x array<double>"), [[0.0, 0.0]], 2)
    assert one_lost == [[0.0, 0.0], [5.0, 5.0]]


def test_rows_are_dealt_evenly_however_they_were_read(spark, monkeypatch):
    monkeypatch.setattr(md, "PART_ROWS", 1_000)
    rows = spark.range(0, 10_000, 1, 1)
    dealt = md.spread(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1_300
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == 10_000
    assert md.spread(rows.where("id < 0")).isEmpty()


def test_cause_classifier_learns_from_rows_dealt_evenly(spark, orders, monkeypatch):
    dealt = []
    monkeypatch.setattr(md, "spread", lambda rows, spread=md.spread: dealt.append(spread(rows)) or dealt[-1])
    labelled, unlabelled = pm.labelled_late_orders(orders.limit(2_000), spark.createDataFrame(
        [("WEATHER", "made up"), ("TRAFFIC", "for the test")], "reason_code string, category string"))
    known = labelled.withColumn("category", F.when(F.col("carrier") < "M", "one").otherwise("other"))
    known = known.unionByName(unlabelled.withColumn("category", F.lit("other")))
    md.fit_reason_classifier(known, validate_from="2024-07-01")
    assert len(dealt) == 1 and dealt[0].count() == known.count()
