"""Approximate aggregates against exact answers, and the stratified sample's laws."""

from collections import Counter

from pyspark.sql import functions as F

from ontime.functions.delay import delay_days
from ontime.operators import sampling
from ontime.plans import sketches
from ontime.sources.tables import read_deliveries


def test_percentile_rank_error(spark, sf001):
    got = {r.carrier: r for r in sketches.approx_delay_percentiles_by_carrier(spark, sf001).collect()}
    d = read_deliveries(spark, sf001).select("carrier", delay_days().alias("d")).where("d IS NOT NULL")
    exact = d.groupBy("carrier").agg(F.sort_array(F.collect_list("d")).alias("v")).collect()
    for r in exact:
        vals, n = r.v, len(r.v)
        g = got[r.carrier]
        assert g.orders == n
        for p, q in ((0.5, g.p50), (0.9, g.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == q]
            assert positions and min(abs(k - p * n) for k in positions) <= 0.01 * n + 1


def test_distinct_within_five_percent(spark, sf001):
    got = sketches.approx_distinct_orders_by_city(spark, sf001)
    exact = read_deliveries(spark, sf001).groupBy("city").agg(
        F.count_distinct("order_id").alias("x"), F.count(F.lit(1)).alias("n"))
    rows = got.join(exact, got.city.eqNullSafe(exact.city)).collect()
    ok = sum(abs(r.distinct_orders - r.x) <= 0.05 * r.x for r in rows)
    assert ok >= 0.95 * len(rows)
    assert all(r.distinct_orders <= r.records == r.n for r in rows)


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.city: r.est_late_orders for r in sketches.approx_top_late_cities(spark, sf001).collect()}
    late = read_deliveries(spark, sf001).where(delay_days() > 0)
    counts = {r.city: r["count"] for r in late.groupBy("city").count().collect()}
    total = sum(counts.values())
    for city, n in counts.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.005 * total


def test_stratified_sample_laws(spark):
    # Made-up rows: a hot group, a small group, a NULL group and repeated rows.
    rows = [("hot", str(i % 50)) for i in range(3000)] + [("small", "a")] * 7 + [(None, "n")] * 120
    df = spark.createDataFrame(rows, "region string, order_id string").repartition(6)
    s1 = sampling.stratified_sample(df, "region", 100, seed=5)
    sizes = Counter(r.region for r in s1.collect())
    assert sizes == {"hot": 100, "small": 7, None: 100}
    assert not Counter(map(tuple, s1.collect())) - Counter(map(tuple, df.collect()))
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(
        map(tuple, sampling.stratified_sample(df, "region", 100, seed=5).collect()), key=str)


def test_stratified_sample_is_uniform(spark):
    df = spark.createDataFrame([("g", i) for i in range(40)], "region string, item int")
    hits = Counter()
    for seed in range(60):
        hits.update(r.item for r in sampling.stratified_sample(df, "region", 10, seed).collect())
    # Each item is drawn with probability 1/4; over 60 draws expect 15 hits each.
    assert min(hits.values()) >= 3 and max(hits.values()) <= 30 and len(hits) == 40


def test_distinct_per_group_matches_brute_force(spark):
    from ontime.operators.sketches import distinct_per_group

    # Made-up rows: NULL cities and ids, repeated rows, one city holding most of them.
    rows = [("A", "o1"), ("A", "o1"), ("A", None), (None, "o1"), (None, None), (None, "o2"),
            ("b", "o3"), ("B", "o3"), ("A", "o2")] + [("A", f"o{i % 37}") for i in range(500)]
    df = spark.createDataFrame(rows, "city string, order_id string").repartition(7)
    got = {r.city: (r.records, r.distinct_orders) for r in distinct_per_group(df).collect()}
    want = {}
    for city in {c for c, _ in rows}:
        mine = [o for c, o in rows if c == city]
        want[city] = (len(mine), len({o for o in mine if o is not None}))
    assert got == want


def test_sample_repeats_however_files_are_split(spark, sf001):
    whole = sorted(map(tuple, sketches.stratified_order_sample(spark, sf001).collect()), key=str)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        split = sorted(map(tuple, sketches.stratified_order_sample(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert split == whole
    assert whole != sorted(map(tuple, sketches.stratified_order_sample(spark, sf001, seed=4).collect()), key=str)
