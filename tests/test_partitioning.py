"""Results do not depend on how the input is partitioned, and lookups broadcast only when small."""

from ontime.operators import breakdowns, metrics, partners, quality, ranking
from ontime.operators.joins import broadcast_if_small
from ontime.sources.tables import read_deliveries, read_partners
from ontime.testing import diff_rows, spark_rows


def _same(a, b):
    assert not diff_rows(spark_rows(a), spark_rows(b))


def test_results_survive_repartitioning(spark, sf001):
    df = read_deliveries(spark, sf001)
    spread = df.repartition(37, "city")
    single = df.coalesce(1)
    for op in (lambda x: ranking.rank_groups(metrics.average_delay(x, "city")),
               lambda x: breakdowns.delays_by_geography(x),
               lambda x: breakdowns.delay_statistics(x, ["carrier"]),
               lambda x: quality.duplicate_ids(x),
               lambda x: metrics.delivery_summary(x)):
        _same(op(spread), op(single))


def test_broadcast_only_within_bound(spark, sf001):
    p = read_partners(spark, sf001)
    assert "broadcast" in broadcast_if_small(p, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(p, 3)._jdf.queryExecution().logical().toString().lower()


def test_partner_join_never_multiplies_rows(spark, sf001):
    df = read_deliveries(spark, sf001).select("order_id", "carrier", "expected_date")
    joined = partners.with_partner(df, read_partners(spark, sf001))
    assert joined.count() == df.count()


def test_grouped_trend_equals_trend_of_each_group(spark, sf001):
    from pyspark.sql import functions as F

    from ontime.operators import trends

    df = read_deliveries(spark, sf001)
    grouped = trends.monthly_delay_trend(df, 3, by=["carrier"])
    for carrier in ("Brisklane", "Lumen Cargo"):
        alone = trends.monthly_delay_trend(df.where(F.col("carrier") == carrier), 3)
        _same(grouped.where(F.col("carrier") == carrier).drop("carrier"), alone)


def test_distributed_rank_matches_python_across_partitions(spark):
    import random

    rnd = random.Random(9)
    # Made-up group means with ties and NULL keys, spread over many sort partitions.
    rows = [(None if i % 500 == 0 else f"g{i:05d}", float(rnd.randint(1, 40)) / 4) for i in range(6000)]
    stats = spark.createDataFrame(rows, "city string, avg_delay double").repartition(23)
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "31")
    spark.conf.set(keys[1], "false")
    try:
        from pyspark.sql import functions as F

        parts = stats.orderBy("avg_delay").select(F.spark_partition_id()).distinct().count()
        assert parts > 10
        got = {(r.city, r["rank"], r.tier) for r in ranking.rank_groups(stats).collect()}
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    n = len(order)
    want = {(c, i + 1, "worst" if i == 0 else "bad" if i + 1 <= n // 2 else "good")
            for i, (c, _) in enumerate(order)}
    assert got == want
