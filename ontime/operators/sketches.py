"""Approximate aggregates with stated error bounds, for very large groups.

Each sketch is a fixed-size aggregation buffer merged map-side, so memory and
shuffle volume do not grow with the group's row count.  Where an exact count
costs no more than a sketch (distinct values per group, counts of late orders
per group), the count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl


def approx_percentiles(df: DataFrame, key: str = "carrier", fractions=(0.5, 0.9),
                       names=("p50", "p90"), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of known delays per group (rank error about 1/``accuracy``).

    The returned values are delays that occur in the group's rows.
    """
    d = dl.delay_days()
    rows = df.select(key, d.alias("_d")).where(F.col("_d").isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_d", list(fractions), accuracy).alias("_p"))
    return agg.select(key, "orders", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def distinct_per_group(df: DataFrame, key: str = "city", item: str = "order_id",
                       name: str = "distinct_orders") -> DataFrame:
    """Rows and the number of distinct non-NULL ``item`` values per group, counted exactly.

    Spark plans one ``count(DISTINCT)`` as two aggregates, both combined
    map-side: (group, item) pairs are de-duplicated in each task and shuffled
    by both columns, so a group holding a third of the rows spreads over all
    tasks, and the second aggregate counts pairs per group.  The shuffle never
    exceeds the (group, item) pairs.  A HyperLogLog++ buffer at 1% error is
    about 13 KB per group in every map task, which outweighs the rows
    themselves once tasks see many groups with few rows each, so the exact
    count is both right and the cheaper plan at scale.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("records"), F.count_distinct(item).alias(name))


def heavy_hitters(df: DataFrame, key: str = "city", support: float = 0.01) -> DataFrame:
    """Groups holding at least ``support`` of all late orders, with their late counts.

    A grouped count with map-side combining already keeps one counter per
    group per task, so the counts here are exact, which is within any
    heavy-hitter error bound.
    """
    d = dl.delay_days()
    per = df.where(d > 0).groupBy(key).agg(F.count(F.lit(1)).alias("est_late_orders"))
    total = F.sum("est_late_orders").over(Window.partitionBy())
    return (per.withColumn("_total", total)
            .where(F.col("est_late_orders") >= F.col("_total") * F.lit(support))
            .select(key, "est_late_orders"))
