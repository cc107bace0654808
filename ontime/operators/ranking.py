"""Ordering groups by mean delay: full ranking, top-k and dashboard captions.

Ranking runs after aggregation, on one row per group; raw orders are never
sorted.  The full ranking (:func:`rank_groups`) is distributed: a range-
partitioned sort plus per-partition offsets, so no task holds every group.
The single-step helpers ``with_rank``, ``with_share_of_worst`` and
``with_tier`` use whole-result windows and suit small group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.numbers import delay_text, round_half_even
from ontime.session import checkpoint_root

# monotonically_increasing_id keeps the row's position within its partition
# in the lower 33 bits.
POSITION_BITS = 33


def _order(key: str, mean: str):
    return [F.col(mean).desc(), F.col(key).asc_nulls_last()]


def sort_by_delay(stats: DataFrame, key: str = "city", mean: str = "avg_delay") -> DataFrame:
    """All groups, largest unrounded mean first, ties by key ascending with NULL last."""
    return stats.orderBy(*_order(key, mean))


def worst_groups(stats: DataFrame, key: str = "city", k: int = 5,
                 mean: str = "avg_delay") -> DataFrame:
    """The ``k`` groups with the largest mean (planned as ``TakeOrderedAndProject``)."""
    return stats.orderBy(*_order(key, mean)).limit(k)


def with_rank(stats: DataFrame, key: str = "city", mean: str = "avg_delay") -> DataFrame:
    """Add ``rank``: 1..n by unrounded mean descending, ties by key (NULL last); ranks are distinct."""
    return stats.withColumn("rank", F.row_number().over(Window.orderBy(*_order(key, mean))))


def with_share_of_worst(stats: DataFrame, mean: str = "avg_delay",
                        name: str = "share_of_worst") -> DataFrame:
    """Add the two-decimal mean as a share of the largest two-decimal mean, times 100."""
    rounded = round_half_even(mean, 2)
    return stats.withColumn(name, rounded / F.max(rounded).over(Window.partitionBy()) * F.lit(100.0))


def with_tier(ranked: DataFrame, rank: str = "rank", name: str = "tier") -> DataFrame:
    """Add ``worst`` for rank 1, ``bad`` for ranks 2..floor(n/2), ``good`` for the rest.

    Tiers follow position, not value: tied groups can land in different tiers.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy())
    r = F.col(rank)
    return ranked.withColumn(name, F.when(r == 1, F.lit("worst"))
                             .when(r <= F.floor(n / 2), F.lit("bad")).otherwise(F.lit("good")))


def global_order(df: DataFrame, order: list, extra: dict | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with ``_index`` (0-based global position) and ``_rows``.

    The sort is range-partitioned across tasks; each row records its
    partition and its position inside it, and the result is checkpointed so
    every later use sees the same order.  Per-partition row counts (one row
    per partition) give each partition's offset.  ``extra`` maps names to
    aggregate Columns evaluated over the whole input through the same small
    per-partition table, e.g. a maximum.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    extra = extra or {}
    per = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                     *[agg.alias(f"_p_{n}") for n, (agg, _) in extra.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = per.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("_rows"),
        *[combine(F.col(f"_p_{n}")).over(whole).alias(n) for n, (_, combine) in extra.items()])
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), POSITION_BITS)
    # One row per partition of the sort: a size bound that does not grow with the data.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn("_index", F.col("_off") + local)
            .drop("_pid", "_pos", "_off"))


def rank_groups(stats: DataFrame, key: str = "city", mean: str = "avg_delay") -> DataFrame:
    """Rank, two-decimal mean, share of the worst mean and tier per group.

    * ``rank``: 1..n by unrounded mean descending, ties by key (NULL last);
      ranks are distinct.
    * ``avg_delay``: the mean rounded as Python rounds (2.125 gives 2.12).
    * ``share_of_worst``: rounded mean / largest rounded mean * 100.
    * ``tier``: ``worst`` for rank 1, ``bad`` for ranks 2..floor(n/2),
      ``good`` for the rest - by position, not by value.

    Runs distributed for any number of groups (see :func:`global_order`).
    """
    rounded = stats.select(key, mean, round_half_even(mean, 2).alias("_r"))
    ordered = global_order(rounded, _order(key, mean), {"_worst": (F.max("_r"), F.max)})
    rank = (F.col("_index") + 1).cast("int")
    return ordered.select(
        key,
        rank.alias("rank"),
        F.col("_r").alias("avg_delay"),
        (F.col("_r") / F.col("_worst") * F.lit(100.0)).alias("share_of_worst"),
        F.when(rank == 1, F.lit("worst")).when(rank <= F.floor(F.col("_rows") / 2), F.lit("bad"))
        .otherwise(F.lit("good")).alias("tier"),
    )


def ranking_labels(ranked: DataFrame, key: str = "city") -> DataFrame:
    """Add ``rank_label`` (``#2 Houston``; a NULL key reads ``None``) and ``delay_text``."""
    return ranked.withColumn(
        "rank_label",
        F.concat(F.lit("#"), F.col("rank").cast("string"), F.lit(" "),
                 F.coalesce(F.col(key), F.lit("None"))),
    ).withColumn("delay_text", delay_text("avg_delay"))
