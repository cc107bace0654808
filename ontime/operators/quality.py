"""Data-quality operators: spelling variants, repeated ids, replays, stale records.

Records land more than once: exact replays, re-recorded versions of one
order and different orders sharing an id.  These operators measure and
remove that noise without dropping distinct records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.text import city_key


def with_city_key(df: DataFrame, col: str = "city", name: str = "city_key") -> DataFrame:
    """Add the spelling-insensitive city key to every row.

    This evaluates the Unicode key once per row; for grouping, prefer
    :func:`city_variants` or :func:`average_delay_by_key`, which aggregate by
    the stored spelling first and key only the distinct spellings.
    """
    return df.withColumn(name, city_key(col))


def city_variants(df: DataFrame, col: str = "city") -> DataFrame:
    """Per normalised city key: distinct stored spellings and records.

    Rows are first counted per raw spelling (a partial aggregate absorbs a
    hot city), so the Unicode key is computed once per spelling only.
    """
    per = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    keyed = per.select(city_key(col).alias("city_key"), "_n")
    return keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings"),
                                         F.sum("_n").alias("records"))


def average_delay_by_key(df: DataFrame, col: str = "city") -> DataFrame:
    """Mean late delay and late orders per normalised city key (NULL city is its own key)."""
    d = dl.delay_days()
    per = (df.select(col, d.alias("_d")).where(F.col("_d") > 0)
           .groupBy(col).agg(F.sum("_d").alias("_s"), F.count(F.lit(1)).alias("_n")))
    keyed = per.select(city_key(col).alias("city_key"), "_s", "_n")
    agg = keyed.groupBy("city_key").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("late_orders"))
    return agg.select("city_key", (F.col("_s") / F.col("late_orders")).alias("avg_delay"), "late_orders")


def row_fingerprint(cols: list[str]):
    """A 128-bit fingerprint of the values in ``cols``, NULLs equal to each other.

    Spark's hash functions skip NULL inputs, which would let ``(NULL, 'a')``
    and ``('a', NULL)`` collide; each value is therefore paired with its NULL
    flag.  Two seeded 64-bit hashes make an accidental collision about as
    likely as 2**-128 per pair of distinct rows.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("v2"), *parts).alias("h2"))


def duplicate_ids(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Ids found in two or more rows, with the row count and the number of distinct versions.

    Versions compare every column, NULLs equal.  Rows are reduced to (id,
    fingerprint of the other columns), so long free-text columns never enter
    the shuffle; the first aggregate collapses repeats map-side, the second
    counts versions per id.
    """
    others = [c for c in df.columns if c != key]
    slim = df.select(key, row_fingerprint(others).alias("_v"))
    versions = slim.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy(key).agg(F.sum("_n").alias("row_count"),
                                    F.count(F.lit(1)).alias("distinct_versions"))
    return per.where(F.col("row_count") >= 2)


OFTEN = 1 / 1_000


def dedupe_records(df: DataFrame, landed: str = "recorded_at") -> DataFrame:
    """One row per distinct record, ignoring ``landed``, which becomes the earliest landing time.

    Different records that share an order id are all kept.  Most records have few copies, so rows are
    dealt by a hash of the record and compared there, in parts of bounded size; comparing them before
    that would hold nearly every row of an input file in memory.  Records that make up more than
    ``OFTEN`` of the rows are reduced where they are read instead, so that no task gets all their copies.
    """
    others = [c for c in df.columns if c != landed]
    record = row_fingerprint(others)["h1"]
    seen = df.select(record.alias("_record")).agg(F.expr("approx_top_k(_record, 1000, 10000)").alias("top"), F.count("*").alias("n")).first()
    often = [found["item"] for found in seen["top"] or [] if found["count"] > max(1_000, OFTEN * seen["n"])]
    hashed = df.withColumn("_record", record)
    few, many = hashed.where(~F.col("_record").isin(often)), hashed.where(F.col("_record").isin(often))

    def first_landed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_record", *others).agg(F.min(landed).alias(landed)).select(*df.columns)

    unique = first_landed(few.repartition("_record"))
    return unique.unionByName(first_landed(many)) if often else unique


def latest_versions(df: DataFrame, key: str = "order_id", landed: str = "recorded_at") -> DataFrame:
    """Per ``key``, the most recently landed row.

    Ties on the landing time are broken by the remaining columns, so the
    choice is the same on every run and re-applying records changes nothing.
    The aggregate is a max over a struct, combined map-side.
    """
    others = [c for c in df.columns if c not in (key, landed)]
    best = df.groupBy(key).agg(F.max(F.struct(landed, *others)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in [landed] + others]).select(*df.columns)


def late_arriving(df: DataFrame, days: int = 7) -> DataFrame:
    """Records that landed more than ``days`` after delivery (UTC landing date minus delivery date)."""
    lag = F.datediff(dl.utc_date("recorded_at"), F.col("delivery_date"))
    return (df.where(F.col("delivery_date").isNotNull()).withColumn("lag_days", lag)
            .where(F.col("lag_days") > days))


def overdue_undelivered(df: DataFrame, as_of: str) -> DataFrame:
    """Undelivered orders promised before ``as_of``, with days overdue at that date."""
    ref = F.lit(as_of).cast("date")
    return (df.where(F.col("delivery_date").isNull() & (F.col("expected_date") < ref))
            .withColumn("days_overdue", F.datediff(ref, F.col("expected_date"))))


def dedupe_projected(df: DataFrame, keep: list[str], landed: str = "recorded_at") -> DataFrame:
    """Distinct records (all columns but ``landed``), returning only the ``keep`` columns.

    Records are grouped by a 128-bit fingerprint of their columns, so wide
    columns that are not kept (free-text notes) never enter the shuffle.
    ``keep`` columns are part of the record, hence equal across its copies.
    """
    others = [c for c in df.columns if c != landed]
    slim = df.select(row_fingerprint(others).alias("_fp"), *keep, landed)
    return (slim.groupBy("_fp").agg(*[F.first(c).alias(c) for c in keep], F.min(landed).alias(landed))
            .drop("_fp"))


def delay_alerts(df: DataFrame, severe_after: int = 3, min_severity: str = "moderate",
                 keep=("order_id", "city", "carrier", "expected_date", "delivery_date")) -> DataFrame:
    """One alert per distinct delivered record of at least ``min_severity``.

    ``low`` takes every delivered order, ``moderate`` the late ones, ``high`` those more than
    ``severe_after`` days late; other values are refused.

    Replays (rows equal but for ``recorded_at``) alert once, at the earliest
    landing time.  The late filter runs before de-duplication - both depend
    only on record columns - so only late rows are shuffled, and only their
    fingerprint and the ``keep`` columns.
    """
    d = dl.delay_days()
    chosen = {"low": d.isNotNull(), "moderate": d > 0, "high": d > severe_after}
    if min_severity not in chosen:
        raise ValueError(f"min_severity is one of {', '.join(chosen)}, not {min_severity!r}")
    late = df.where(chosen[min_severity])
    cols = list(dict.fromkeys(list(keep) + ["expected_date", "delivery_date"]))
    unique = dedupe_projected(late, cols)
    return (unique.withColumn("delay_days", dl.delay_days())
            .withColumn("severity", dl.severity("delay_days", severe_after)))


def failed_date_checks() -> Column:
    """The names of the checks that a record's own dates fail; unknown dates fail none.

    One day is left between delivery and landing, since delivery dates are local and landing times UTC.
    """
    delivered = F.col("delivery_date")
    checks = {
        "promised_before_order": F.col("expected_date") < F.col("order_date"),
        "delivered_before_order": delivered < F.col("order_date"),
        "time_contradicts_date": F.col("delivered_at").isNotNull() & ~delivered.eqNullSafe(F.to_date("delivered_at")),
        "landed_before_delivery": delivered > F.date_add(dl.utc_date("recorded_at"), 1),
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))


duplicate_orders = duplicate_ids
