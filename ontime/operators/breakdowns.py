"""KPI breakdowns by time, geography, order attributes and carrier.

All of them are one scan and one aggregation: Spark plans a partial hash
aggregate before the shuffle, so skewed groups (a city holding a tenth of
the rows, say) only cost one row per map task.  Windows that follow run on
the aggregated rows, one per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import finish_kpis, kpi_aggregates, late_rate
from ontime.operators.metrics import kpis_by


def _with_d(df: DataFrame, delay: str = "delay_days") -> DataFrame:
    return df if delay in df.columns else df.withColumn(delay, dl.delay_days())


PERIODS = {
    "hour": lambda c: F.hour(c),
    "weekday": lambda c: F.weekday(c) + 1,
    "day": lambda c: F.to_date(c),
    "week": lambda c: F.to_date(F.date_trunc("week", c)),
    "month": lambda c: dl.month_start(c),
}

PERIOD_NAMES = {"hour": "hour", "weekday": "weekday", "day": "day", "week": "week_start",
                "month": "month"}


def delays_by_period(df: DataFrame, grain: str, on: str | None = None) -> DataFrame:
    """KPIs by ``hour``, ``weekday`` (1 = Monday), ``day``, ``week`` (starting Monday)
    or ``month`` of the column ``on``.

    By default hours come from the actual delivery time (``delivered_at``)
    and the other grains from the promised day (``expected_date``).
    """
    name = PERIOD_NAMES[grain]
    column = on or ("delivered_at" if grain == "hour" else "expected_date")
    keyed = _with_d(df).select(PERIODS[grain](F.col(column)).alias(name), "delay_days")
    return kpis_by(keyed, [name])


def delays_by_geography(df: DataFrame, levels=("region", "zone", "city")) -> DataFrame:
    """KPIs per finest group with subtotals up the hierarchy and a grand total.

    ``level`` counts the rolled-up columns: 0 for the finest rows, then one per
    subtotal level, up to the grand total.  NULL keys are ordinary values;
    the level tells them apart from subtotal rows.
    """
    keys = list(levels)
    agg = (_with_d(df).rollup(*keys)
           .agg(*kpi_aggregates("delay_days"), F.bit_count(F.grouping_id()).cast("int").alias("level")))
    return finish_kpis(agg, keys + ["level"])


def size_band(size="order_size", small_max: int = 5, medium_max: int = 50):
    """``small`` up to ``small_max`` units, ``medium`` up to ``medium_max``, ``large`` above."""
    s = F.col(size) if isinstance(size, str) else size
    return (F.when(s <= small_max, F.lit("small"))
            .when(s <= medium_max, F.lit("medium"))
            .when(s > medium_max, F.lit("large")))


def delays_by_attributes(df: DataFrame, attributes: dict | None = None) -> DataFrame:
    """KPIs for several attributes, each separately, in one scan and one shuffle.

    ``attributes`` maps an attribute name to a Column; by default size band,
    order type and priority.  Each row is expanded once per attribute before
    the partial aggregate, which is what ``GROUPING SETS`` does internally.
    """
    attributes = attributes or {
        "size_band": size_band(),
        "order_type": F.col("order_type"),
        "priority": F.col("priority"),
    }
    pairs = F.array(*[F.struct(F.lit(n).alias("attribute"), c.cast("string").alias("value"))
                      for n, c in attributes.items()])
    expanded = _with_d(df).select(F.inline(pairs), "delay_days")
    return kpis_by(expanded, ["attribute", "value"])


def carrier_scorecard(df: DataFrame, key: str = "carrier") -> DataFrame:
    """KPIs per carrier, rank by delay rate (ties share a rank), gap to the overall rate."""
    base = _with_d(df).where(F.col(key).isNotNull())
    per = kpis_by(base, [key])
    whole = Window.partitionBy()
    overall = late_rate(F.sum("late_orders").over(whole), F.sum("total_orders").over(whole))
    return per.select(
        *per.columns,
        F.rank().over(Window.orderBy("delay_rate")).cast("int").alias("rate_rank"),
        (F.col("delay_rate") - overall).alias("rate_gap"),
    )


def delay_statistics(df: DataFrame, by=("carrier",)) -> DataFrame:
    """KPIs, early/exact/unknown counts and distribution statistics of known delays.

    Exact percentiles keep one counter per distinct delay value per group,
    so memory is bounded by the spread of delays, not by the row count.
    """
    keys = list(by)
    d = F.col("delay_days")
    agg = _with_d(df).groupBy(*keys).agg(
        *kpi_aggregates(d),
        F.count(F.when(d < 0, F.lit(1))).alias("early_orders"),
        F.count(F.when(d == 0, F.lit(1))).alias("exact_orders"),
        F.count(F.when(d.isNull(), F.lit(1))).alias("unknown_orders"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("stddev_delay"),
        F.percentile(d, F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    return agg.select(
        *keys,
        "total_orders",
        "late_orders",
        (F.col("total_orders") - F.col("late_orders")).alias("on_time_orders"),
        late_rate("late_orders", "total_orders").alias("delay_rate"),
        "early_orders", "exact_orders", "unknown_orders",
        "min_delay", "max_delay", "mean_delay", "stddev_delay",
        F.col("_p")[0].alias("median_delay"),
        F.col("_p")[1].alias("p90_delay"),
        "avg_late_delay",
    )


def delay_histogram(df: DataFrame) -> DataFrame:
    """Orders at each known signed delay and their share of all known delays."""
    counts = (_with_d(df).where(F.col("delay_days").isNotNull())
              .groupBy("delay_days").agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("delay_days", "orders",
                         (F.col("orders") / total * F.lit(100.0)).alias("share"))


def delay_quantiles(df: DataFrame, by="month", fractions=(0.5, 0.9, 0.99),
                    names=("p50", "p90", "p99")) -> DataFrame:
    """Continuous percentiles (linear interpolation) of known delays per period."""
    keyed = _with_d(df).where(F.col("delay_days").isNotNull())
    if by == "month":
        keyed = keyed.withColumn("month", dl.month_start("expected_date"))
    agg = keyed.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile("delay_days", F.array(*[F.lit(f) for f in fractions])).alias("_p"))
    return agg.select(by, "orders", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def lead_time_by_priority(df: DataFrame, key: str = "priority") -> DataFrame:
    """Promised lead time (expected minus order date) and delay rate per priority."""
    lead = F.datediff("expected_date", "order_date")
    agg = _with_d(df).groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(lead).alias("min_lead"),
        F.max(lead).alias("max_lead"),
        F.avg(lead).alias("mean_lead"),
        F.count(F.when(F.col("delay_days") > 0, F.lit(1))).alias("_late"),
    )
    return agg.select(key, "orders", "min_lead", "max_lead", "mean_lead",
                      late_rate("_late", "orders").alias("delay_rate"))


def weekday_hour_heatmap(df: DataFrame, ts: str = "delivered_at") -> DataFrame:
    """Orders and late orders by weekday (1 = Monday) and hour of the delivery time."""
    return (_with_d(df).where(F.col(ts).isNotNull())
            .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("delay_days") > 0, F.lit(1))).alias("late_orders")))


def rate_matrix(df: DataFrame, rows: str = "carrier", cols: str = "region",
                values: tuple = ()) -> DataFrame:
    """Delay rate for every ``rows`` value (one row each) by each listed ``cols`` value.

    The pivot values are given, so Spark needs no extra job to find them;
    other values of ``cols`` are ignored.
    """
    base = _with_d(df).where(F.col(rows).isNotNull() & F.col(cols).isin(list(values)))
    pivoted = (base.groupBy(rows).pivot(cols, list(values))
               .agg(late_rate(F.count(F.when(F.col("delay_days") > 0, F.lit(1))), F.count(F.lit(1)))))
    return pivoted.select(rows, *[F.col(v).alias(v.lower()) for v in values])


def worst_per_group(df: DataFrame, group: str = "region", member: str = "zone") -> DataFrame:
    """Per ``group``, the ``member`` with the highest delay rate (ties by member ascending)."""
    base = _with_d(df).where(F.col(group).isNotNull() & F.col(member).isNotNull())
    per = base.groupBy(group, member).agg(
        F.count(F.lit(1)).alias("orders"),
        late_rate(F.count(F.when(F.col("delay_days") > 0, F.lit(1))), F.count(F.lit(1))).alias("delay_rate"))
    w = Window.partitionBy(group).orderBy(F.col("delay_rate").desc(), F.col(member).asc())
    return (per.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(group, member, "orders", "delay_rate"))
