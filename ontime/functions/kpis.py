"""The delivery KPIs shared by every breakdown.

Per group, repeats counted:

* ``total_orders``   - rows (not distinct ids);
* ``late_orders``    - rows whose delay is strictly positive;
* ``on_time_orders`` - total minus late, so early, exact and unknown delays
  all count as on time;
* ``delay_rate``     - late / total * 100;
* ``avg_late_delay`` - mean delay over the late rows only, NULL if none.

The aggregates are plain ``count``/``sum``/``avg`` so Spark runs them as a
partial (map-side) and a final hash aggregate; a hot group costs one row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions._cols import as_col

KPI_COLUMNS = ["total_orders", "late_orders", "on_time_orders", "delay_rate", "avg_late_delay"]


def total_orders() -> Column:
    """Aggregate: rows, not distinct ids."""
    return F.count(F.lit(1))


def delayed_count(delay="delay_days") -> Column:
    """Aggregate: rows whose delay is strictly positive."""
    return F.count(F.when(as_col(delay) > 0, F.lit(1)))


def on_time_count(delay="delay_days") -> Column:
    """Aggregate: total minus delayed, so early, exact and unknown delays count."""
    return total_orders() - delayed_count(delay)


def delay_rate(delay="delay_days") -> Column:
    """Aggregate: delayed / total * 100, NULL for no rows."""
    return late_rate(delayed_count(delay), total_orders())


def kpi_aggregates(delay="delay_days") -> list[Column]:
    """Aggregate expressions for ``total_orders``, ``late_orders`` and ``avg_late_delay``."""
    d = as_col(delay)
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(d > 0, F.lit(1))).alias("late_orders"),
        F.avg(F.when(d > 0, d)).alias("avg_late_delay"),
    ]


def late_rate(late, total) -> Column:
    """late / total * 100 as DOUBLE, NULL when total is 0."""
    return F.try_divide(as_col(late).cast("double"), as_col(total)) * F.lit(100.0)


def finish_kpis(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Derive ``on_time_orders`` and ``delay_rate`` and order the KPI columns."""
    return agg.select(
        *keys,
        "total_orders",
        "late_orders",
        (F.col("total_orders") - F.col("late_orders")).alias("on_time_orders"),
        late_rate("late_orders", "total_orders").alias("delay_rate"),
        "avg_late_delay",
    )
