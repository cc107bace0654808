"""Approximate and sampling jobs: bounded-memory summaries and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import sampling, sketches
from ontime.plans.reports import DELAY_SQL
from ontime.sources.tables import read_deliveries


def approx_delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of known delays per carrier."""
    df = read_deliveries(spark, data_dir).select("carrier", "expected_date", "delivery_date")
    return sketches.approx_percentiles(df, "carrier", (0.5, 0.9), ("p50", "p90"), 10_000)


def approx_distinct_orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the count of distinct order ids per city (exact, well within the 5% bound)."""
    df = read_deliveries(spark, data_dir).select("city", "order_id")
    return sketches.distinct_per_group(df, "city", "order_id", "distinct_orders")


def approx_top_late_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities holding at least one percent of all late orders, with their late counts."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return sketches.heavy_hitters(df, "city", 0.01)


APPROX_TOP_LATE_CITIES_SQL = f"""
WITH c AS (SELECT city, count(*) AS est_late_orders FROM deliveries WHERE {DELAY_SQL} > 0 GROUP BY city)
SELECT city, est_late_orders FROM c WHERE est_late_orders >= 0.01 * (SELECT sum(est_late_orders) FROM c)
"""


def stratified_order_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Audit sample: up to one hundred uniformly drawn records from each region, the same in every run for a seed."""
    columns = ["region", "order_id", "city", "expected_date", "delivery_date"]
    df = read_deliveries(spark, data_dir).select(*columns, F.col("_metadata.file_name").alias("_file"),
                                                 F.col("_metadata.row_index").alias("_row"))
    return sampling.stratified_sample(df, "region", 100, seed, ("_file", "_row")).select(*columns)
