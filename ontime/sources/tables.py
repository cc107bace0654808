"""Readers for the stored tables.

Every table is Parquet, so filters and projections reach the scan
(``PushedFilters`` / ``ReadSchema`` in the plan) and only the columns a query
uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIVERIES = "deliveries"
ORDER_ENTRIES = "order_entries"
CARRIER_PARTNERS = "carrier_partners"
DELAY_REASONS = "delay_reasons"
SHIPMENT_UPDATES = "shipment_updates"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored delivery records, one row per record as it landed."""
    return read_table(spark, data_dir, DELIVERIES)


def read_order_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines from landed CSV files, all fields as text."""
    return read_table(spark, data_dir, ORDER_ENTRIES)


def read_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner contact records per carrier."""
    return read_table(spark, data_dir, CARRIER_PARTNERS)


def read_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known delay cause codes with their category."""
    return read_table(spark, data_dir, DELAY_REASONS)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates of orders' hand-over to the carrier and promised time window."""
    return read_table(spark, data_dir, SHIPMENT_UPDATES)
