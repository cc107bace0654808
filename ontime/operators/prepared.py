"""The cleaned and enriched order table that analyses start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.text import carrier_key, city_key, reason_key
from ontime.operators.joins import broadcast_if_small
from ontime.operators.partners import with_partner
from ontime.operators.quality import row_fingerprint
from ontime.operators.shipments import ORDER, latest_updates

STORED = ["order_id", "city", "region", "carrier", "priority", "order_type", "order_date", "expected_date",
          "delivery_date", "delay_reason"]
COLUMNS = ["order_id", "city_key", "region", "carrier_key", "priority", "order_type", "order_date", "expected_date",
           "delivery_date", "delay_days", "severity", "reason_category", "handed_over", "partner_id"]


def prepared_orders(deliveries: DataFrame, reasons: DataFrame, updates: DataFrame, partners: DataFrame,
                    landed: str = "recorded_at") -> DataFrame:
    """One row per distinct record, with names spelled one way and what other tables know about it.

    Records equal in every column except ``landed`` are one.  They are told apart by a fingerprint, so
    free text is not shuffled.  Each lookup has at most one row per record (the latest shipment update,
    the partner valid on the promised day), and a record without a match has NULL there.
    """
    fingerprint = row_fingerprint([c for c in deliveries.columns if c != landed])
    records = deliveries.select(*STORED, fingerprint.alias("_record")).distinct().drop("_record")
    spellings = deliveries.select("city").where(F.col("city").isNotNull()).distinct()
    cities = spellings.select("city", city_key("city").alias("city_key"))
    causes = reasons.select(F.col("reason_code").alias("_code"), F.col("category").alias("reason_category"))
    known = (
        records.join(broadcast_if_small(cities), "city", "left")
        .join(broadcast_if_small(causes), reason_key("delay_reason") == F.col("_code"), "left")
        .join(latest_updates(updates, ["handed_over"]), ORDER, "left")
        .withColumns({"carrier_key": carrier_key("carrier"), "delay_days": dl.delay_days()})
        .withColumn("severity", dl.severity())
    )
    return with_partner(known, partners, columns=["partner_id"]).select(*COLUMNS)
