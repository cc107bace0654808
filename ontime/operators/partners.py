"""Partner contact lookups: the carrier's partner record valid on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.text import carrier_key
from ontime.operators.joins import broadcast_if_small
from ontime.operators.quality import delay_alerts

PARTNER_COLUMNS = ["partner_id", "partner_name", "contact_email", "contact_phone", "emergency_phone"]


def partner_intervals(partners: DataFrame) -> DataFrame:
    """Partner records with the half-open interval [valid_from, valid_to) each one governs.

    A record applies from its ``valid_from`` until the next record of the
    same carrier (matched ignoring case and outer white space) starts.  Of records that start
    on the same day, the one with the smallest ``partner_id`` applies.
    """
    keyed = partners.withColumn("_ckey", carrier_key("carrier"))
    nxt = F.lead("valid_from").over(Window.partitionBy("_ckey").orderBy("valid_from", F.desc("partner_id")))
    return keyed.withColumn("_valid_to", nxt)


def with_partner(df: DataFrame, partners: DataFrame, carrier: str = "carrier",
                 on_date: str = "expected_date", columns=PARTNER_COLUMNS) -> DataFrame:
    """Attach the partner record valid on ``on_date`` to each row (an as-of join).

    Each row matches at most one interval, so rows are never multiplied; rows
    without a match keep NULL partner columns.  The interval table is
    broadcast when its size is within bound, so the order table is not
    shuffled.
    """
    iv = partner_intervals(partners).select("_ckey", "valid_from", "_valid_to",
                                            *[F.col(c).alias(f"_p_{c}") for c in columns])
    iv = broadcast_if_small(iv)
    left = df.withColumn("_okey", carrier_key(carrier))
    d = F.col(on_date)
    cond = ((left["_okey"] == iv["_ckey"]) & (iv["valid_from"] <= d)
            & (iv["_valid_to"].isNull() | (d < iv["_valid_to"])))
    joined = left.join(iv, cond, "left")
    return joined.select(*df.columns, *[F.col(f"_p_{c}").alias(c) for c in columns])


def coverage_gaps(df: DataFrame, partners: DataFrame, carrier: str = "carrier") -> DataFrame:
    """Carrier keys found on orders with no partner record at all, and their order counts."""
    used = (df.where(F.col(carrier).isNotNull())
            .groupBy(carrier_key(carrier).alias("carrier_key")).agg(F.count(F.lit(1)).alias("orders")))
    known = partners.select(carrier_key("carrier").alias("carrier_key"))
    return used.join(known, "carrier_key", "left_anti")


def alert_digest(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner and delivery day, its late orders by severity and the address to notify.

    Each distinct late record is one alert.  Alerts of carriers without a partner on the promised day
    form rows with NULL ``partner_id``.  ``order_ids`` is sorted as text and has an id for each alert.
    """
    alerts = with_partner(delay_alerts(df), partners, columns=["partner_id", "contact_email"])
    moderate = F.count(F.when(F.col("severity") == "moderate", F.lit(1)))
    return (alerts.groupBy("partner_id", F.col("delivery_date").alias("alert_day"), "contact_email")
            .agg(moderate.alias("moderate_alerts"), (F.count(F.lit(1)) - moderate).alias("high_alerts"),
                 F.sort_array(F.collect_list("order_id")).alias("order_ids")))
