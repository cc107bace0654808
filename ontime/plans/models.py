"""Model jobs: lateness risk, expected delay, cause suggestions, city profiles."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.text import reason_key
from ontime.operators import models as md
from ontime.operators.joins import broadcast_if_small
from ontime.session import work_dir
from ontime.sources import sinks
from ontime.sources.tables import read_deliveries, read_reasons

MODEL_COLUMNS = ["order_id", "city", "region", "zone", "priority", "order_type", "order_size",
                 "order_date", "expected_date", "delivery_date"]


def _orders(spark, data_dir, *extra):
    return read_deliveries(spark, data_dir).select(*MODEL_COLUMNS, *extra)


LEAST_AUC = 0.65


def predict_delay_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chance that each undelivered order will be late, learned from delivered orders.

    The model is first checked on the orders of the last 90 days, without having seen them; the
    outcome is stored in ``holdout`` under ``out_dir``, with a warning if it ranks them too poorly.
    """
    df = _orders(spark, data_dir)
    path = sinks.write_table(md.risk_holdout(df), f"{out_dir or work_dir(spark, 'delay-risk')}/holdout")
    checked = spark.read.parquet(path).first()
    if checked is None or checked.auc is None or checked.auc < LEAST_AUC:
        warnings.warn(f"the delay risk model did not reach an AUC of {LEAST_AUC} on held-out orders: {checked}", stacklevel=2)
    pending = df.where(F.col("delivery_date").isNull())
    return md.predict_delay_risk(df, pending).select("order_id", "late_probability")


def predict_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected signed delay in days of each undelivered order, learned from delivered orders."""
    df = _orders(spark, data_dir)
    pending = df.where(F.col("delivery_date").isNull())
    return md.predict_delay_days(df, pending).select("order_id", "predicted_delay_days")


EVALUATION_SPLIT = "2025-01-01"


def delay_risk_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-split evaluation of the lateness model per priority and overall."""
    return md.risk_evaluation(_orders(spark, data_dir), EVALUATION_SPLIT, "priority")


def labelled_late_orders(df: DataFrame, reasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Late rows split into those with a usable reason code (with its category) and the rest."""
    late = df.where(dl.delay_days() > 0).withColumn("_code", reason_key("delay_reason"))
    # The code table is a small lookup; broadcasting it (after a size check) keeps a code
    # shared by a large share of late orders from skewing a shuffled join.
    codes = broadcast_if_small(reasons.select(F.col("reason_code").alias("_code"), "category"))
    labelled = late.join(codes, "_code", "inner")
    unlabelled = late.join(codes, "_code", "left_anti")
    return labelled, unlabelled


def delay_reason_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested cause category for late deliveries lacking a usable reason code."""
    df = _orders(spark, data_dir, "carrier", "delay_reason")
    labelled, unlabelled = labelled_late_orders(df, read_reasons(spark, data_dir))
    predict = md.fit_reason_classifier(labelled, validate_from="2024-07-01")
    return predict(unlabelled).select("order_id", "predicted_category")


def city_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities grouped into four delay profiles by late share, early share and mean delay."""
    df = read_deliveries(spark, data_dir).select("city", "expected_date", "delivery_date")
    return md.cluster_profiles(md.city_profiles(df, "city", 30), 4).select(
        "city", "cluster", "late_share", "early_share", "mean_delay")
