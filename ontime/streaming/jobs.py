"""Streaming jobs over landing records and order lines.

Each job reads its source as a stream, keeps progress in a checkpoint and
writes to a table that a restart continues without counting a record twice:
aggregates are merged by key (complete values per key, so a replayed batch is
harmless), and row outputs use the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions import delay as dl
from ontime.functions.kpis import late_rate
from ontime.operators.quality import row_fingerprint
from ontime.schema import ORDER_FIELDS
from ontime.sources.entries import accepted_orders, validate_entries
from ontime.sources.sinks import upsert_by_key
from ontime.streaming.dedupe import first_copies


def read_stream(spark: SparkSession, table: str, max_files: int = 100) -> DataFrame:
    """A Parquet table, one file or a folder of them, as a stream.

    New files dropped into the folder are picked up by later runs; the schema
    is taken from the files present now.
    """
    schema = spark.read.parquet(table).schema
    folder, name = table.rstrip("/").rsplit("/", 1)
    # Spark streams from a single file only when the path is a pattern.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(f"{folder}/{{{name}}}"))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append(rows: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Append a stream's rows to a table, each exactly once, and return the whole table."""
    _run(rows.writeStream.format("parquet").option("path", table_dir), checkpoint)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir)


def city_delay_windows(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Per city and UTC day of landing: records and late records, merged into ``table_dir``.

    No watermark: records landing out of order still update their window.
    The table is keyed by (city, window_start) and partitioned by landing
    month, so a micro-batch rewrites only the months it touched.
    """
    late = F.when(dl.delay_days() > 0, F.lit(1))
    agg = (stream.groupBy("city", F.window("recorded_at", "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("records"), F.count(late).alias("late_records"))
           .select("city", F.col("w.start").alias("window_start"), "records", "late_records",
                   F.date_format(F.col("w.start"), "yyyy-MM").alias("landing_month")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table_dir, ["city", "window_start"], "landing_month")

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def daily_metrics_upsert(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Daily KPIs by promised day kept current in ``table_dir``, partitioned by month.

    Late-landing records for old days update those days: the streaming
    aggregate holds every day's totals and emits the changed days.
    """
    late = F.when(dl.delay_days() > 0, F.lit(1))
    agg = (stream.groupBy(F.col("expected_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("total_orders"), F.count(late).alias("late_orders"))
           .select("day", "total_orders", "late_orders",
                   late_rate("late_orders", "total_orders").alias("delay_rate"),
                   F.date_format("day", "yyyy-MM").alias("month")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table_dir, ["day"], "month")

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


ALERT_COLUMNS = ["order_id", "city", "carrier", "delay_days", "severity", "recorded_at"]


def delay_alerts(stream: DataFrame, table_dir: str, checkpoint: str, severe_after: int = 3,
                 replay_days: int = 30) -> DataFrame:
    """The current alerts: one per late record that is no replay.

    A record is a replay when an equal record (all columns but ``recorded_at``) landed at most
    ``replay_days`` earlier.  Every late record goes to ``table_dir`` with a fingerprint of its
    columns instead of their text; an alert is withdrawn once its record proves to be a replay.
    """
    record = row_fingerprint([c for c in stream.columns if c != "recorded_at"])
    late = stream.withColumn("delay_days", dl.delay_days()).where("delay_days > 0").select(
        record["h1"].alias("record_1"), record["h2"].alias("record_2"), "order_id", "city", "carrier",
        "delay_days", dl.severity(F.col("delay_days"), severe_after).alias("severity"), "recorded_at")
    table = append(late, table_dir, checkpoint)
    key = [c for c in table.columns if c != "recorded_at"]
    return first_copies(table, key, "recorded_at", [], replay_days).select(ALERT_COLUMNS)


LINE = ["source_file", "line_no"]
ENTRY_COLUMNS = [*LINE, *ORDER_FIELDS, "arrived_at"]


def entry_dedupe(stream: DataFrame, table_dir: str, checkpoint: str, resend_days: int = 7) -> DataFrame:
    """Raw order lines without re-sent copies; all lines are kept in ``table_dir``.

    Lines are copies when the four order fields are equal as raw text; ties
    at the same arrival go to the smaller (source_file, line_no).
    """
    table = append(stream.select(*ENTRY_COLUMNS), table_dir, checkpoint)
    return first_copies(table, ORDER_FIELDS, "arrived_at", LINE, resend_days).select(ENTRY_COLUMNS)


def order_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                 resend_days: int = 7) -> DataFrame:
    """Typed orders from arriving lines, without re-sent copies.

    Two queries share the source, each with its own checkpoint and
    exactly-once file sink: rejected lines with their reason go to
    ``quarantine_dir``; accepted lines go to ``table_dir`` with typed dates.
    Copies are lines with equal trimmed fields within ``resend_days``.
    """
    checked = validate_entries(stream.select(*ENTRY_COLUMNS))
    rejected = checked.where(~F.col("valid")).select(*ENTRY_COLUMNS, "reject_reason")
    append(rejected, quarantine_dir, f"{checkpoint}/quarantine")
    good = accepted_orders(checked, [*LINE, "arrived_at"]).select(*ORDER_FIELDS, "arrived_at", *LINE)
    table = append(good, table_dir, f"{checkpoint}/orders")
    return first_copies(table, ORDER_FIELDS, "arrived_at", LINE, resend_days)
