"""Order CSV files: typed reads and restartable ingest of a landing folder.

Files have a header line ``order_id,city,expected_date,delivery_date`` and
follow RFC 4180 quoting.  Reads use a declared schema, so there is no
inference pass and an odd value cannot change a column's type; inference is
available on request for compatibility with older scripts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.schema import CORRUPT_COLUMN, ORDER_CSV_SCHEMA, ORDER_SCHEMA, RAW_ORDER_SCHEMA
from ontime.sources.entries import accepted_orders, validate_entries
from ontime.sources.sinks import CSV_READ, replace_partitions

CSV_LINES = dict(CSV_READ, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)


def read_orders(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Orders from CSV files with a header: declared types, or inferred ones with ``infer``."""
    r = spark.read.options(**CSV_READ)
    if infer:
        return r.option("inferSchema", "true").csv(path)
    return r.schema(ORDER_SCHEMA).option("dateFormat", "yyyy-M-d").csv(path)


def list_orders(spark: SparkSession, path: str) -> DataFrame:
    """Every stored order line as untyped text; its row count is the order total."""
    return spark.read.options(**CSV_READ).schema(RAW_ORDER_SCHEMA).csv(path)


def order_lines(reader, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path`` (batch or streaming reader), with file name.

    A line with too many or too few fields is malformed; its raw text is kept
    in ``_corrupt_record``.  All columns are selected, so column pruning
    cannot hide a malformed line.
    """
    df = reader.schema(ORDER_CSV_SCHEMA).options(**CSV_LINES).csv(path)
    return df.select("*", F.col("_metadata.file_name").alias("source_file"))


def check_lines(lines: DataFrame) -> DataFrame:
    """Trimmed, validated lines; malformed lines are rejected whatever their dates."""
    checked = validate_entries(lines)
    bad_shape = F.col(CORRUPT_COLUMN).isNotNull()
    return (checked.withColumn("valid", F.col("valid") & ~bad_shape)
            .withColumn("reject_reason", F.when(bad_shape, F.lit("wrong number of fields"))
                        .otherwise(F.col("reject_reason"))))


def ingest_landing_folder(spark: SparkSession, landing_dir: str, table_dir: str,
                          quarantine_dir: str, checkpoint_dir: str,
                          max_files_per_batch: int = 1000) -> None:
    """Ingest every CSV file in ``landing_dir`` not ingested before, then stop.

    Runs as a Structured Streaming query with an ``availableNow`` trigger:
    the checkpoint records which files each micro-batch took, so a rerun after
    a stop ingests no file twice and skips none.  Each micro-batch writes its
    accepted lines to ``table_dir`` and its rejected lines, with a reason, to
    ``quarantine_dir``, both partitioned by batch id; a replayed batch
    replaces its own partition, so the writes are idempotent.
    """
    stream = order_lines(spark.readStream.option("maxFilesPerTrigger", max_files_per_batch),
                         landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            accepted = accepted_orders(checked, ["source_file", "batch_id"]).withColumns(
                {c: F.nullif(F.col(c), F.lit("")) for c in ("order_id", "city")})
            replace_partitions(accepted, table_dir, ["batch_id"])
            rejected = checked.where(~F.col("valid")).select(
                "source_file", "order_id", "city", "expected_date", "delivery_date",
                CORRUPT_COLUMN, "reject_reason", "batch_id")
            replace_partitions(rejected, quarantine_dir, ["batch_id"])
        finally:
            checked.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed order table written by :func:`ingest_landing_folder`."""
    return spark.read.parquet(table_dir)
