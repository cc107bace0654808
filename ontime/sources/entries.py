"""Order entry: trim the entered fields, validate both dates, append the good lines.

The checks are those of the interactive order screen, applied to a whole
batch of lines at once: only the two dates are validated, after outer white
space is removed; ids and cities are accepted as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.dates import date_reject_reason, parse_strict_date
from ontime.functions.text import strip_outer
from ontime.schema import ORDER_FIELDS
from ontime.sources.sinks import write_table


def trim_fields(raw: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """Remove outer Unicode white space from the entered fields; other columns pass through."""
    return raw.select(*[strip_outer(c).alias(c) if c in fields else F.col(c) for c in raw.columns])


def validate_entries(raw: DataFrame, trimmed: bool = False) -> DataFrame:
    """Add ``expected`` and ``delivered`` (parsed dates or NULL), ``valid`` and ``reject_reason``.

    ``reject_reason`` lists what is wrong with each date, NULL when both are valid.
    """
    t = raw if trimmed else trim_fields(raw)
    reason = F.concat_ws("; ", date_reject_reason("expected_date", "expected_date", True),
                         date_reject_reason("delivery_date", "delivery_date", True))
    return (t.withColumn("expected", parse_strict_date("expected_date", True))
            .withColumn("delivered", parse_strict_date("delivery_date", True))
            .withColumn("valid", F.col("expected").isNotNull() & F.col("delivered").isNotNull())
            .withColumn("reject_reason", F.when(~F.col("valid"), reason)))


def accepted_orders(validated: DataFrame, extra=()) -> DataFrame:
    """Typed orders from validated lines that passed."""
    return validated.where("valid").select(
        "order_id", "city", F.col("expected").alias("expected_date"),
        F.col("delivered").alias("delivery_date"), *extra)


def append_orders(raw: DataFrame, store_path: str, fmt: str = "parquet") -> DataFrame:
    """Validate entered lines, append the accepted ones to the order store, return the rejected.

    Existing stored orders are never rewritten: new lines land in new files.
    The returned DataFrame holds every rejected line with its trimmed fields
    and a ``reject_reason``.
    """
    checked = validate_entries(raw)
    write_table(accepted_orders(checked), store_path, fmt, mode="append")
    keep = [c for c in raw.columns if c not in ("expected", "delivered", "valid")]
    return checked.where(~F.col("valid")).select(*keep, "reject_reason")


def audit_by_file(raw: DataFrame, file_col: str = "source_file",
                  arrived: str = "arrived_at") -> DataFrame:
    """Per landing file: arrival time, lines, accepted and rejected lines."""
    checked = validate_entries(raw.select(file_col, arrived, "expected_date", "delivery_date"))
    return checked.groupBy(file_col).agg(
        F.min(arrived).alias(arrived),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("accepted_lines"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected_lines"),
    )


validate_orders = validate_entries
