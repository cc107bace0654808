"""Leaving re-sent copies out of a table that a stream appends to.

A row is a copy of another when the key columns are equal (NULLs equal).  A
row is dropped when a copy has a time at most ``days`` earlier, or the same
time and comes first in the tie order.  The rule chains: a copy is compared
with every earlier copy, kept or not.

Streams append every row, and the rule applies when the table is read.  So
neither the order of arrival nor the micro-batches matter, nothing is
forgotten, and a row that proves to be a copy later on is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def first_copies(rows: DataFrame, key: list[str], time: str, ties: list[str], days: int) -> DataFrame:
    """``key``, ``time`` and ``ties`` of the rows that are no copies of an earlier one.

    Times fall into cells as wide as the horizon.  Only the first row of a cell can be kept, and
    it is when the last copy before the cell is far enough back.  Cells are aggregated before
    the shuffle, so a key that is re-sent without end costs one row per task and cell.
    """
    width = F.lit(days * DAY_MICROS)
    at = F.unix_micros(F.col(time))
    first = F.min(F.struct(time, *ties)) if ties else F.struct(F.min(time).alias(time))
    cells = (rows.groupBy(*key, (at - F.pmod(at, width)).alias("_cell"))
             .agg(first.alias("_first"), F.max(at).alias("_last")))
    before = F.lag("_last").over(Window.partitionBy(*key).orderBy("_cell"))
    return (cells.withColumn("_before", before)
            .where(F.col("_before").isNull() | (F.col("_before") < F.unix_micros(F.col("_first")[time]) - width))
            .select(*key, "_first.*"))
