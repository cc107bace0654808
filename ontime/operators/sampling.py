"""Stratified random sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, by: str = "region", per_group: int = 100,
                      seed: int = 17, row_id: tuple[str, ...] = ()) -> DataFrame:
    """Exactly ``min(per_group, n)`` rows drawn uniformly without replacement per group.

    Every row gets an independent seeded uniform key; the rows with the
    smallest keys in each group win.  Spark plans the row-number filter as a
    partial top-k before the shuffle and a final one after it, so a group
    holding a third of the data ships at most ``per_group`` rows per task.
    Repeated rows are separate draws.  With ``row_id`` columns that tell all
    rows apart, such as a file's name and the row's place in it, the draw for
    a seed is the same however the files are split over tasks; without them it
    also depends on the split.
    """
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), *row_id) if row_id else F.rand(seed))
    w = Window.partitionBy(by).orderBy("_u")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_group).drop("_u", "_rn")
