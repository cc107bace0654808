"""Result sinks: tables, published report datasets, exports and run logs.

Writers run on the executors; nothing is gathered to the Spark driver.
Overwrites that must leave other data alone use dynamic partition overwrite,
which replaces exactly the partitions present in the written rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep text intact on a round trip: quotes doubled inside
# quoted fields (RFC 4180), outer blanks kept, embedded line breaks allowed.
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a table at ``path`` and return the path."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       fmt: str = "parquet") -> str:
    """Replace only the partitions of ``path`` that occur in ``df``; others stay byte-identical."""
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))
    return path


def export_results(df: DataFrame, path: str, formats=("csv", "json"),
                   partition_by: list[str] | None = None) -> dict[str, str]:
    """Export a result as CSV with a header and/or JSON Lines under ``path``, replacing it.

    Returns the folder written for each format.
    """
    out = {}
    for fmt in formats:
        out[fmt] = write_table(df, f"{path.rstrip('/')}/{fmt}", fmt, "overwrite", partition_by)
    return out


def read_export(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read an export back with declared types."""
    r = spark.read.schema(schema)
    if fmt == "csv":
        return r.options(**CSV_READ).csv(path)
    return r.format(fmt).load(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> str:
    """Replace the one partition ``column=value`` of a Parquet table by ``df``, which may be empty."""
    name = "".join(c if c.isalnum() or c in "-_. " or ord(c) > 127 else f"%{ord(c):02X}" for c in value)
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")
    return path


def log_results(df: DataFrame, path: str, run_id: str) -> str:
    """Append a result set to a history table under ``run_id``.

    The table is partitioned by run; writing a run again (a retry) replaces
    that run's rows, also when it has none now, and leaves every other run
    untouched.  Read the table with :func:`read_results`.
    """
    return replace_partition(df, path, "run_id", run_id)


def read_results(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The history table with ``run_id`` as text; ``columns`` declares the others, as in SQL."""
    return spark.read.schema(f"{columns}, run_id string").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write was finished, in order."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root)
                  if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the committed version folders (``v00001`` ...) of a versioned table, in order."""
    return [name for name in finished_folders(spark, table_dir) if name.startswith("v") and name[1:].isdigit()]


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{versions[-1]}")


def commit_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    A version counts once its ``_SUCCESS`` marker exists, so a stopped write
    leaves the previous version current.
    """
    versions = committed_versions(spark, table_dir)
    n = int(versions[-1][1:]) + 1 if versions else 1
    path = f"{table_dir.rstrip('/')}/v{n:05d}"
    df.write.mode("overwrite").parquet(path)
    return path


MAX_PRUNED_PARTITIONS = 10_000


def _apply_journal(spark: SparkSession, table_dir: str, partition_col: str, entry: str, schema) -> None:
    """Replace the partitions that a finished journal entry holds, then mark it as applied."""
    replace_partitions(spark.read.schema(schema).parquet(entry), table_dir, [partition_col])
    fs, mark = _fs(spark, f"{entry}/_APPLIED")
    fs.create(mark, True).close()


def recover_upserts(spark: SparkSession, table_dir: str, partition_col: str, schema) -> None:
    """Finish an upsert that was stopped while it replaced partitions.

    Its journal entry is complete once it has a ``_SUCCESS`` marker.  Entries without one belong to
    upserts that had not touched the table yet, and are ignored.
    """
    fs, journal = _fs(spark, f"{table_dir.rstrip('/')}_journal")
    for entry in fs.listStatus(journal) if fs.exists(journal) else []:
        path = entry.getPath()
        if fs.exists(path.suffix("/_SUCCESS")) and not fs.exists(path.suffix("/_APPLIED")):
            _apply_journal(spark, table_dir, partition_col, path.toString(), schema)


def upsert_by_key(batch: DataFrame, table_dir: str, keys: list[str], partition_col: str) -> str:
    """Merge rows into a keyed table, rewriting only the partitions the rows touch.

    ``batch`` holds the complete current values of the keys it contains (as a
    streaming aggregate emits in update mode), so applying it twice gives the
    same table.  Keys match NULL-safely.  Untouched partitions stay
    byte-identical.

    The merged partitions are first written in full to a journal beside the
    table, then replaced from there.  If the replacement is stopped half-way,
    the next call (or :func:`recover_upserts`) repeats it from the journal, so
    no key is lost.  One writer at a time.

    The batch is persisted while it is merged, since the plan reads it three
    times.  Up to ``MAX_PRUNED_PARTITIONS`` touched partition values are read
    back and become a partition filter, so the scan of the stored table reads
    only those partitions; beyond that bound a NULL-safe semi join selects
    them.  A NULL partition value matches the NULL partition either way.
    """
    spark = batch.sparkSession
    recover_upserts(spark, table_dir, partition_col, batch.schema)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    entry = f"{table_dir.rstrip('/')}_journal/{uuid.uuid4().hex}"
    try:
        if path_exists(spark, table_dir):
            stored = spark.read.schema(batch.schema).parquet(table_dir)
            touched = batch.select(partition_col).distinct()
            values = [r[0] for r in touched.limit(MAX_PRUNED_PARTITIONS + 1).collect()]
            if len(values) <= MAX_PRUNED_PARTITIONS:
                part = F.col(partition_col)
                wanted = part.isin([v for v in values if v is not None])
                old = stored.where(wanted | part.isNull() if None in values else wanted)
            else:
                t = touched.withColumnRenamed(partition_col, "_p")
                old = stored.join(t, stored[partition_col].eqNullSafe(t["_p"]), "left_semi")
            fresh = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            same = [old[k].eqNullSafe(fresh[f"_k_{k}"]) for k in keys]
            merged = old.join(fresh, same, "left_anti").unionByName(batch)
        else:
            merged = batch
        write_table(merged, entry)
    finally:
        batch.unpersist()
    _apply_journal(spark, table_dir, partition_col, entry, batch.schema)
    fs, used = _fs(spark, entry)
    fs.delete(used, True)
    return table_dir
