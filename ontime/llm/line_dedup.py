"""Lines shared by many documents, kept in one document only.  DataFrame functions throughout."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.columns import once

BLANKS = " \t\n\v\f\r"


def text_lines(text: Column) -> Column:
    """The newline-separated lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer ASCII blanks and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.length(bare) == F.octet_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def dropped_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id``, ``version`` (the hash of the text) and ``pos`` of each line to drop.

    Keys are spread over ranges of (key, slice of the documents) and sorted by document inside
    them, so no task needs all copies of a frequent line.  Reading a range from the largest
    document on, every line behind ``min_docs`` others is decided at once.  Only the first few
    documents of each slice meet again per key, which finds the largest document of all and
    whether enough documents hold the line.
    """
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("version"),
                         F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "version", "pos", line_key(F.col("line")).alias("line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "version", "pos", F.xxhash64("line").alias("key"),
                F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice"))
    )
    newest_first = F.col("doc_id").desc()
    in_slice = Window.partitionBy("key", "slice").orderBy(newest_first)
    decided = F.col("behind") >= min_docs
    per_key = Window.partitionBy("key", "apart")
    return (
        lines.repartitionByRange("key", "slice")
        .withColumn("behind", F.dense_rank().over(in_slice) - 1)
        .withColumn("apart", F.when(decided, F.col("slice")))
        .withColumn("nth", F.dense_rank().over(per_key.orderBy(newest_first)))
        .withColumn("docs", F.max("nth").over(per_key))
        .where(decided | ((F.col("nth") > 1) & (F.col("docs") >= min_docs)))
        .select("doc_id", "version", "pos")
    )


def kept_runs(n_lines: Column, dropped: Column) -> Column:
    """The kept lines as runs of (start, length), from the sorted positions of the dropped ones."""
    def between(edges: Column) -> Column:
        runs = F.transform(F.slice(edges, 2, F.size(edges) - 1), lambda edge, i: F.struct(
            (F.get(edges, i) + 1).alias("start"), (edge - F.get(edges, i) - 1).alias("length")))
        return F.filter(runs, lambda run: run["length"] > 0)

    return once(F.concat(F.array(F.lit(-1)), dropped, F.array(n_lines)), between)


def kept_text(text: Column, runs: Column) -> Column:
    """The text's kept lines, joined by newlines."""
    return once(text_lines(text), lambda lines: F.concat_ws("\n", F.flatten(F.transform(
        runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])))))


def text_left() -> Column:
    """The kept text of a row that ``shared_lines`` marked; texts that lose nothing stay as they are."""
    return F.when(F.col("n_dropped") > 0, kept_text(F.col("text"), F.col("kept_runs"))).otherwise(F.col("text"))


def shared_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Mark the lines that each document keeps once shared lines stay in one document only.

    A line counts under its key: no outer blanks, A-Z in lower case.  Keys of at least
    ``min_chars`` code points that ``min_docs`` or more documents hold lose all their lines except
    those in the largest ``doc_id`` holding them.  All columns stay; new are ``n_lines``,
    ``n_dropped`` and ``kept_runs``, a run-length bitmap of the kept lines that ``kept_text``
    turns into text.

    A NULL or empty text has one empty, kept line.  Rows repeating a ``doc_id`` count as one
    document, each keeping its own lines.  An empty table gives an empty one, and input columns
    named like the new ones are replaced.
    """
    drops = (
        dropped_lines(documents, min_chars, min_docs)
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"))
        .agg(F.sort_array(F.collect_set("pos")).alias("_dropped"))
    )
    n_lines = F.size(text_lines(F.col("text")))
    dropped = F.coalesce("_dropped", F.array().cast("array<int>"))
    return (
        documents.drop("n_lines", "n_dropped", "kept_runs", "_dropped", "of_doc", "of_version")
        .join(drops, F.col("doc_id").eqNullSafe(F.col("of_doc"))
              & (F.xxhash64("text") == F.col("of_version")), "left")
        .withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.size(dropped).cast("long"),
                      "kept_runs": kept_runs(n_lines, dropped)})
        .drop("_dropped", "of_doc", "of_version")
    )


def without_shared_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with only their kept lines as ``text``; a NULL text stays NULL."""
    marked = shared_lines(documents, min_chars, min_docs)
    return marked.withColumn("text", text_left()).select(documents.columns)
