"""Licence notices in texts, by likeness to templates.  DataFrame functions throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.llm.columns import once
from ontime.llm.license_templates import TEMPLATES
from ontime.operators.joins import broadcast_if_small


def built_in_templates(spark: SparkSession) -> DataFrame:
    """The built-in wordings: ``license`` and ``template``."""
    return spark.createDataFrame(TEMPLATES, "license string, template string")


def templates_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of licence texts, one file per licence and version, as templates named like the files."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(name.alias("license"), F.col("value").alias("template"))


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words in order, without case, punctuation or spacing."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return once(F.split(plain, " "), lambda words: F.transform(
        F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(F.get(words, i), word)))


def telling_pairs(templates: DataFrame, least: float) -> DataFrame:
    """The pairs of each template of which every text alike enough holds one: ``template_id``, ``pair``, ``offset``.

    A text with a Dice coefficient of ``least`` shares at least ``least / (2 - least)`` of the template's
    distinct pairs, so it cannot miss one more than the rest of them.  The pairs of the longest words are
    taken, as they are the rarest in other texts.
    """
    letters = F.regexp_replace(F.lower("template"), r"[^\p{L}\p{N}]+", " ")
    pairs = once(F.split(F.trim(letters), " "), lambda words: F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.struct((F.length(F.get(words, i)) + F.length(word)).alias("n"),
                                 F.xxhash64(F.get(words, i), word).alias("pair"))))
    needed = F.ceil(F.size("wanted") * least / (2 - least) - 1e-9).cast("int")
    rarest = F.slice(F.sort_array(F.array_distinct(pairs), asc=False), 1, F.size("wanted") - needed + 1)
    return (
        templates.select("template_id", "in_order", rarest.getField("pair").alias("rarest"))
        .select("template_id", "rarest", F.posexplode("in_order").alias("offset", "pair"))
        .where(F.array_contains("rarest", F.col("pair"))).drop("rarest")
    )


def license_places(documents: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """Every place of a text that is like a template: where it starts and ends, in words, and how alike it is."""
    templates = (
        templates.select("license", "template", F.xxhash64("license", "template").alias("template_id"),
                         word_pairs(F.col("template")).alias("in_order"))
        .where(F.size("in_order") > 0).dropDuplicates(["template_id"])
        .withColumn("wanted", F.array_distinct("in_order"))
    )
    wanted = templates.select("template_id", "license", "wanted", F.size("in_order").alias("length"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), word_pairs(F.col("text")).alias("pairs"))
    start = F.col("place") - F.col("offset")
    passage = F.slice("pairs", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
    n_wanted, n_pairs = F.size("wanted"), F.size(F.array_distinct("passage"))
    return (
        texts.select("doc_id", "text_key", "pairs", F.posexplode_outer("pairs").alias("place", "pair"))
        .join(broadcast_if_small(telling_pairs(templates, least)), "pair")
        .join(broadcast_if_small(wanted), "template_id")
        .where(F.size("pairs") >= n_wanted * least / (2 - least) - 1e-9)
        .select("doc_id", "text_key", "license", "wanted", start.alias("start"), (start + F.col("length")).alias("end"),
                passage.alias("passage"))
        .where(n_pairs.between(n_wanted * least / (2 - least) - 1e-9, n_wanted * (2 - least) / least + 1e-9))
        .withColumn("shared", F.size(F.array_intersect("passage", "wanted")))
        .withColumn("similarity", 2 * F.col("shared") / (n_pairs + n_wanted))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "text_key", "license", "start", "end")
        .agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    )


def license_notices(documents: DataFrame, templates: DataFrame | None = None, least: float = 0.8) -> DataFrame:
    """Licences that a document names: ``doc_id``, ``license`` and the best ``similarity``.

    Passages as long as a template are compared with it by the Dice coefficient over distinct word
    pairs, wherever they stand: in a comment, across lines or between other sentences.  A coefficient
    of ``least`` or more bounds how far the sizes may differ, so templates too long for a text or for
    what is left of it are not compared.  Only passages lined up with the template at one of its
    telling pairs are looked at.  Where passages for several licences or versions overlap by more
    than half, the one that shares most pairs with its template counts; equal ones all count.

    Documents without a notice have no row, and so have NULL and empty texts.  Repeated rows of a
    ``doc_id``, and rows whose ``doc_id`` is NULL, count as one document.  Templates of fewer than two
    words match nothing.  Either table may be empty, and other columns of ``documents`` are not read.
    """
    templates = built_in_templates(documents.sparkSession) if templates is None else templates
    longest = templates.agg(F.max(F.size(word_pairs(F.col("template"))))).first()[0] or 0
    near = Window.partitionBy("doc_id", "text_key").orderBy("start").rangeBetween(-longest, longest)
    rank = F.struct("shared", "similarity")
    rivals = F.collect_list(F.struct("start", "end", rank.alias("rank"))).over(near)

    def beats(rival: Column) -> Column:
        both = F.least("end", rival["end"]) - F.greatest("start", rival["start"])
        shorter = F.least(F.col("end") - F.col("start"), rival["end"] - rival["start"])
        return (2 * both > shorter) & (rival["rank"] > rank)

    return (
        license_places(documents, templates, least).withColumn("rivals", rivals)
        .where(~F.exists("rivals", beats))
        .groupBy("doc_id", "license")
        .agg(F.max("similarity").alias("similarity"))
    )
