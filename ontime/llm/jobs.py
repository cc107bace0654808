"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm import (
    collocations,
    decontamination,
    language_model,
    licenses,
    line_dedup,
    packing,
    personal_data,
    quality_model,
    repetition,
    setsketch,
    simhash,
    token_counts,
    variants,
)


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table with the columns that a job reads."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *columns)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the checksum of its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because another document keeps them, and the hash of the rest."""
    marked = line_dedup.shared_lines(read_documents(spark, data_dir))
    text = F.coalesce(line_dedup.text_left(), F.lit(""))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: repetition measures and whether the quality rules keep it."""
    return repetition.repetition_rules(read_documents(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the passage's place and length."""
    return decontamination.benchmark_overlaps(
        read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place in it of each piece of each document, in tokens."""
    return packing.packed(packing.token_pieces(read_documents(spark, data_dir, "source")))


def token_count_report(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Per document: its bytes, its tokens, and whether they exceed a model's limit."""
    counted = token_counts.token_counts(read_documents(spark, data_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data it holds, and where."""
    return personal_data.personal_data(read_documents(spark, data_dir)).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names in a notice."""
    return licenses.license_notices(read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, learned from the labels outside one fold of three."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_model.quality_scores(read_documents(spark, data_dir), labels, in_fold(3, 1))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under models learned from six folds of seven."""
    return language_model.text_scores(read_documents(spark, data_dir), in_fold(7, 2))


def alike_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest document id among those that share 85 percent of their three-word shingles."""
    return setsketch.alike_documents(read_documents(spark, data_dir), shingle_words=3, percent=85)


def spelling_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of seven letters or more: its more frequent spelling, with planted misspellings to find."""
    counts = variants.word_counts(read_documents(spark, data_dir), least_letters=7, typo_every=31)
    return variants.spelling_variants(counts)


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(read_documents(spark, data_dir, "lang"))
