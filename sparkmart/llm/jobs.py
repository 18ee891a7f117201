"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import (exact_dedup, language_id, lexical_search, license_scan, line_quality, mixing, near_dedup, packing, personal_data,
                           quality_classifier, repeated_passages, sharding, spelling_variants)
from sparkmart.llm.tables import split_of


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A third of the ids is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = split_of(F.col("doc_id"), 3) == 1
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A quarter of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = split_of(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of equal text stays."""
    return exact_dedup.duplicate_report(table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of every document, packed into sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the documents, which arrive in a shard per source, over 40 shards of near equal bytes."""
    shards = 40
    arrived = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(shards))
    placed = sharding.reshard(table(spark, data_dir, "documents"), arrived, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return mixing.mixture(table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families whose notices each document holds."""
    docs = table(spark, data_dir, "documents")
    return license_scan.scan_licenses(docs, license_scan.train(docs))


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether its content lines outweigh its boilerplate."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = line_quality.train(docs, labels)
    return line_quality.quality_verdicts(docs, model)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with the more frequent spelling that it is a variant of."""
    return spelling_variants.spelling_variants(table(spark, data_dir, "documents"))
