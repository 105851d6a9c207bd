"""One function of (session, folder of tables) per training-data job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    licenses,
    ngram_lm,
    packing,
    quality,
    simhash,
    token_alignment,
    toxicity,
    urls,
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of every document."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(_read(spark, root, "documents"), _read(spark, root, "labels"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return language.identify_documents(_read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(_read(spark, root, "documents"), _read(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(
        _read(spark, root, "documents"), packing.tokenizer_file(), "doc_id", "text", packing.SEQUENCE,
        F.crc32("ids").alias("ids_crc32"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document by word frequency and by an n-gram model."""
    return ngram_lm.score_documents(_read(spark, root, "documents"))


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    found = fingerprints.compare_versions(_read(spark, root, "documents"))
    return found.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for every page's URL."""
    return urls.judge_pages(_read(spark, root, "pages"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    found = decontamination.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(_read(spark, root, "documents")).withColumn(
        "n_notices", F.size("licenses")
    ).withColumn("license", F.get(F.col("licenses.license"), F.lit(0)))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of documents whose five-word shingles are at least 80 % alike, for every document."""
    return jaccard_join.near_duplicate_classes(_read(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align on every document."""
    return token_alignment.align_documents(_read(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
