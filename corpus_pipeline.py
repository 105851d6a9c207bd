"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Poor texts go first, then texts
in no known language, near-copies, and texts that repeat benchmark passages; what is left is packed
into sequences. :func:`run` saves every stage's result to the shared folder and reads it back, so
a stage never runs twice and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm import decontamination, language, packing, quality, simhash
from searchpulse.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies: shingles of three words, at most three differing bits."""
    return simhash.drop_near_duplicates(docs, width=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(
        docs, packing.tokenizer_file(), "doc_id", "text", packing.SEQUENCE, F.crc32("ids").alias("ids_crc32")
    )


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``; returns the packed pieces."""
    folder = job_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
