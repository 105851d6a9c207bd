"""Landed documents on disk: one whole JSON document per file.

Trending-now snapshots and category-tree exports arrive as files. These
readers turn a folder of them into the tables the jobs take (one row per
file with its path, modification time and full text), so parsing stays a
per-file, shuffle-free step. Each file is read whole; no file is truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str, glob: str = "*.json",
                   recursive: bool = True) -> DataFrame:
    """``(path, modified_at, length, body)`` for every file under ``folder``
    matching ``glob``; ``body`` is the file's whole text as UTF-8."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(folder)
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.decode("content", "UTF-8").alias("body"),
    )


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trending-now snapshot files as the ``trend_snapshot_files`` table: the
    path is kept from ``landing/trending_now/`` on, so the region folder in it
    reads as in landed rows, and ``file_id`` is a stable hash of that path."""
    docs = read_documents(spark, folder)
    rel = F.regexp_extract("path", r"(landing/trending_now/.*)$", 1)
    path = F.when(rel != "", rel).otherwise(F.col("path"))
    return docs.select(
        path.alias("path"), F.xxhash64(path).alias("file_id"), "modified_at", "body"
    )


def taxonomy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Category-tree exports as the ``taxonomy_exports`` table: ``export_id`` is a
    stable hash of the path, ``fetched_at`` the file's modification time."""
    docs = read_documents(spark, folder)
    return docs.select(
        F.xxhash64("path").alias("export_id"), F.col("modified_at").alias("fetched_at"), "body"
    )
