"""Configured dimensions: the keyword catalog, companies and countries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.functions import normalize_keyword
from searchpulse.operators.common import with_ordinal


def keyword_catalog(spark: SparkSession, config: Mapping[str, Sequence[str]]) -> DataFrame:
    """A ``{category: [keywords]}`` configuration as (category, keyword, position)
    rows, in listed order, repeats kept; ``position`` counts from 1 within
    each category."""
    rows = [(category, list(words)) for category, words in config.items()]
    listed = spark.createDataFrame(rows, "category string, keywords array<string>")
    return listed.select("category", F.posexplode("keywords").alias("pos", "keyword")).select(
        "category", "keyword", (F.col("pos") + 1).cast("int").alias("position")
    )


def catalog_flatten(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry, repeats and spelling variants kept, numbered by
    (category, position, keyword) in binary order; categories come from the data."""
    ordered = with_ordinal(
        catalog.select("category", "keyword", "position"),
        [F.col("category").asc(), F.col("position").asc(), F.col("keyword").asc()],
    )
    return ordered.select("ordinal", "category", "keyword")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Normalised keywords listed more than once: listings, sorted distinct
    categories and sorted distinct raw spellings.

    The sets are bounded by the distinct categories and spellings of one
    keyword, not by the number of listings.
    """
    return (
        catalog.withColumn("_k", normalize_keyword("keyword"))
        .groupBy("_k")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.array_sort(F.collect_set("keyword")).alias("spellings"),
        )
        .filter(F.col("listings") > 1)
        .withColumnRenamed("_k", "keyword")
    )


def company_keywords(companies: DataFrame) -> DataFrame:
    """Distinct (company, keyword) pairs."""
    return companies.select("company", "keyword").dropDuplicates(["company", "keyword"])


def primary_geo(countries: DataFrame) -> DataFrame:
    """The country row with position 1 (a one-row DataFrame of ``geo``)."""
    return countries.filter(F.col("position") == 1).select("geo").limit(1)
