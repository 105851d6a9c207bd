"""The product shortlist: which catalog keywords are worth stocking for, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions import normalize_keyword, normalize_query
from searchpulse.operators.common import join_null_safe

YEAR = 52
SERIES = ("keyword", "geo")


def momentum(silver: DataFrame, weeks: int = YEAR) -> DataFrame:
    """Per series: mean score of its last ``weeks`` rows over that of the ``weeks`` before. NULL with fewer rows
    than both take, or where the earlier mean is zero."""
    newest = Window.partitionBy(*SERIES).orderBy(F.desc("date"))
    late, early = F.col("_rn") <= weeks, F.col("_rn").between(weeks + 1, 2 * weeks)
    means = silver.withColumn("_rn", F.row_number().over(newest)).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.when(late, F.col("interest_value"))).alias("late"),
        F.avg(F.when(early, F.col("interest_value"))).alias("early"),
    )
    ratio = F.when((F.col("rows") >= 2 * weeks) & (F.col("early") > 0), F.try_divide("late", "early"))
    return means.select(*SERIES, ratio.alias("momentum"))


def latest_top_queries(related: DataFrame) -> DataFrame:
    """Per keyword and geo: the distinct queries of its newest non-empty top lists, in order."""
    top = related.filter(F.col("kind") == "top").withColumn("keyword", normalize_keyword("keyword"))
    newest = top.groupBy(*SERIES).agg(F.max("fetched_at").alias("fetched_at"))
    return top.join(newest, [*SERIES, "fetched_at"], "left_semi").groupBy(*SERIES).agg(
        F.array_sort(F.collect_set(normalize_query("query"))).alias("top_queries")
    )


def select_products(
    catalog: DataFrame, silver: DataFrame, labels: DataFrame, related: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """One row per catalog keyword and geo with a series: its categories, label, momentum and related queries.

    Seasonal keywords are shortlisted, and steady ones that gain. ``silver`` holds cleaned rows, ``labels`` each series' label,
    ``verdicts`` what became of breakout queries. A NULL geo is a value of its own."""
    listed = catalog.groupBy(normalize_keyword("keyword").alias("keyword")).agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )
    grown = verdicts.filter(F.col("verdict") == "growth").groupBy(normalize_keyword("keyword").alias("keyword"), "geo").agg(
        F.array_sort(F.collect_set(normalize_query("query"))).alias("growth_queries")
    )
    found = momentum(silver.join(listed, "keyword", "left_semi")).join(listed, "keyword")
    for more in (labels.select(*SERIES, "label"), latest_top_queries(related), grown):
        found = join_null_safe(found, more, SERIES, "left")
    none = F.array().cast("array<string>")
    gains = (F.col("label") == "steady") & (F.coalesce("momentum", F.lit(0.0)) > 1)
    return found.select(
        *SERIES, "categories", "label", "momentum", ((F.col("label") == "seasonal") | gains).alias("shortlisted"),
        F.coalesce("top_queries", none).alias("top_queries"), F.coalesce("growth_queries", none).alias("growth_queries"),
    )
