"""Daily trending lists and real-time stories.

Countries are a reference table; Spark broadcasts them while they are small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_trending(lists: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank each known country's list from 1 and attach the country slug.

    A list's country must equal a ``country_name`` exactly; other lists are
    skipped. Every term element gives a row (untrimmed, repeats and NULLs
    kept); empty or NULL lists give none.
    """
    known = countries.select(F.col("country_name").alias("country"), "country_code").dropDuplicates(
        ["country"]
    )
    return (
        lists.join(known, "country", "inner")
        .select(
            "list_id", "country", "country_code", "collected_at",
            F.posexplode("terms").alias("pos", "search_term"),
        )
        .select(
            "list_id", (F.col("pos") + 1).alias("rank"), "search_term", "country",
            "country_code", "collected_at",
        )
    )


def unknown_countries(lists: DataFrame, countries: DataFrame) -> DataFrame:
    """Lists skipped because their country is not a known display name: per name, the count."""
    known = countries.select(F.col("country_name").alias("country")).distinct()
    return lists.join(known, "country", "left_anti").groupBy("country").agg(
        F.count(F.lit(1)).alias("lists")
    )


def trends_per_country(daily: DataFrame) -> DataFrame:
    """Daily trending rows per country."""
    return daily.groupBy("country").agg(F.count(F.lit(1)).alias("trends"))


def top_per_country(daily: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows per country by rank, then newest collection, then list id."""
    w = Window.partitionBy("country").orderBy(
        F.col("rank").asc(), F.col("collected_at").desc(), F.col("list_id").asc()
    )
    return (
        daily.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("country", "position", "list_id", "rank", "search_term", "collected_at")
    )


def trending_words(daily: DataFrame, top: int = 10, min_length: int = 4) -> DataFrame:
    """The ``top`` most frequent words (ties to the first seen in (collected_at,
    list_id, rank) order), then words shorter than ``min_length`` dropped."""
    tokens = daily.filter(F.col("search_term").isNotNull()).select(
        "collected_at", "list_id", "rank",
        F.posexplode(F.split(F.lower("search_term"), r"(?U)\s+")).alias("tok_pos", "word"),
    ).filter(F.col("word") != "")
    counts = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("collected_at", "list_id", "rank", "tok_pos")).alias("first_seen"),
    )
    order = [F.col("occurrences").desc(), F.col("first_seen").asc()]
    topped = counts.orderBy(*order).limit(top)
    # The window runs over the ``top`` rows the limit kept.
    placed = topped.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return placed.filter(F.length("word") >= min_length).select("word", "occurrences", "place")


def heavy_hitter_terms(daily: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent normalised terms with their counts.

    Counting is exact: a hash aggregate with map-side combine emits one row per
    term and task, so even a term holding a third of all rows costs one row
    per task in the shuffle. Ties at the cut go to the smaller term.
    """
    terms = daily.select(F.trim(F.lower("search_term")).alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(n)


def realtime_trending(stories: DataFrame, geo: str | None = None, collected_at=None) -> DataFrame:
    """Real-time stories with ``geo`` and ``collected_at`` set when the feed lacks them."""
    out = stories
    if "geo" not in out.columns:
        out = out.withColumn("geo", F.lit(geo))
    if "collected_at" not in out.columns:
        out = out.withColumn("collected_at", F.lit(collected_at).cast("timestamp"))
    return out


def realtime_story_summary(stories: DataFrame) -> DataFrame:
    """One row per story: first and last poll, number of polls, geos, latest title.

    The latest title is the non-NULL title of the latest poll holding one,
    ties to the smallest title.
    """
    title_order = F.when(
        F.col("title").isNotNull(),
        F.struct((-F.unix_micros("collected_at")).alias("t"), F.col("title").alias("title")),
    )
    return stories.groupBy("story_id").agg(
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
        F.count_distinct("collected_at").alias("polls"),
        F.array_sort(F.collect_set("geo")).alias("geos"),
        F.min_by("title", title_order).alias("latest_title"),
    )


def first_sightings(stories: DataFrame) -> DataFrame:
    """One row per story: its earliest sighting (ties to the smallest geo, then
    the smallest title with NULL last)."""
    order = F.struct(
        F.col("collected_at").alias("c"),
        F.col("geo").isNull().alias("g0"), F.col("geo").alias("g"),
        F.col("title").isNull().alias("t0"), F.col("title").alias("t"),
    )
    return stories.groupBy("story_id").agg(
        F.min_by(F.struct("title", "geo", "collected_at"), order).alias("r")
    ).select("story_id", "r.title", "r.geo", "r.collected_at")
