"""Analytics over trending-now searches (rows of :func:`sources.snapshots.searches`).

Order-dependent results (samples, ties) use the explicit ``(path, position)``
carried from the files, never the physical row order. Per-group top-k uses a
``row_number`` filter, which Spark turns into a window group limit applied on
the map side too, so a hot category sends at most k rows per task across the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions import (
    ANALYSER_RETAIL_TERMS,
    EXPORT_RETAIL_TERMS,
    contains_any,
    month_start,
    normalize_query,
    utc_date,
)


def _ranked(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with their 1-based place in column ``name``."""
    top = df.orderBy(*order).limit(n)
    # The window runs over the n rows the limit kept.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def trending_summary(searches: DataFrame) -> DataFrame:
    """One row: searches, total volume (missing as 0), mean increase (missing as 0)
    rounded half to even, 0 on empty input, and the smallest list-shape snapshot date."""
    return searches.agg(
        F.count(F.lit(1)).alias("searches"),
        F.coalesce(F.sum(F.coalesce("search_volume", F.lit(0))), F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce(F.bround(F.avg(F.coalesce("increase_percentage", F.lit(0))), 0), F.lit(0.0))
        .cast("double").alias("avg_increase"),
        F.min("snapshot_date").alias("first_date"),
    )


def top_by_volume(searches: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-volume searches (missing volume as 0), no de-duplication."""
    rows = searches.select(
        "path", "position", "query",
        F.coalesce("search_volume", F.lit(0)).alias("search_volume"),
        "increase_percentage",
    )
    order = [F.col("search_volume").desc(), F.col("path").asc(), F.col("position").asc()]
    return _ranked(rows, order, n).select(
        "rank", "path", "position", "query", "search_volume", "increase_percentage"
    )


def category_occurrences(searches: DataFrame) -> DataFrame:
    """One row per category element of a search; a missing name is 'Unknown'."""
    return searches.select(
        "path", "position", "query", F.posexplode("categories").alias("cat_pos", "cat")
    ).select(
        "path", "position", "cat_pos", "query",
        F.coalesce(F.col("cat.name"), F.lit("Unknown")).alias("category"),
    )


def category_counts(searches: DataFrame, samples: int = 3) -> DataFrame:
    """Searches per individual category with the first ``samples`` queries in search order."""
    occ = category_occurrences(searches)
    counts = occ.groupBy("category").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("category").orderBy("path", "position", "cat_pos")
    first = (
        occ.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= samples)
        .groupBy("category")
        .agg(F.array_sort(F.collect_list(F.struct("_rn", "query"))).alias("_s"))
        .select("category", F.transform("_s", lambda x: x["query"]).alias("sample_queries"))
    )
    return counts.join(first, "category", "left")


def breakdown_entries(searches: DataFrame) -> DataFrame:
    """One row per non-null trend-breakdown element."""
    return searches.select(F.explode("trend_breakdown").alias("entry")).filter(
        F.col("entry").isNotNull()
    )


def related_query_counts(searches: DataFrame) -> DataFrame:
    """Occurrences of each breakdown entry, compared exactly."""
    return breakdown_entries(searches).groupBy("entry").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


ALERT_ORDER = ("modified_at", "path", "position")


def in_retail_context(terms: Sequence[str] = ANALYSER_RETAIL_TERMS) -> Column:
    """Whether the query, or the space-joined breakdown, contains a retail term."""
    return contains_any("query", terms) | contains_any(F.array_join("trend_breakdown", " "), terms)


def retail_by_context(searches: DataFrame, terms: Sequence[str] = ANALYSER_RETAIL_TERMS) -> DataFrame:
    """Searches whose query, or whose space-joined breakdown, contains a retail term."""
    return searches.filter(in_retail_context(terms)).select("path", "position", "query")


def retail_alerts(searches: DataFrame, growth: int = 1000) -> DataFrame:
    """Retail searches that grew by at least ``growth`` percent: one row per region, day and query (lower-cased, trimmed),
    from the earliest file, then the smallest path and position."""
    rows = searches.filter(
        in_retail_context() & (F.col("increase_percentage") >= growth) & F.col("query").isNotNull()
    ).select(
        "region", utc_date("modified_at").alias("day"), normalize_query("query").alias("query"), "path", "position",
        "search_volume", "increase_percentage", "modified_at",
    )
    w = Window.partitionBy("region", "day", "query").orderBy(*ALERT_ORDER)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def flatten_trends(searches: DataFrame, related: int = 5) -> DataFrame:
    """One flat export row per search: defaults for missing fields and joined text.

    ``categories`` joins the names (missing as '') with ', '; ``related_queries``
    joins the first ``related`` breakdown entries. Both are '' when absent.
    """
    names = F.transform("categories", lambda c: F.coalesce(c["name"], F.lit("")))
    return searches.select(
        "path", "position",
        F.col("modified_at").alias("timestamp"),
        "region",
        F.coalesce("query", F.lit("")).alias("query"),
        F.coalesce("search_volume", F.lit(0)).alias("search_volume"),
        F.coalesce("increase_percentage", F.lit(0)).alias("increase_percentage"),
        F.coalesce("active", F.lit(False)).alias("active"),
        F.coalesce(F.array_join(names, ", "), F.lit("")).alias("categories"),
        F.coalesce(F.array_join(F.slice("trend_breakdown", 1, related), ", "), F.lit("")).alias(
            "related_queries"
        ),
    )


def retail_by_query(flat: DataFrame, terms: Sequence[str] = EXPORT_RETAIL_TERMS) -> DataFrame:
    """Flat rows whose lower-cased query contains a retail term (the breakdown is not consulted)."""
    return flat.filter(contains_any("query", terms))


def top_flat_trends(flat: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest flat rows by volume, ties by path and position, with rank."""
    order = [F.col("search_volume").desc(), F.col("path").asc(), F.col("position").asc()]
    return _ranked(flat, order, n)


def category_combo_counts(flat: DataFrame) -> DataFrame:
    """Searches per whole joined category string, '' included."""
    return flat.groupBy("categories").agg(F.count(F.lit(1)).alias("searches"))


def trending_digest(payloads: DataFrame, top: int = 15, related: int = 3, realtime: int = 10) -> DataFrame:
    """Readable digest per payload: first ``top`` trending searches and first
    ``realtime`` real-time searches, with 'N/A' for missing text."""
    p = payloads.select("path", "element", "payload")
    trending = p.select(
        "path", "element", F.posexplode(F.slice("payload.trending_searches", 1, top)).alias("pos", "s")
    ).select(
        "path", "element",
        F.lit("trending").alias("section"),
        (F.col("pos") + 1).alias("position"),
        F.coalesce("s.query", F.lit("N/A")).alias("query"),
        F.coalesce("s.search_volume", F.lit(0)).alias("search_volume"),
        F.coalesce("s.increase_percentage", F.lit(0)).alias("increase_percentage"),
        F.when(
            F.size("s.categories") > 0,
            F.array_join(F.transform("s.categories", lambda c: F.coalesce(c["name"], F.lit("N/A"))), ", "),
        ).alias("categories"),
        F.when(
            F.size("s.trend_breakdown") > 0,
            F.array_join(F.slice("s.trend_breakdown", 1, related), ", "),
        ).alias("related"),
        F.lit(None).cast("string").alias("traffic"),
    )
    live = p.select(
        "path", "element", F.posexplode(F.slice("payload.realtime_searches", 1, realtime)).alias("pos", "s")
    ).select(
        "path", "element",
        F.lit("realtime").alias("section"),
        (F.col("pos") + 1).alias("position"),
        F.coalesce("s.query", F.lit("N/A")).alias("query"),
        F.lit(None).cast("long").alias("search_volume"),
        F.lit(None).cast("long").alias("increase_percentage"),
        F.lit(None).cast("string").alias("categories"),
        F.lit(None).cast("string").alias("related"),
        F.coalesce("s.formatted_traffic", F.lit("N/A")).alias("traffic"),
    )
    return trending.unionByName(live)


def _normalized(searches: DataFrame) -> DataFrame:
    return searches.withColumn("q", normalize_query("query")).filter(F.col("q").isNotNull())


def trend_persistence(searches: DataFrame) -> DataFrame:
    """Per (region, query): days seen, first and last day, the longest run of
    consecutive days, and the largest volume seen.

    Days are distinct per (region, query) first, so a group holds at most one
    row per calendar day; runs are found by the day-minus-row-number trick.
    """
    days = (
        _normalized(searches)
        .withColumn("day", utc_date("modified_at"))
        .groupBy("region", "q", "day")
        .agg(F.max("search_volume").alias("v"))
    )
    w = Window.partitionBy("region", "q").orderBy("day")
    runs = days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    streaks = runs.groupBy("region", "q", "_island").agg(
        F.count(F.lit(1)).alias("streak"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum(F.lit(1)).alias("days"),
        F.max("v").alias("v"),
    )
    return streaks.groupBy("region", "q").agg(
        F.sum("days").cast("long").alias("days_seen"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("streak").cast("long").alias("longest_streak"),
        F.max("v").alias("max_volume"),
    ).withColumnRenamed("q", "query").select(
        "region", "query", "days_seen", "first_day", "last_day", "longest_streak", "max_volume"
    )


def cross_region_trends(searches: DataFrame, min_regions: int = 3) -> DataFrame:
    """Queries trending in at least ``min_regions`` regions on the same UTC day."""
    rows = _normalized(searches).withColumn("day", utc_date("modified_at"))
    return (
        rows.groupBy("day", "q")
        .agg(
            F.count_distinct("region").alias("regions"),
            F.array_sort(F.collect_set("region")).alias("region_list"),
            F.coalesce(F.sum(F.coalesce("search_volume", F.lit(0))), F.lit(0)).cast("long").alias("total_volume"),
        )
        .filter(F.col("regions") >= min_regions)
        .select("day", F.col("q").alias("query"), "regions", "region_list", "total_volume")
    )


def category_share_by_region(searches: DataFrame) -> DataFrame:
    """Share of searches per first category in each region (unrounded percent)."""
    first = F.coalesce(F.get("categories", 0)["name"], F.lit("Unknown"))
    counts = searches.groupBy("region", first.alias("category")).agg(
        F.count(F.lit(1)).alias("searches")
    )
    total = F.sum("searches").over(Window.partitionBy("region"))
    return counts.withColumn("share_pct", F.col("searches") * 100.0 / total)


def period_comparison(searches: DataFrame, period_a: tuple, period_b: tuple) -> DataFrame:
    """Per query seen in period A or B (half-open, over ``modified_at``): volumes,
    appearances and the percentage change from A to B."""
    ts = F.col("modified_at")

    def within(period):
        start, end = (F.lit(x).cast("timestamp") for x in period)
        return (ts >= start) & (ts < end)

    in_a, in_b = within(period_a), within(period_b)
    vol = F.coalesce("search_volume", F.lit(0))
    rows = _normalized(searches).filter(in_a | in_b)
    agg = rows.groupBy("q").agg(
        F.sum(F.when(in_a, vol).otherwise(0)).cast("long").alias("volume_a"),
        F.sum(F.when(in_b, vol).otherwise(0)).cast("long").alias("volume_b"),
        F.count_if(in_a).alias("appearances_a"),
        F.count_if(in_b).alias("appearances_b"),
    )
    change = F.round(
        F.try_divide(F.col("volume_b") - F.col("volume_a"), F.nullif(F.col("volume_a"), F.lit(0)).cast("double")) * 100.0,
        2,
    )
    return agg.select(
        F.col("q").alias("query"), "volume_a", "volume_b", "appearances_a", "appearances_b",
        change.alias("change_pct"),
    )


def approx_distinct_queries(searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised queries per (region, UTC month of the file).

    HyperLogLog++ sketches merge across tasks, so memory per group is fixed.
    """
    return (
        _normalized(searches)
        .withColumn("month", month_start(utc_date("modified_at")))
        .groupBy("region", "month")
        .agg(F.approx_count_distinct("q", rsd).alias("distinct_queries"))
    )


def enrich_with_volume(silver: DataFrame, flat: DataFrame) -> DataFrame:
    """Left join silver keywords to flat trending rows on keyword = query
    (case-sensitive, NULL matching NULL, no region or date key).

    No broadcast is forced: adaptive execution broadcasts the flat side only
    when its measured size is under the session threshold, and splits a hot
    keyword's partition otherwise.
    """
    right = flat.select(
        F.col("query").alias("_q"), "query", "search_volume", "increase_percentage"
    )
    joined = silver.join(right, silver["keyword"].eqNullSafe(right["_q"]), "left")
    return joined.select(
        "date", "keyword", "geo", "interest_value", "category",
        "query", "search_volume", "increase_percentage",
    )
