"""Jobs over trending-now snapshot files, daily trending lists and real-time stories.

Each job takes a session and the root folder of the landed tables. Jobs with
a sink write under the session's shared folder and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.operators import clean, daily, trending
from searchpulse.session import job_dir
from searchpulse.sinks.tables import append_evolving, append_new_groups, export_csv, overwrite_table
from searchpulse.sources import snapshots
from searchpulse.sources.tables import read_landed

DEFAULT_PERIOD_A = (datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc))
DEFAULT_PERIOD_B = (datetime(2025, 7, 1, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc))
EXPORT_STAMP = "20260112_060000"

SEARCH_COLUMNS = (
    "path", "region", "snapshot_date", "position", "query", "search_volume",
    "increase_percentage", "active", "start_timestamp", "categories", "trend_breakdown",
)


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "trend_snapshot_files")


def all_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every search of every readable snapshot file, with file columns."""
    return snapshots.searches(snapshots.parse_files(_files(spark, root)))


def snapshot_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Parse snapshot files of either shape into one row per search; quarantine
    unreadable files and record error payloads, each in its own table."""
    parsed = snapshots.parse_files(_files(spark, root))
    out = job_dir(spark, "snapshot_ingest", run)
    overwrite_table(snapshots.searches(parsed).select(*SEARCH_COLUMNS), f"{out}/searches")
    overwrite_table(snapshots.quarantine(parsed), f"{out}/quarantine")
    overwrite_table(snapshots.error_payloads(parsed), f"{out}/errors")
    return spark.read.parquet(f"{out}/searches")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Searches of the most recently modified snapshot file only."""
    newest = snapshots.latest_file(_files(spark, root))
    return snapshots.searches(snapshots.parse_files(newest)).select(
        "path", "position", "query", "search_volume", "increase_percentage"
    )


def trending_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers over all snapshot searches."""
    return trending.trending_summary(all_searches(spark, root))


def top_by_volume(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The highest-volume searches across all files, without de-duplication."""
    return trending.top_by_volume(all_searches(spark, root), n)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per individual category with sample queries."""
    return trending.category_counts(all_searches(spark, root))


def related_query_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each trend-breakdown entry."""
    return trending.related_query_counts(all_searches(spark, root))


def retail_by_context(spark: SparkSession, root: str) -> DataFrame:
    """Searches whose query or breakdown mentions a retail term (19-term list)."""
    return trending.retail_by_context(all_searches(spark, root))


def flat_rows(spark: SparkSession, root: str) -> DataFrame:
    return trending.flatten_trends(all_searches(spark, root))


def flat_trends_export(spark: SparkSession, root: str, run: str | None = None,
                       stamp: str = EXPORT_STAMP) -> DataFrame:
    """Flat export rows, written as CSV with a header (nothing written when empty)."""
    flat = flat_rows(spark, root)
    out = job_dir(spark, "flat_trends_export", run)
    overwrite_table(flat, f"{out}/flat_trends")
    table = spark.read.parquet(f"{out}/flat_trends")
    export_csv(table, f"{out}/csv", "trending_now", stamp)
    return table


def retail_trends_export(spark: SparkSession, root: str, run: str | None = None,
                         n: int = 10, stamp: str = EXPORT_STAMP) -> DataFrame:
    """The largest flat searches naming a retail term (24-term list), exported as CSV."""
    top = trending.top_flat_trends(trending.retail_by_query(flat_rows(spark, root)), n).select(
        F.col("rank").cast("int").alias("rank"), "path", "position", "region", "query",
        "search_volume", "increase_percentage", "categories",
    )
    out = job_dir(spark, "retail_trends_export", run)
    overwrite_table(top, f"{out}/retail_trends")
    table = spark.read.parquet(f"{out}/retail_trends")
    export_csv(table, f"{out}/csv", "retail_trends", stamp)
    return table


def category_combo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per whole joined category string."""
    return trending.category_combo_counts(flat_rows(spark, root))


def trending_digest(spark: SparkSession, root: str) -> DataFrame:
    """Readable digest per snapshot payload."""
    return trending.trending_digest(snapshots.payloads(snapshots.parse_files(_files(spark, root))))


def trending_report(spark: SparkSession, root: str) -> DataFrame:
    """The analyser's five results over the newest snapshot file, as one long table.

    ``section`` is summary, top_volume, category, breakdown or retail; ``item``
    names the row, ``value`` holds its number and ``detail`` any text.
    """
    newest = snapshots.latest_file(_files(spark, root))
    found = snapshots.searches(snapshots.parse_files(newest))
    summary = trending.trending_summary(found)
    parts = [
        summary.select(F.lit("summary").alias("section"), F.lit(1).alias("position"),
                       F.lit("searches").alias("item"), F.col("searches").cast("double").alias("value"),
                       F.lit(None).cast("string").alias("detail")),
        summary.select(F.lit("summary"), F.lit(2), F.lit("total_volume"),
                       F.col("total_volume").cast("double"), F.lit(None).cast("string")),
        summary.select(F.lit("summary"), F.lit(3), F.lit("avg_increase"),
                       F.col("avg_increase"), F.lit(None).cast("string")),
        summary.select(F.lit("summary"), F.lit(4), F.lit("first_date"),
                       F.lit(None).cast("double"), F.col("first_date")),
        trending.top_by_volume(found).select(
            F.lit("top_volume"), F.col("rank").cast("int"), F.col("query"),
            F.col("search_volume").cast("double"), F.col("path")),
        trending.category_counts(found).select(
            F.lit("category"), F.lit(None).cast("int"), F.col("category"),
            F.col("searches").cast("double"), F.array_join("sample_queries", " | ")),
        trending.related_query_counts(found).select(
            F.lit("breakdown"), F.lit(None).cast("int"), F.col("entry"),
            F.col("occurrences").cast("double"), F.lit(None).cast("string")),
        trending.retail_by_context(found).select(
            F.lit("retail"), F.col("position").cast("int"), F.col("query"),
            F.lit(None).cast("double"), F.col("path")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def trend_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Days seen and longest run of consecutive days per region and query."""
    return trending.trend_persistence(all_searches(spark, root))


def cross_region_trends(spark: SparkSession, root: str, min_regions: int = 3) -> DataFrame:
    """Queries trending in several regions on the same day."""
    return trending.cross_region_trends(all_searches(spark, root), min_regions)


def category_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of searches per first category in each region."""
    return trending.category_share_by_region(all_searches(spark, root))


def period_comparison(spark: SparkSession, root: str, period_a=DEFAULT_PERIOD_A,
                      period_b=DEFAULT_PERIOD_B) -> DataFrame:
    """Each query's trending volume in period A against period B."""
    return trending.period_comparison(all_searches(spark, root), period_a, period_b)


def approx_distinct_queries(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trending queries per region and month."""
    return trending.approx_distinct_queries(all_searches(spark, root))


def keyword_volume_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Silver keywords with trending-now volume attached by exact keyword = query."""
    silver = clean.clean_notebook(read_landed(spark, root, "bronze_trends"))
    return trending.enrich_with_volume(silver, flat_rows(spark, root))


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_trending(
        read_landed(spark, root, "daily_trend_lists"), read_landed(spark, root, "countries")
    )


def daily_trending_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Rank daily lists of known countries and append them to the daily trending
    table; lists of unknown countries are reported in a table of their own."""
    lists = read_landed(spark, root, "daily_trend_lists")
    countries = read_landed(spark, root, "countries")
    out = job_dir(spark, "daily_trending_ingest", run)
    append_evolving(daily.daily_trending(lists, countries), f"{out}/daily_trending")
    overwrite_table(daily.unknown_countries(lists, countries), f"{out}/unknown_countries")
    return spark.read.parquet(f"{out}/daily_trending").select(
        "list_id", "rank", "search_term", "country", "country_code", "collected_at"
    )


def trends_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily trending rows per country."""
    return daily.trends_per_country(daily_rows(spark, root))


def top_per_country(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first N daily trends of each country."""
    return daily.top_per_country(daily_rows(spark, root), n)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Most common words across daily trending terms."""
    return daily.trending_words(daily_rows(spark, root))


def heavy_hitter_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The most frequent daily trending terms with their counts."""
    return daily.heavy_hitter_terms(daily_rows(spark, root), n)


def realtime_story_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per real-time story across polls."""
    return daily.realtime_story_summary(read_landed(spark, root, "realtime_stories"))


def realtime_trending_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land polled real-time stories in the real-time trending table, each poll once."""
    path = f"{job_dir(spark, 'realtime_trending_ingest', run)}/stories"
    stories = daily.realtime_trending(read_landed(spark, root, "realtime_stories"))
    append_new_groups(spark, stories, path, ["geo", "collected_at"])
    return spark.read.schema(stories.schema).parquet(path)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files that cannot be read, with the reason."""
    return snapshots.quarantine(snapshots.parse_files(_files(spark, root)))


def snapshot_errors(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot payloads that carry an upstream error message."""
    return snapshots.error_payloads(snapshots.parse_files(_files(spark, root)))


def unknown_countries(spark: SparkSession, root: str) -> DataFrame:
    """Daily lists skipped because their country is not a known display name."""
    return daily.unknown_countries(
        read_landed(spark, root, "daily_trend_lists"), read_landed(spark, root, "countries")
    )


def trending_week_history(spark: SparkSession, root: str, last_day: str | None = None, run: str | None = None) -> DataFrame:
    """The last seven days of trending searches per region, also written as one JSON document per region."""
    out = job_dir(spark, "trending_week_history", run)
    overwrite_table(snapshots.week_history(_files(spark, root), last_day), f"{out}/searches")
    history = spark.read.parquet(f"{out}/searches")
    snapshots.history_documents(history).write.mode("overwrite").partitionBy("region").text(f"{out}/documents")
    return history.select("region", "day", "position", "path", "query", "search_volume", "increase_percentage")
