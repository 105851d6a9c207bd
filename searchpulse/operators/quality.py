"""Data-quality, coverage and revision reports over bronze.

Bronze is append-only: every weekly load re-scores its whole window, so a
(date, keyword, geo) observation recurs across loads with revised values.
These reports describe that history; most group by the observation key with
map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions import parse_week_date, plain_week_date, utc_date
from searchpulse.operators.clean import clean_notebook, latest_packed, notebook_rows, packed_score, packed_time

# Weeks that one long marks.
_WEEK_BITS = 63


def quality_report(bronze: DataFrame) -> DataFrame:
    """One row of counts over raw bronze values, before any cast or trim.

    ``duplicates`` is total rows minus distinct (date, keyword, geo) triples
    (NULL a value); ``expected_silver_rows`` subtracts every count from the
    total even though they overlap, so it may be negative. The first
    aggregate holds the plain dates of a keyword and geo as one bit a week, so few rows
    move; any other date text is a group of its own. The second folds the groups into the report.
    """
    days = F.unix_date(F.when(F.octet_length("date") == 10, plain_week_date("date")))
    per_series = bronze.withColumn("_days", days).withColumn(
        "_week", F.expr(f"pmod(_days, {7 * _WEEK_BITS}) div 7").cast("int")
    ).groupBy(
        "keyword", "geo", F.when(F.col("_days").isNull(), F.col("date")).alias("text"),
        (F.col("_days") - F.col("_week") * 7).alias("start"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("keyword").isNull()).alias("nk"),
        F.count_if(F.col("date").isNull()).alias("nd"),
        F.count_if(F.col("interest_value").isNull()).alias("ni"),
        F.count_if(F.col("interest_value") < 0).alias("neg"),
        F.bit_or(F.expr("shiftleft(1L, _week)")).alias("weeks"),
    )
    totals = per_series.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("nk"), F.lit(0)).cast("long").alias("null_keyword"),
        F.coalesce(F.sum("nd"), F.lit(0)).cast("long").alias("null_date"),
        F.coalesce(F.sum("ni"), F.lit(0)).cast("long").alias("null_interest"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negative_interest"),
        F.coalesce(F.sum(F.coalesce(F.bit_count("weeks"), F.lit(1))), F.lit(0)).cast("long").alias("_keys"),
    )
    return totals.select(
        "total_rows", "null_keyword", "null_date", "null_interest", "negative_interest",
        (F.col("total_rows") - F.col("_keys")).alias("duplicates"),
    ).withColumn(
        "expected_silver_rows",
        F.col("total_rows") - F.col("null_keyword") - F.col("null_date")
        - F.col("null_interest") - F.col("negative_interest") - F.col("duplicates"),
    )


def bronze_counts(bronze: DataFrame) -> DataFrame:
    """Raw bronze rows per (category, geo), values as stored, repeats included."""
    return bronze.groupBy("category", "geo").agg(F.count(F.lit(1)).alias("rows"))


def silver_profile(silver: DataFrame) -> DataFrame:
    """Per silver category: rows, distinct keywords, date range, unrounded mean score."""
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("keyword").alias("unique_keywords"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.avg("interest_value").alias("avg_interest"),
    )


def keyword_coverage(bronze: DataFrame) -> DataFrame:
    """Per normalised keyword, over valid rows without de-duplication:
    distinct geos, runs and weeks, the span of weeks and the row count."""
    return notebook_rows(bronze).groupBy("keyword").agg(
        F.count_distinct("geo").alias("geos"),
        F.count_distinct("ingested_at").alias("runs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("weeks"),
        F.count(F.lit(1)).alias("rows"),
    )


def revision_report(bronze: DataFrame) -> DataFrame:
    """Per observation (date, keyword, geo): how many loads scored it, how many
    distinct values they gave, the range, first and last load, and the value
    silver keeps (latest load, then highest score).

    The distinct counts are sizes of per-observation sets: one week's loads
    and one week's scores, bounded by the number of runs whose window covers
    the week, however large the table. Nearly every load of a week differs, so building sets before
    the shuffle would save nothing and need a sort. Instead the rows move once, a year of a series
    together, which compresses well.
    """
    rows = notebook_rows(bronze).select("date", "keyword", "geo", "ingested_at", "interest_value", F.year("date").alias("_year"))
    return rows.repartition("keyword", "geo", "_year").groupBy("date", "keyword", "geo", "_year").agg(
        F.size(F.collect_set("ingested_at")).cast("long").alias("loads"),
        F.size(F.collect_set("interest_value")).cast("long").alias("distinct_values"),
        F.min("interest_value").alias("min_value"),
        F.max("interest_value").alias("max_value"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max_by("interest_value", F.struct("ingested_at", "interest_value")).alias("latest_value"),
    ).drop("_year")


def late_arrival_report(bronze: DataFrame, lag_days: int = 400) -> DataFrame:
    """Per run: valid-date rows, rows more than ``lag_days`` older than the run, oldest week."""
    dated = bronze.select("ingested_at", parse_week_date("date").alias("date")).filter(
        F.col("date").isNotNull()
    )
    return dated.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff(utc_date("ingested_at"), F.col("date")) > lag_days).alias("late_rows"),
        F.min("date").alias("oldest_date"),
    )


def partial_week_revisions(bronze: DataFrame) -> DataFrame:
    """How partial-week values changed once the week completed in a later load.

    The final value of a partial observation is the score of the latest
    non-partial row for the same key, provided that row was ingested after
    the partial one. Bronze is read once. Partial rows are reduced to one per key and load, and all
    complete rows of a key to the latest, before anything moves.
    """
    partial = F.coalesce(F.col("is_partial"), F.lit(False))
    loads = notebook_rows(bronze).groupBy(
        "date", "keyword", "geo", F.when(partial, F.col("ingested_at")).alias("partial_ingested_at")
    ).agg(
        F.max(F.when(partial, F.col("interest_value"))).alias("partial_value"),
        latest_packed(where=~partial).alias("complete"),
    )
    final = F.max("complete").over(Window.partitionBy("date", "keyword", "geo"))
    return loads.withColumn("final", final).filter(
        F.col("partial_ingested_at").isNotNull() & (packed_time(F.col("final")) > F.col("partial_ingested_at"))
    ).withColumn("final_value", packed_score(F.col("final"))).select(
        "date", "keyword", "geo", "partial_ingested_at", "partial_value", "final_value",
        (F.col("final_value") - F.col("partial_value")).alias("change"),
    )


def silver_as_of(bronze: DataFrame, instant) -> DataFrame:
    """Silver as it stood at ``instant``: notebook cleaning of rows ingested by then.

    The filter on ``ingested_at`` sits on the raw column, so it reaches the
    Parquet scan as a pushed predicate.
    """
    at = instant if not isinstance(instant, str) else F.lit(instant).cast("timestamp")
    return clean_notebook(bronze.filter(F.col("ingested_at") <= at))


def fetch_error_report(responses: DataFrame) -> DataFrame:
    """Landed interest responses per (geo, outcome, error): error, empty or ok."""
    outcome = (
        F.when(F.col("error").isNotNull(), "error")
        .when(F.coalesce(F.size("points"), F.lit(-1)) <= 0, "empty")
        .otherwise("ok")
    )
    return (
        responses.withColumn("outcome", outcome)
        .groupBy("geo", "outcome", "error")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.coalesce(F.sum(F.coalesce(F.size("keywords"), F.lit(0))), F.lit(0)).cast("long").alias("keywords"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
