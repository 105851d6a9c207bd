"""Monthly index, year-over-year growth, keyword rankings and series analytics.

All inputs are silver-shaped DataFrames (one row per date, keyword, geo).
Windows partition by (keyword, geo) or (category); after the monthly
aggregation a partition holds at most one row per month and category, so
partitions stay small however large the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions import growth_pct, month_start, round2

MONTH_KEYS = ("month", "category", "keyword", "geo")


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def monthly_index(silver: DataFrame) -> DataFrame:
    """Per (month, category, keyword, geo): mean rounded to 2 places, peak, minimum, count.

    A week belongs wholly to the month of its date.
    """
    return (
        silver.withColumn("month", month_start("date"))
        .groupBy(*MONTH_KEYS)
        .agg(
            round2(F.avg("interest_value")).alias("avg_interest"),
            F.max("interest_value").alias("peak_interest"),
            F.min("interest_value").alias("min_interest"),
            F.count(F.lit(1)).alias("data_points"),
        )
    )


def yoy_growth(monthly: DataFrame, calendar: bool = False) -> DataFrame:
    """Add ``prev_year_interest`` and ``yoy_growth_pct`` to monthly rows.

    By default the previous value is the row 12 rows earlier within
    (keyword, geo), ordered by month then category, as the layered jobs
    define it: a gap in the series shifts the comparison. With
    ``calendar=True`` it is the row of the same (category, keyword, geo)
    exactly 12 calendar months earlier, so gaps never misalign.
    """
    if calendar:
        month_index = F.year("month") * 12 + F.month("month")
        w = (
            Window.partitionBy("category", "keyword", "geo")
            .orderBy(month_index)
            .rangeBetween(-12, -12)
        )
        prev = F.max("avg_interest").over(w)
    else:
        w = Window.partitionBy("keyword", "geo").orderBy("month", "category")
        prev = F.lag("avg_interest", 12).over(w)
    return monthly.withColumn("prev_year_interest", prev).withColumn(
        "yoy_growth_pct", growth_pct("avg_interest", "prev_year_interest")
    )


def gold_notebook(silver: DataFrame, updated_at) -> DataFrame:
    """Notebook gold: monthly index with growth, rows without a prior value dropped.

    ``prev_year_interest`` is not part of this table.
    """
    return (
        yoy_growth(monthly_index(silver))
        .filter(F.col("prev_year_interest").isNotNull())
        .withColumn("updated_at", _ts(updated_at))
        .select(
            *MONTH_KEYS, "avg_interest", "peak_interest", "min_interest", "data_points",
            "yoy_growth_pct", "updated_at",
        )
    )


def gold_declarative(silver: DataFrame, updated_at) -> DataFrame:
    """Declarative gold: monthly index with prior-year value and growth, every month kept."""
    return (
        yoy_growth(monthly_index(silver))
        .withColumn("updated_at", _ts(updated_at))
        .select(
            *MONTH_KEYS, "avg_interest", "peak_interest", "min_interest", "data_points",
            "prev_year_interest", "yoy_growth_pct", "updated_at",
        )
    )


def yoy_growth_calendar(silver: DataFrame) -> DataFrame:
    """Every monthly row with growth against the same calendar month a year earlier."""
    return yoy_growth(monthly_index(silver), calendar=True).select(
        *MONTH_KEYS, "avg_interest", "prev_year_interest", "yoy_growth_pct"
    )


def keyword_stats(silver: DataFrame) -> DataFrame:
    """Per (category, keyword), geos pooled: rounded mean, peak, distinct weeks."""
    return silver.groupBy("category", "keyword").agg(
        round2(F.avg("interest_value")).alias("overall_avg"),
        F.max("interest_value").alias("all_time_peak"),
        F.count_distinct("date").alias("active_weeks"),
    )


def top_keywords(stats: DataFrame, top: int = 5) -> DataFrame:
    """Rank keywords within each category by ``overall_avg``; keep rank <= ``top``.

    Ties on the rounded mean share a rank, so a category may return more rows.
    """
    w = Window.partitionBy("category").orderBy(F.desc("overall_avg"))
    return stats.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)


def latest_yoy(gold: DataFrame) -> DataFrame:
    """Latest month with growth per (category, keyword); ties across geos to the lowest geo."""
    order = F.struct(
        F.col("month").alias("month"),
        F.col("geo").isNull().alias("geo_missing"),
        F.col("geo").alias("geo"),
    )
    # The latest month wins; within it the lowest geo (NULL last) wins.
    pick = F.struct(
        (-F.unix_date("month")).alias("m"), order["geo_missing"], order["geo"]
    )
    return (
        gold.filter(F.col("yoy_growth_pct").isNotNull())
        .groupBy("category", "keyword")
        .agg(
            F.min_by(
                F.struct("month", "geo", "avg_interest", "yoy_growth_pct"), pick
            ).alias("r")
        )
        .select("category", "keyword", "r.*")
    )


def top_movers(gold: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` monthly rows of highest growth (NULL last), ties by the key columns."""
    order = [
        F.col("yoy_growth_pct").desc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("keyword").asc_nulls_last(),
        F.col("geo").asc_nulls_last(),
    ]
    top = gold.select(
        "month", "category", "keyword", "geo", "avg_interest", "yoy_growth_pct"
    ).orderBy(*order).limit(n)
    # The rank window runs over the n rows the limit kept, not over the table.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "month", "category", "keyword", "geo", "avg_interest", "yoy_growth_pct"
    )


def spike_alerts(silver: DataFrame, factor: float = 2.0, floor: int = 50, lookback: int = 4) -> DataFrame:
    """Weeks whose score is at least ``floor`` and ``factor`` x the mean of the previous
    ``lookback`` rows of its (keyword, geo) series."""
    w = Window.partitionBy("keyword", "geo").orderBy("date").rowsBetween(-lookback, -1)
    return (
        silver.select("keyword", "geo", "date", "interest_value")
        .withColumn("baseline", F.avg("interest_value").over(w))
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(
            (F.col("_n") >= lookback)
            & (F.col("interest_value") >= floor)
            & (F.col("interest_value") >= F.col("baseline") * factor)
        )
        .drop("_n")
    )


def monthly_means(silver: DataFrame) -> DataFrame:
    """Per (month, keyword, geo), categories pooled: unrounded mean score ``m``."""
    return (
        silver.withColumn("month", month_start("date"))
        .groupBy("month", "keyword", "geo")
        .agg(F.avg("interest_value").alias("m"))
    )


def keyword_seasonality(silver: DataFrame) -> DataFrame:
    """Which calendar month peaks per (keyword, geo) and how strongly interest varies."""
    monthly = monthly_means(silver)
    per_calendar_month = (
        monthly.withColumn("cm", F.month("month"))
        .groupBy("keyword", "geo", "cm")
        .agg(F.avg("m").alias("s"), F.count(F.lit(1)).alias("_months"))
    )
    return per_calendar_month.groupBy("keyword", "geo").agg(
        F.sum("_months").alias("months_covered"),
        F.min_by("cm", F.struct(-F.col("s"), F.col("cm"))).alias("peak_month"),
        F.min_by("cm", F.struct(F.col("s"), F.col("cm"))).alias("trough_month"),
        F.try_divide(F.max("s"), F.nullif(F.min("s"), F.lit(0.0))).alias("seasonality_ratio"),
    )


def interest_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weekly score per (keyword, geo).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across map tasks, so a group of any size costs constant memory; the rank
    error is at most ``n / accuracy``.
    """
    return silver.groupBy("keyword", "geo").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("interest_value", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "keyword", "geo", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )
