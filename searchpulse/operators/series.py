"""Series analytics on monthly interest: shape labels, shape clusters, forecasts
and breakout validation.

The monthly table has one row per (keyword, geo, month); a series therefore
holds at most one row per month, so per-series work (windows, the map of
months behind a forecast) is bounded by the length of the history, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions import normalize_query, utc_date
from searchpulse.operators.common import join_null_safe
from searchpulse.operators.metrics import monthly_means
from searchpulse.session import ensure_checkpoint_dir

SERIES_KEYS = ["keyword", "geo"]

# Thresholds of the manual labelling method, as used by series_labels.
NICHE_MEAN = 10.0          # a series averaging below this is "too niche"
FAD_PEAK_RATIO = 3.0       # peak month at least this many times the median ...
FAD_AFTER_RATIO = 0.5      # ... and the months after it averaging at most half the peak
SEASONAL_CORR = 0.5        # year-over-year correlation of monthly values


def series_features(monthly: DataFrame) -> DataFrame:
    """Per (keyword, geo): months, mean, median, peak and its month, the mean
    before and after the peak, the linear trend, and the year-over-year
    correlation of the detrended values (so a steady climb is not mistaken
    for a repeating yearly pattern)."""
    idx = F.year("month") * 12 + F.month("month")
    base = monthly.withColumn("_idx", idx)
    # Slopes and correlations go through try_divide: a constant series has
    # zero variance, which ANSI mode would otherwise turn into a failed job.
    stats = base.groupBy("keyword", "geo").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("m").alias("mean_interest"),
        F.percentile_approx("m", 0.5, 10_000).alias("median_interest"),
        F.max("m").alias("peak_interest"),
        F.max_by("_idx", F.struct("m", -F.col("_idx"))).alias("_peak_idx"),
        F.try_divide(F.covar_samp("m", "_idx"), F.var_samp("_idx")).alias("trend_per_month"),
        F.avg("_idx").alias("_mean_idx"),
    )
    fitted = join_null_safe(base, stats.select("keyword", "geo", "_peak_idx", "trend_per_month",
                                               "mean_interest", "_mean_idx"), SERIES_KEYS)
    resid = F.col("m") - F.col("mean_interest") - F.coalesce(F.col("trend_per_month"), F.lit(0.0)) * (
        F.col("_idx") - F.col("_mean_idx"))
    w = Window.partitionBy("keyword", "geo").orderBy("_idx")
    framed = fitted.withColumn("_r", resid).withColumn(
        "_r_prev", F.when(F.lag("_idx", 12).over(w) == F.col("_idx") - 12, F.lag("_r", 12).over(w))
    )
    shape = framed.groupBy("keyword", "geo").agg(
        F.try_divide(
            F.covar_samp("_r", "_r_prev"),
            F.stddev_samp(F.when(F.col("_r_prev").isNotNull(), F.col("_r"))) * F.stddev_samp("_r_prev"),
        ).alias("seasonal_corr"),
        F.avg(F.when(F.col("_idx") < F.col("_peak_idx"), F.col("m"))).alias("mean_before_peak"),
        F.avg(F.when(F.col("_idx") > F.col("_peak_idx"), F.col("m"))).alias("mean_after_peak"),
    )
    peak_month = F.make_date(((F.col("_peak_idx") - 1) / 12).cast("int"),
                             ((F.col("_peak_idx") - 1) % 12 + 1).cast("int"), F.lit(1))
    return join_null_safe(stats, shape, SERIES_KEYS).withColumn("peak_month", peak_month).drop(
        "_peak_idx", "_mean_idx"
    )


def series_labels(monthly: DataFrame) -> DataFrame:
    """Label each series steady, seasonal, fad or too niche.

    Too niche: flat near zero (mean below ``NICHE_MEAN``). Seasonal:
    repeating yearly peaks (year-over-year correlation of the detrended
    values at least ``SEASONAL_CORR``). Fad: a one-off vertical spike (peak
    ``FAD_PEAK_RATIO`` x the median) followed by a sharp drop (the months
    after it average at most ``FAD_AFTER_RATIO`` x the peak). Steady: a
    stable or creeping baseline, the rest.
    """
    f = series_features(monthly)
    label = (
        F.when(F.col("mean_interest") < NICHE_MEAN, F.lit("too niche"))
        .when(F.coalesce(F.col("seasonal_corr"), F.lit(0.0)) >= SEASONAL_CORR, F.lit("seasonal"))
        .when(
            (F.col("peak_interest") >= FAD_PEAK_RATIO * F.col("median_interest"))
            & (F.coalesce(F.col("mean_after_peak"), F.lit(0.0)) <= FAD_AFTER_RATIO * F.col("peak_interest")),
            F.lit("fad"),
        )
        .otherwise(F.lit("steady"))
    )
    return f.withColumn("label", label).select(
        "keyword", "geo", "label", "months", "mean_interest", "median_interest", "peak_interest",
        "peak_month", "seasonal_corr", "trend_per_month",
    )


def yearly_profiles(monthly: DataFrame) -> DataFrame:
    """Per series the 12-value yearly curve: mean per calendar month divided by
    the series mean (1.0 where a calendar month is missing or the mean is 0)."""
    per_cm = monthly.withColumn("cm", F.month("month")).groupBy("keyword", "geo").pivot(
        "cm", list(range(1, 13))
    ).agg(F.avg("m"))
    sizes = monthly.groupBy("keyword", "geo").agg(
        F.count(F.lit(1)).alias("months"), F.avg("m").alias("_mean")
    )
    joined = join_null_safe(per_cm, sizes, SERIES_KEYS)
    cols = [
        F.coalesce(F.try_divide(F.col(str(i)), F.nullif(F.col("_mean"), F.lit(0.0))), F.lit(1.0))
        .alias(f"m{i:02d}")
        for i in range(1, 13)
    ]
    return joined.select("keyword", "geo", "months", *cols)


def shape_clusters(monthly: DataFrame, k: int = 4, seed: int = 7, min_months: int = 12) -> DataFrame:
    """Group series by the shape of their yearly curve with k-means (Spark ML)
    on the normalised 12-month profile. Returns each series' cluster, the
    calendar month its curve peaks in, and the profile itself. Series of fewer than
    ``min_months`` months have no full curve: their cluster is NULL."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = yearly_profiles(monthly)
    names = [f"m{i:02d}" for i in range(1, 13)]
    # k-means passes over its input once per iteration: materialise the
    # vectors in the shared checkpoint folder so each pass reads them back
    # instead of recomputing silver.
    ensure_checkpoint_dir(monthly.sparkSession)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(profiles).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        vectors.filter(F.col("months") >= min_months)
    )
    assigned = model.transform(vectors).withColumn("cluster", F.when(F.col("months") >= min_months, F.col("cluster")))
    peak = F.array_position(F.array(*names), F.array_max(F.array(*names))).cast("int")
    return assigned.select(
        "keyword", "geo", F.col("cluster").cast("int").alias("cluster"), "months",
        peak.alias("peak_calendar_month"), *names,
    )


# --- forecasting -----------------------------------------------------------

def _mean(values: list[Column]) -> Column:
    """Mean of the values that are there; NULL if none is."""
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
    return F.try_divide(total, sum((v.isNotNull().cast("int") for v in values), F.lit(0)))


def forecast_monthly(monthly: DataFrame, horizon: int = 3, min_months: int = 24,
                     holdout: int = 0) -> DataFrame:
    """Forecast each series with at least ``min_months`` months for the
    ``horizon`` calendar months after its last month.

    A month is forecast as the same month a year earlier, moved by half the change in
    level between the latest three months and those three a year before. Where the
    year-earlier month is missing it is the mean of the latest three months, or of
    the whole series if they are missing too. Never negative. ``holdout`` drops that many
    final months before fitting (for backtests): the forecasts then cover the held-out months.
    """
    number = F.year("month") * 12 + F.month("month")
    known = monthly.groupBy("keyword", "geo").agg(
        F.map_from_entries(F.collect_list(F.struct(number.alias("at"), "m"))).alias("_all"),
        F.max("month").alias("_end"), (F.max(number) - holdout).alias("_last"),
    ).filter(F.size("_all") >= min_months).withColumn(
        "_m", F.map_filter("_all", lambda at, _: at <= F.col("_last"))
    )

    def back(months: int) -> Column:
        return F.try_element_at("_m", F.col("_last") - months)

    level = F.coalesce(
        _mean([back(i) for i in range(3)]),
        F.try_divide(F.aggregate(F.map_values("_m"), F.lit(0.0), lambda a, x: a + x), F.size("_m")),
    )
    shift = F.coalesce(_mean([back(i) - back(i + 12) for i in range(3)]), F.lit(0.0)) / 2
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead")
    year_ago = F.try_element_at("_m", F.col("_last") + F.col("_ahead") - 12)
    return known.select("*", level.alias("_level"), shift.alias("_shift"), ahead).select(
        "keyword", "geo", F.add_months("_end", F.col("_ahead") - holdout).alias("month"),
        F.greatest(F.lit(0.0), F.coalesce(year_ago + F.col("_shift"), F.col("_level"))).alias("forecast"),
    )


def forecast_backtest(monthly: DataFrame, horizon: int = 3, min_months: int = 24) -> DataFrame:
    """One row: mean absolute error of the forecast on each series' last
    ``horizon`` months (refitted without them) against repeating the value
    from 12 months earlier, over the held-out months where that value exists."""
    preds = forecast_monthly(monthly, horizon, min_months, holdout=horizon)
    actual = monthly.select("keyword", "geo", "month", "m")
    year_ago = monthly.select(
        "keyword", "geo", F.add_months("month", 12).alias("month"), F.col("m").alias("naive")
    )
    scored = join_null_safe(join_null_safe(preds, actual, SERIES_KEYS + ["month"]),
                            year_ago, SERIES_KEYS + ["month"], "left")
    with_naive = scored.filter(F.col("naive").isNotNull())
    return with_naive.agg(
        F.avg(F.abs(F.col("forecast") - F.col("m"))).alias("model_mae"),
        F.avg(F.abs(F.col("naive") - F.col("m"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("months_scored"),
    )


# --- breakout validation ---------------------------------------------------

def validate_breakouts(breakouts: DataFrame, silver: DataFrame, recent_weeks: int = 8,
                       prior_weeks: int = 26, growth: float = 1.5, spike: float = 2.0) -> DataFrame:
    """Check each breakout query against its own weekly interest series.

    The query (lower-cased, trimmed) is matched to silver keywords in the
    response's geo (all geos for a worldwide response). Over the weeks up to
    the fetch: ``growth`` when the mean of the last ``recent_weeks`` is at
    least ``growth`` x the mean of the ``prior_weeks`` before them (sustained,
    consumer-driven growth); ``spike`` when a single recent week reaches
    ``spike`` x the prior mean but the recent mean does not (a news-driven
    jump); ``flat`` otherwise; ``no_series`` when the query has no series.
    """
    b = breakouts.withColumn("_q", normalize_query("query")).withColumn(
        "_day", utc_date("fetched_at")
    )
    s = silver.select(F.col("keyword").alias("_q"), F.col("geo").alias("_sgeo"), "date", "interest_value")
    joined = b.join(
        s,
        (b["_q"] == s["_q"])
        & ((b["geo"] == "") | (b["geo"] == s["_sgeo"]))
        & (s["date"] <= b["_day"])
        & (s["date"] > F.date_sub(b["_day"], 7 * (recent_weeks + prior_weeks))),
        "left",
    ).drop(s["_q"])
    recent = s["date"] > F.date_sub(b["_day"], 7 * recent_weeks)
    keys = ["response_id", "keyword", "position"]
    agg = joined.groupBy(*keys, "geo", "fetched_at", "query", "value").agg(
        F.count("interest_value").alias("weeks_found"),
        F.avg(F.when(recent, F.col("interest_value"))).alias("recent_mean"),
        F.avg(F.when(~recent, F.col("interest_value"))).alias("prior_mean"),
        F.max(F.when(recent, F.col("interest_value"))).alias("recent_peak"),
    )
    prior = F.coalesce(F.col("prior_mean"), F.lit(0.0))
    verdict = (
        F.when(F.col("weeks_found") == 0, F.lit("no_series"))
        .when((F.col("recent_mean") > 0) & (F.col("recent_mean") >= growth * prior), F.lit("growth"))
        .when((F.col("recent_peak") > 0) & (F.col("recent_peak") >= spike * prior), F.lit("spike"))
        .otherwise(F.lit("flat"))
    )
    return agg.withColumn("verdict", verdict).select(
        "response_id", "keyword", "position", "geo", "fetched_at", "query", "value",
        "weeks_found", "recent_mean", "prior_mean", "recent_peak", "verdict",
    )


def monthly_series(silver: DataFrame) -> DataFrame:
    """Monthly rows (keyword, geo, month, m): unrounded mean score, categories pooled."""
    return monthly_means(silver)
