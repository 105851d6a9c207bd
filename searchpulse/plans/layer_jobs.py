"""Jobs over the layered interest history (bronze -> silver -> gold).

Each job takes a session and the root folder holding the landed tables and
returns a DataFrame. Jobs that persist a table write it under the session's
shared folder (see :mod:`searchpulse.session`) and return what they read back.
Parameters that a scheduler would pass (run time, audit stamps) are keyword
arguments with fixed defaults, so a rerun of a job yields the same table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.operators import clean, metrics, quality
from searchpulse.plans import layers
from searchpulse.schemas import SILVER
from searchpulse.session import ensure_checkpoint_dir, job_dir
from searchpulse.sinks.tables import overwrite_table, register_table, upsert
from searchpulse.sources.tables import read_landed

# Default audit stamp for cleaned_at / updated_at: the Monday run after the
# last landed load.
DEFAULT_RUN_TIME = datetime(2026, 1, 12, 6, 0, 0, tzinfo=timezone.utc)
DEFAULT_AS_OF = datetime(2024, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "bronze_trends")


def notebook_silver(spark: SparkSession, root: str) -> DataFrame:
    """Notebook-cleaned silver rows (no audit column) from the landed bronze."""
    return clean.clean_notebook(_bronze(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality report on raw bronze."""
    return quality.quality_report(_bronze(spark, root))


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw bronze rows per category and geo."""
    return quality.bronze_counts(_bronze(spark, root))


def silver_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-category profile of notebook-cleaned silver."""
    return quality.silver_profile(notebook_silver(spark, root))


def keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    """All-time statistics per category and keyword, geos pooled."""
    return metrics.keyword_stats(notebook_silver(spark, root))


def top_keywords(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top keywords per category by all-time mean interest, rank ties kept."""
    return metrics.top_keywords(metrics.keyword_stats(notebook_silver(spark, root)), top)


def gold_notebook_rows(spark: SparkSession, root: str, updated_at=DEFAULT_RUN_TIME) -> DataFrame:
    return metrics.gold_notebook(notebook_silver(spark, root), updated_at)


def gold_monthly_notebook(
    spark: SparkSession, root: str, updated_at=DEFAULT_RUN_TIME, run: str | None = None
) -> DataFrame:
    """Monthly index with growth (rows with a prior-year value), written over the gold table."""
    out = job_dir(spark, "gold_monthly_notebook", run)
    path = f"{out}/gold"
    gold = gold_notebook_rows(spark, root, updated_at)
    overwrite_table(gold, path)
    register_table(spark, "gold_trade_scale", path, gold.schema, namespace="searchpulse_gold",
                   namespace_location=f"{out}/catalog")
    return spark.read.parquet(path)


def gold_monthly_declarative(
    spark: SparkSession, root: str, updated_at=DEFAULT_RUN_TIME, run: str | None = None
) -> DataFrame:
    """Monthly index with prior-year value and growth from declarative silver, every month kept."""
    silver, _failures = clean.silver_declarative(_bronze(spark, root), updated_at)
    gold = metrics.gold_declarative(silver, updated_at)
    path = f"{job_dir(spark, 'gold_monthly_declarative', run)}/gold"
    overwrite_table(gold, path)
    return spark.read.parquet(path)


def latest_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Most recent year-over-year growth per category and keyword."""
    return metrics.latest_yoy(gold_notebook_rows(spark, root))


def top_movers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The monthly rows with the highest year-over-year growth."""
    return metrics.top_movers(gold_notebook_rows(spark, root), n)


def yoy_growth_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Growth against the same calendar month a year earlier, every monthly row kept."""
    return metrics.yoy_growth_calendar(notebook_silver(spark, root))


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each keyword in bronze: geos, runs, span of weeks."""
    return quality.keyword_coverage(_bronze(spark, root))


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """How often and how much each weekly observation was revised across loads."""
    return quality.revision_report(_bronze(spark, root))


def late_arrival_report(spark: SparkSession, root: str, lag_days: int = 400) -> DataFrame:
    """Per run, observations that arrived more than ``lag_days`` after their week."""
    return quality.late_arrival_report(_bronze(spark, root), lag_days)


def partial_week_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How partial-week values changed once the week completed."""
    return quality.partial_week_revisions(_bronze(spark, root))


def silver_as_of(spark: SparkSession, root: str, instant=DEFAULT_AS_OF) -> DataFrame:
    """Silver as it stood at ``instant``."""
    return quality.silver_as_of(_bronze(spark, root), instant)


def spike_alerts(spark: SparkSession, root: str, factor: float = 2.0, floor: int = 50) -> DataFrame:
    """Weeks whose interest jumps well above the previous four weeks."""
    return metrics.spike_alerts(notebook_silver(spark, root), factor, floor)


def keyword_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile per keyword and geo."""
    return metrics.keyword_seasonality(notebook_silver(spark, root))


def approx_interest_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly interest per keyword and geo."""
    return metrics.interest_quantiles(notebook_silver(spark, root))


def silver_declarative(
    spark: SparkSession, root: str, cleaned_at=DEFAULT_RUN_TIME, run: str | None = None
) -> DataFrame:
    """Declarative silver written to its table; failures per expectation written beside it."""
    silver, failures = clean.silver_declarative(_bronze(spark, root), cleaned_at)
    out = job_dir(spark, "silver_declarative", run)
    overwrite_table(silver, f"{out}/silver")
    overwrite_table(failures, f"{out}/expectation_failures")
    return spark.read.parquet(f"{out}/silver")


def silver_clean_upsert(
    spark: SparkSession, root: str, cleaned_at=DEFAULT_RUN_TIME, run: str | None = None,
) -> DataFrame:
    """Quality report on raw bronze, notebook cleaning, NULL-safe upsert into silver.

    Running it twice over the same bronze leaves the same table.
    """
    bronze = _bronze(spark, root)
    out = job_dir(spark, "silver_clean_upsert", run)
    overwrite_table(quality.quality_report(bronze), f"{out}/quality_report")
    silver = clean.silver_notebook(bronze, cleaned_at)
    upsert(spark, silver, f"{out}/silver", clean.SILVER_KEYS, null_safe=True, partition_by=["date"], check_unique=False)
    register_table(spark, "silver_trends", f"{out}/silver", SILVER, namespace="searchpulse_silver",
                   namespace_location=f"{out}/catalog", partition_by=["date"])
    return spark.read.schema(SILVER).parquet(f"{out}/silver").select(*SILVER.fieldNames())


def layers_refresh_declarative(
    spark: SparkSession, root: str, run_time=DEFAULT_RUN_TIME, run: str | None = None
) -> DataFrame:
    """Bronze, silver and gold rebuilt from the landed responses alone, by the declarative rules."""
    out = job_dir(spark, "layers_refresh_declarative", run)
    paths = layers.LayerPaths(f"{out}/bronze", f"{out}/silver", f"{out}/gold",
                              namespace="searchpulse_declarative", namespace_location=f"{out}/catalog")
    return layers.refresh_declarative(
        spark, read_landed(spark, root, "interest_responses"), read_landed(spark, root, "keyword_catalog"), paths, run_time
    )


def silver_upsert_plain(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The plain-equality upsert applied twice: rows with a NULL geo never match,
    so they are inserted again by the second run."""
    ensure_checkpoint_dir(spark)
    # Both upserts read the same source: materialise it once in the shared folder.
    silver = clean.clean_notebook(_bronze(spark, root)).checkpoint(eager=True)
    path = f"{job_dir(spark, 'silver_upsert_plain', run)}/silver"
    schema = SILVER
    cols = [c for c in schema.fieldNames() if c != "cleaned_at"]
    for _ in range(2):
        upsert(spark, silver, path, clean.SILVER_KEYS, null_safe=False, check_unique=False)
    return spark.read.parquet(path).select(*cols)


def expectation_failures(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped per declarative expectation (valid_interest, valid_keyword, valid_date)."""
    _silver, failures = clean.silver_declarative(_bronze(spark, root), F.current_timestamp())
    return failures


def monthly_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, peak, minimum and count per (month, category, keyword, geo), before growth."""
    return metrics.monthly_index(notebook_silver(spark, root))
