"""Jobs over landed interest responses, place breakdowns, related queries and
the configured dimensions (catalog, companies, countries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.operators import quality, rescale
from searchpulse.plans import bundles
from searchpulse.plans.layer_jobs import DEFAULT_RUN_TIME
from searchpulse.schemas import BRONZE
from searchpulse.session import job_dir
from searchpulse.sinks.tables import append_evolving, export_json, overwrite_table, register_table
from searchpulse.sources import breakdowns, catalog, interest
from searchpulse.sources.tables import read_landed, read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "interest_responses")


def _places(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.interest_by_place(read_landed(spark, root, "region_breakdowns"))


def _related(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.related_queries(read_landed(spark, root, "related_responses"))


def primary_geo(spark: SparkSession, root: str) -> str:
    """The geo of the country with position 1 (one scalar read from the countries table)."""
    row = catalog.primary_geo(read_landed(spark, root, "countries")).first()
    return row["geo"] if row else ""


def bronze_ingest(spark: SparkSession, root: str, ingested_at=DEFAULT_RUN_TIME,
                  run: str | None = None) -> DataFrame:
    """Landed responses -> long bronze rows labelled with catalog categories,
    appended to the bronze table (new columns admitted) and registered."""
    rows = interest.bronze_ingest(
        _responses(spark, root), read_landed(spark, root, "keyword_catalog"), ingested_at
    )
    out = job_dir(spark, "bronze_ingest", run)
    path = f"{out}/bronze"
    append_evolving(rows, path)
    register_table(spark, "bronze_trends", path, BRONZE, namespace="searchpulse_bronze",
                   namespace_location=f"{out}/catalog")
    return read_table(spark, path, merge_schema=True).select(*BRONZE.fieldNames())


def multi_country_interest(spark: SparkSession, root: str, category: str = "") -> DataFrame:
    """Interest series per target country with its display name and a category label."""
    return interest.multi_country_interest(
        _responses(spark, root), read_landed(spark, root, "countries"), category
    )


def interest_wide_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per request and week: the requested keywords and their scores, side by side."""
    return interest.interest_wide(_responses(spark, root))


def fetch_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed and empty landed responses per geo and error message."""
    return quality.fetch_error_report(_responses(spark, root))


def region_interest_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Place breakdowns unpivoted to long rows and written as the breakdown table."""
    out = f"{job_dir(spark, 'region_interest_ingest', run)}/interest_by_place"
    overwrite_table(_places(spark, root), out)
    return spark.read.parquet(out)


def regional_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean interest per keyword and place across breakdown responses."""
    return breakdowns.regional_heatmap(_places(spark, root))


def related_queries_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Related-query responses exploded per keyword, list kind and position, written as a table."""
    out = f"{job_dir(spark, 'related_queries_ingest', run)}/related_queries"
    overwrite_table(_related(spark, root), out)
    return spark.read.parquet(out)


def breakout_queries(spark: SparkSession, root: str) -> DataFrame:
    """Rising related queries above 5,000 percent growth."""
    return breakdowns.breakout_queries(_related(spark, root))


def related_query_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each related query recurs, per list kind."""
    return breakdowns.related_query_frequency(_related(spark, root))


def catalog_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The category-to-keywords configuration as ordered rows, repeats kept."""
    return catalog.catalog_flatten(read_landed(spark, root, "keyword_catalog"))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keywords listed more than once, or under several categories, once normalised."""
    return catalog.catalog_conflicts(read_landed(spark, root, "keyword_catalog"))


def company_snapshot(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Per company keyword: breakdowns in the primary country and worldwide;
    the company keywords' multi-country series is written beside it."""
    tagged, series = bundles.company_snapshot(
        read_landed(spark, root, "companies"), _places(spark, root), _responses(spark, root),
        read_landed(spark, root, "countries"), primary_geo(spark, root),
    )
    out = job_dir(spark, "company_snapshot", run)
    overwrite_table(tagged, f"{out}/company_breakdowns")
    overwrite_table(series, f"{out}/multi_country")
    return spark.read.parquet(f"{out}/company_breakdowns").select(*bundles.COMPANY_COLUMNS)


def complete_dataset(spark: SparkSession, root: str, options: bundles.BundleOptions = bundles.BundleOptions(),
                     run: str | None = None) -> DataFrame:
    """Every dataset for the company keywords in the primary geo, each written as
    its own table with the request metadata; returns the summary."""
    geo = primary_geo(spark, root)
    keys = catalog.company_keywords(read_landed(spark, root, "companies")).select("keyword")
    datasets = bundles.complete_dataset(
        _responses(spark, root), read_landed(spark, root, "region_breakdowns"),
        read_landed(spark, root, "related_responses"), read_landed(spark, root, "countries"),
        keys, geo, options,
    )
    out = job_dir(spark, "complete_dataset", run)
    for name, df in datasets.items():
        overwrite_table(df, f"{out}/{name}")
    # The requested keywords are a parameter of the bundle, one or two per company.
    requested = sorted({r.keyword for r in keys.collect() if r.keyword is not None})
    meta = bundles.request_metadata(spark, requested, geo, options, DEFAULT_RUN_TIME)
    export_json(meta, f"{out}/metadata")
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in datasets.items()}
    overwrite_table(bundles.dataset_summary(written, keys), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def interest_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Every successful landed response as one long series (no rescaling between batches)."""
    return interest.interest_over_time(_responses(spark, root)).select(
        "response_id", "geo", "date", "is_partial", "keyword", "interest_value"
    )


def interest_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Region-resolution breakdown rows, long form."""
    return breakdowns.interest_by_region(read_landed(spark, root, "region_breakdowns"))


def interest_by_city(spark: SparkSession, root: str) -> DataFrame:
    """City-resolution breakdown rows, long form (no place codes)."""
    return breakdowns.interest_by_city(read_landed(spark, root, "region_breakdowns"))


def interest_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Country-resolution rows of the worldwide request (geo '')."""
    return breakdowns.interest_by_country(read_landed(spark, root, "region_breakdowns"))


def comparable_interest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """A factor per response that puts all responses on one scale; the rescaled long series is written beside it."""
    responses = _responses(spark, root)
    out = job_dir(spark, "comparable_interest", run)
    overwrite_table(rescale.comparable_factors(responses), f"{out}/factors")
    factors = spark.read.parquet(f"{out}/factors")
    overwrite_table(rescale.rescaled_interest(responses, factors), f"{out}/series")
    return factors


def wide_response_ingest(spark: SparkSession, tables: DataFrame, catalog_rows: DataFrame, ingested_at=DEFAULT_RUN_TIME,
                         run: str | None = None) -> DataFrame:
    """Wide interest tables -> long bronze rows with catalog categories, appended to the bronze table."""
    rows = interest.with_categories(interest.wide_tables_to_long(tables), catalog_rows, ingested_at)
    columns = ["date", "keyword", "interest_value", "geo", "category", "ingested_at"]
    path = f"{job_dir(spark, 'wide_response_ingest', run)}/bronze"
    append_evolving(rows.select(*columns), path)
    return read_table(spark, path, schema=BRONZE).select(*columns)
