"""Composite bundles: a company's geographic snapshot and the complete dataset
for a keyword list, each made of several named DataFrames plus a summary."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchpulse.sources import breakdowns, interest
from searchpulse.sources.catalog import company_keywords

COMPANY_COLUMNS = (
    "company", "section", "response_id", "keyword", "place_name", "place_code", "interest_value",
)


@dataclass(frozen=True)
class BundleOptions:
    """Which datasets a bundle holds. ``multi_countries`` are geos: None takes every country, an empty list none."""

    include_geo_breakdown: bool = True
    resolutions: tuple[str, ...] = (breakdowns.REGION, breakdowns.CITY)
    include_related: bool = True
    include_worldwide: bool = False
    multi_countries: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        unknown = set(self.resolutions) - {breakdowns.REGION, breakdowns.CITY}
        if unknown:
            raise ValueError(f"unknown resolutions: {sorted(unknown)}")


def company_snapshot(
    companies: DataFrame,
    places: DataFrame,
    responses: DataFrame,
    countries: DataFrame,
    primary_geo: str,
) -> tuple[DataFrame, DataFrame]:
    """For every company keyword: region and city breakdowns in ``primary_geo``
    and the worldwide country breakdown, tagged with the company (one row per
    long row per company holding the keyword); and the keywords'
    multi-country series, without a company column.

    All companies are answered in one pass by joining their keywords to the
    long breakdown rows.
    """
    keys = company_keywords(companies)
    wanted = places.filter(
        (F.col("resolution").isin(breakdowns.REGION, breakdowns.CITY) & (F.col("geo") == primary_geo))
        | ((F.col("resolution") == breakdowns.COUNTRY) & (F.col("geo") == ""))
    )
    tagged = wanted.join(keys, "keyword", "inner").select(
        "company", F.lower("resolution").alias("section"), "response_id", "keyword",
        "place_name", "place_code", "interest_value",
    )
    series = interest.restrict_keywords(
        interest.multi_country_interest(responses, countries), keys.select("keyword")
    )
    return tagged, series


def complete_dataset(
    responses: DataFrame,
    places: DataFrame,
    related: DataFrame,
    countries: DataFrame,
    keywords: DataFrame | Iterable[str],
    geo: str,
    options: BundleOptions = BundleOptions(),
) -> dict[str, DataFrame]:
    """The chosen datasets for a keyword list by name, restricted to those keywords.

    Write them first and give the written tables to :func:`dataset_summary`, so
    that none is computed twice."""
    spark = responses.sparkSession
    if not isinstance(keywords, DataFrame):
        keywords = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    keys = keywords.select(F.col(keywords.columns[0]).alias("keyword")).distinct()
    datasets: dict[str, DataFrame] = {
        "interest_over_time": interest.interest_over_time(responses, keys, geo),
    }
    for resolution in options.resolutions if options.include_geo_breakdown else ():
        datasets[f"interest_by_{resolution.lower()}"] = interest.restrict_keywords(
            breakdowns.interest_by_place(places, resolution, geo), keys
        )
    if options.include_worldwide:
        datasets["interest_by_country"] = interest.restrict_keywords(
            breakdowns.interest_by_country(places), keys
        )
    if options.include_related:
        near = related.filter(F.col("geo") == geo)
        datasets["related_queries"] = interest.restrict_keywords(breakdowns.related_queries(near), keys)
    chosen = options.multi_countries
    if chosen is None or chosen:
        known = countries if chosen is None else countries.filter(F.col("geo").isin(list(chosen)))
        datasets["multi_country"] = interest.restrict_keywords(interest.multi_country_interest(responses, known), keys)
    return datasets


def dataset_summary(datasets: dict[str, DataFrame], keywords: DataFrame) -> DataFrame:
    """One row per non-empty dataset: its size, the number of such datasets and
    the number of distinct requested keywords. ``related_queries`` is sized in
    keywords (those with any related entry), the others in rows."""
    sizes = None
    for name, df in datasets.items():
        size = F.count_distinct("keyword") if name == "related_queries" else F.count(F.lit(1))
        row = df.agg(size.alias("size")).select(F.lit(name).alias("dataset"), "size")
        sizes = row if sizes is None else sizes.unionByName(row)
    keyword_count = keywords.agg(F.count_distinct(keywords.columns[0]).alias("size")).select(
        F.lit(None).cast("string").alias("dataset"), "size"
    )
    # At most seven rows (six datasets and the keyword count): the window is tiny.
    whole = Window.partitionBy(F.lit(1))
    return (
        sizes.unionByName(keyword_count)
        .withColumn("total_keywords", F.max(F.when(F.col("dataset").isNull(), F.col("size"))).over(whole))
        .filter(F.col("dataset").isNotNull() & (F.col("size") > 0))
        .withColumn("total_datasets", F.count(F.lit(1)).over(whole))
        .select("dataset", "size", "total_datasets", "total_keywords")
    )


def request_metadata(
    spark: SparkSession, keywords: Iterable[str], geo: str, options: BundleOptions, requested_at
) -> DataFrame:
    """One row recording a bundle request: keywords, geo and options."""
    return spark.createDataFrame(
        [(list(keywords), geo, *asdict(options).values())],
        "keywords array<string>, geo string, include_geo_breakdown boolean, resolutions array<string>, include_related boolean, "
        "include_worldwide boolean, multi_countries array<string>",
    ).withColumn("requested_at", F.lit(requested_at).cast("timestamp"))
