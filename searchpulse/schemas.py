"""Declared schemas for every landed table and every layer.

Readers always pass one of these, so no job depends on schema inference and
the Parquet scan reads exactly the declared columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw weekly interest, one row per observation per load (append-only).
BRONZE = _struct(
    ("date", StringType()),
    ("keyword", StringType()),
    ("interest_value", IntegerType()),
    ("geo", StringType()),
    ("category", StringType()),
    ("ingested_at", TimestampType()),
    ("is_partial", BooleanType()),
)

# Cleaned weekly interest, one row per (date, keyword, geo).
SILVER = _struct(
    ("date", DateType()),
    ("keyword", StringType()),
    ("interest_value", IntegerType()),
    ("geo", StringType()),
    ("category", StringType()),
    ("ingested_at", TimestampType()),
    ("cleaned_at", TimestampType()),
)

# Monthly index, one row per (month, category, keyword, geo).
GOLD = _struct(
    ("month", DateType()),
    ("category", StringType()),
    ("keyword", StringType()),
    ("geo", StringType()),
    ("avg_interest", DoubleType()),
    ("peak_interest", IntegerType()),
    ("min_interest", IntegerType()),
    ("data_points", LongType()),
    ("prev_year_interest", DoubleType()),
    ("yoy_growth_pct", DoubleType()),
    ("updated_at", TimestampType()),
)

POINT = _struct(
    ("date", StringType()),
    ("is_partial", BooleanType()),
    ("scores", MapType(StringType(), IntegerType())),
)

# Landed interest-over-time responses, one per request of up to five keywords.
INTEREST_RESPONSES = _struct(
    ("response_id", LongType()),
    ("requested_at", TimestampType()),
    ("geo", StringType()),
    ("timeframe", StringType()),
    ("keywords", ArrayType(StringType())),
    ("error", StringType()),
    ("points", ArrayType(POINT)),
)

RELATED_ENTRY = _struct(("query", StringType()), ("value", LongType()))
RELATED_LISTS = _struct(
    ("top", ArrayType(RELATED_ENTRY)),
    ("rising", ArrayType(RELATED_ENTRY)),
)

RELATED_RESPONSES = _struct(
    ("response_id", LongType()),
    ("geo", StringType()),
    ("fetched_at", TimestampType()),
    ("related", MapType(StringType(), RELATED_LISTS)),
)

REGION_BREAKDOWNS = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("geo", StringType()),
    ("resolution", StringType()),
    ("place_name", StringType()),
    ("place_code", StringType()),
    ("scores", MapType(StringType(), IntegerType())),
)

SNAPSHOT_FILES = _struct(
    ("path", StringType()),
    ("file_id", LongType()),
    ("modified_at", TimestampType()),
    ("body", StringType()),
)

TAXONOMY_EXPORTS = _struct(
    ("export_id", LongType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

DAILY_TREND_LISTS = _struct(
    ("list_id", LongType()),
    ("country", StringType()),
    ("collected_at", TimestampType()),
    ("terms", ArrayType(StringType())),
)

REALTIME_STORIES = _struct(
    ("story_id", LongType()),
    ("title", StringType()),
    ("entity_names", ArrayType(StringType())),
    ("geo", StringType()),
    ("collected_at", TimestampType()),
)

KEYWORD_CATALOG = _struct(
    ("category", StringType()),
    ("keyword", StringType()),
    ("position", IntegerType()),
)

COMPANIES = _struct(
    ("company", StringType()),
    ("category", StringType()),
    ("keyword", StringType()),
)

COUNTRIES = _struct(
    ("country_name", StringType()),
    ("geo", StringType()),
    ("country_code", StringType()),
    ("position", IntegerType()),
)

# One trending-now search as it appears inside a snapshot payload.
SEARCH = _struct(
    ("query", StringType()),
    ("search_volume", LongType()),
    ("increase_percentage", LongType()),
    ("active", BooleanType()),
    ("start_timestamp", LongType()),
    ("categories", ArrayType(_struct(("id", IntegerType()), ("name", StringType())))),
    ("trend_breakdown", ArrayType(StringType())),
)

REALTIME_SEARCH = _struct(("query", StringType()), ("formatted_traffic", StringType()))

# A trending-now payload; ``error`` is set instead of searches on failure.
PAYLOAD = _struct(
    ("trending_searches", ArrayType(SEARCH)),
    ("realtime_searches", ArrayType(REALTIME_SEARCH)),
    ("error", StringType()),
)

# A snapshot file in list shape: [{date, data: PAYLOAD}, ...].
SNAPSHOT_LIST = ArrayType(_struct(("date", StringType()), ("data", PAYLOAD)))

RISING_FOLLOWUPS = _struct(
    ("response_id", LongType()), ("requested_at", TimestampType()), ("geo", StringType()), ("query", StringType()),
    ("error", StringType()),
    ("points", ArrayType(_struct(("date", StringType()), ("is_partial", BooleanType()), ("interest_value", IntegerType())))),
)

TABLE_SCHEMAS = {
    "bronze_trends": BRONZE,
    "interest_responses": INTEREST_RESPONSES,
    "related_responses": RELATED_RESPONSES,
    "rising_followups": RISING_FOLLOWUPS,
    "region_breakdowns": REGION_BREAKDOWNS,
    "trend_snapshot_files": SNAPSHOT_FILES,
    "taxonomy_exports": TAXONOMY_EXPORTS,
    "daily_trend_lists": DAILY_TREND_LISTS,
    "realtime_stories": REALTIME_STORIES,
    "keyword_catalog": KEYWORD_CATALOG,
    "companies": COMPANIES,
    "countries": COUNTRIES,
}
