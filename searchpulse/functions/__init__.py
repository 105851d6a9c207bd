"""Column expressions shared by the operators; all are Spark built-ins."""

from searchpulse.functions.columns import (
    contains_any,
    growth_pct,
    month_start,
    normalize_keyword,
    normalize_query,
    parse_week_date,
    plain_week_date,
    region_from_path,
    round2,
    to_int_score,
    utc_date,
)
from searchpulse.functions.vocab import (
    ANALYSER_RETAIL_TERMS,
    EXPORT_RETAIL_TERMS,
    TAXONOMY_RETAIL_WORDS,
)

__all__ = [
    "ANALYSER_RETAIL_TERMS",
    "EXPORT_RETAIL_TERMS",
    "TAXONOMY_RETAIL_WORDS",
    "contains_any",
    "growth_pct",
    "month_start",
    "normalize_keyword",
    "normalize_query",
    "parse_week_date",
    "plain_week_date",
    "region_from_path",
    "round2",
    "to_int_score",
    "utc_date",
]
