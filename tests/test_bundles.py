"""The dataset bundle of a keyword list on literal rows."""

from __future__ import annotations

from searchpulse.plans.bundles import BundleOptions, complete_dataset, dataset_summary
from searchpulse.schemas import TABLE_SCHEMAS


def _tables(spark):
    """Made-up responses: two geos, two wanted keywords and one other."""
    score = {"tea": 5, "mug": None, "other": 1}
    responses = [(i, None, geo, "today 12-m", list(score), None, [("2025-01-05", False, score)]) for i, geo in enumerate(("US", "US", "FR", "XX", ""))]
    places = [
        (i, None, geo, kind, f"p{i}", None, {"tea": 1, "other": 2})
        for i, (geo, kind) in enumerate([("US", "REGION"), ("US", "REGION"), ("US", "CITY"), ("FR", "CITY"), ("", "COUNTRY")])
    ]
    lists = {"top": [("a", 1), ("b", 2)], "rising": None}
    related = [(0, "US", None, {"tea": lists, "other": lists}), (1, "FR", None, {"mug": lists})]
    countries = [("United States", "US", "us", 1), ("France", "FR", "fr", 2)]
    rows = {"interest_responses": responses, "region_breakdowns": places, "related_responses": related, "countries": countries}
    out = []
    for name, values in rows.items():
        names = TABLE_SCHEMAS[name].fieldNames()
        order = {
            "interest_responses": ["response_id", "requested_at", "geo", "timeframe", "keywords", "error", "points"],
            "region_breakdowns": ["response_id", "fetched_at", "geo", "resolution", "place_name", "place_code", "scores"],
            "related_responses": ["response_id", "geo", "fetched_at", "related"],
            "countries": ["country_name", "geo", "country_code", "position"],
        }[name]
        out.append(spark.createDataFrame([tuple(v[order.index(n)] for n in names) for v in values], TABLE_SCHEMAS[name]))
    return out


def _sizes(spark, **options):
    keys = spark.createDataFrame([("tea",), ("mug",), ("tea",)], "keyword string")
    rows = dataset_summary(complete_dataset(*_tables(spark), keys, "US", BundleOptions(**options)), keys).collect()
    assert {(r.total_datasets, r.total_keywords) for r in rows} == {(len(rows), 2)}
    return {r.dataset: r.size for r in rows}


def test_default_datasets_keep_to_the_geo(spark):
    assert _sizes(spark) == {
        "interest_over_time": 4, "interest_by_region": 2, "interest_by_city": 1, "related_queries": 1, "multi_country": 6,
    }


def test_options_switch_datasets(spark):
    assert _sizes(spark, include_geo_breakdown=False, include_related=False, multi_countries=()) == {"interest_over_time": 4}
    assert _sizes(spark, resolutions=("CITY",), include_worldwide=True, multi_countries=("FR",)) == {
        "interest_over_time": 4, "interest_by_city": 1, "interest_by_country": 1, "related_queries": 1, "multi_country": 2,
    }
