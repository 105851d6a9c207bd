"""Trending-now snapshot parsing and analytics on hand-written files.

The snapshot documents below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from searchpulse.operators import trending
from searchpulse.schemas import SNAPSHOT_FILES
from searchpulse.sources import snapshots

SEARCHES = [
    {"query": "world cup", "search_volume": 1000, "increase_percentage": 100, "active": True,
     "categories": [{"id": 1, "name": "Sports"}], "trend_breakdown": ["cup final", "ticket price"]},
    {"query": "Xbox restock", "search_volume": 500, "increase_percentage": 50,
     "categories": [{"id": 2, "name": "Games"}, {"id": 3, "name": "Shopping"}],
     "trend_breakdown": ["cup final"]},
    {"query": "border news", "search_volume": 500, "categories": [{"id": 4}]},
    {"query": "weather"},
]
LIST_BODY = json.dumps([{"date": "2026-01-05", "data": {"trending_searches": SEARCHES}}])
BARE_BODY = json.dumps({"trending_searches": [{"query": "solo", "search_volume": None}],
                        "realtime_searches": [{"query": "live", "formatted_traffic": "10K+"}]})


def _files(spark, bodies):
    rows = [(f"landing/trending_now/US/trending_now_US_2026010{i}_000000_{i}.json", i,
             datetime(2026, 1, 5, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOT_FILES)


@pytest.fixture()
def found(spark):
    return snapshots.searches(snapshots.parse_files(_files(spark, [LIST_BODY])))


def test_summary(found):
    r = trending.trending_summary(found).first()
    assert (r.searches, r.total_volume, r.avg_increase, r.first_date) == (4, 2000, 38.0, "2026-01-05")


def test_retail_matchers(found):
    ctx = {r.query for r in trending.retail_by_context(found).collect()}
    assert ctx == {"world cup", "border news"}
    flat = trending.flatten_trends(found)
    assert {r.query for r in trending.retail_by_query(flat).collect()} == {"Xbox restock", "border news"}


def test_category_counts_and_combinations(found):
    counts = {r.category: (r.searches, r.sample_queries) for r in trending.category_counts(found).collect()}
    assert counts == {"Sports": (1, ["world cup"]), "Games": (1, ["Xbox restock"]),
                      "Shopping": (1, ["Xbox restock"]), "Unknown": (1, ["border news"])}
    combos = {r.categories: r.searches for r in
              trending.category_combo_counts(trending.flatten_trends(found)).collect()}
    assert combos == {"": 2, "Sports": 1, "Games, Shopping": 1}


def test_breakdown_counts(found):
    counts = {r.entry: r.occurrences for r in trending.related_query_counts(found).collect()}
    assert counts == {"cup final": 2, "ticket price": 1}


def test_top_by_volume_ties_keep_file_order(found):
    rows = trending.top_by_volume(found).collect()
    assert [r.query for r in rows] == ["world cup", "Xbox restock", "border news", "weather"]
    assert rows[-1].search_volume == 0


def test_both_shapes_errors_empties_and_bad_files(spark):
    bodies = [LIST_BODY, BARE_BODY, '{"error": "Access key rejected."}', "[]", "{}",
              '[{"date": "2026-01-05", "da', "42"]
    searches, bad, errors = snapshots.read_snapshots(_files(spark, bodies))
    rows = searches.collect()
    assert len(rows) == 5
    bare = [r for r in rows if r.query == "solo"][0]
    assert bare.snapshot_date is None and bare.position == 0 and bare.search_volume is None
    assert sorted(r.reason for r in bad.collect()) == ["invalid JSON", "neither a list nor an object"]
    assert [r.error for r in errors.collect()] == ["Access key rejected."]


def test_digest_sections(spark):
    payloads = snapshots.payloads(snapshots.parse_files(_files(spark, [BARE_BODY])))
    rows = {(r.section, r.position): r for r in trending.trending_digest(payloads).collect()}
    assert rows[("trending", 1)].search_volume == 0 and rows[("trending", 1)].categories is None
    assert rows[("realtime", 1)].traffic == "10K+"
