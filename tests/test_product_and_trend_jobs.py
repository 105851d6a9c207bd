"""Wide tables, the week's history, retail alerts and product selection on literal rows (all made up)."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from searchpulse.operators import selection
from searchpulse.plans import ingest_jobs
from searchpulse.schemas import SNAPSHOT_FILES
from searchpulse.sources import interest, snapshots


def test_wide_tables_with_any_columns_become_one_series(spark):
    tables = [
        ("US", {"columns": ["date", "a.b", "A.b", "salt & \"pepper\"", "isPartial"], "data": [["d1", "1", None, "3", "false"], ["d2", "4", "5", "6", "true"]]}),
        ("", {"columns": ["date", "isPartial", "tea"], "data": [["d1", "7", "8"]]}),
        ("FR", {"columns": ["date", "isPartial"], "data": [["d1", "true"]]}), ("FR", {"columns": ["date", "x"], "data": []}),
    ]
    long = interest.wide_tables_to_long(spark.createDataFrame([(g, json.dumps(t)) for g, t in tables], "geo string, body string"))
    catalog = spark.createDataFrame([("c1", "tea"), ("c2", "tea"), ("c1", "tea"), ("c1", "TEA")], "category string, keyword string")
    assert sorted(map(tuple, long.collect()), key=repr) == sorted([
        ("d1", "a.b", 1, "US"), ("d1", "A.b", None, "US"), ("d1", 'salt & "pepper"', 3, "US"),
        ("d2", "a.b", 4, "US"), ("d2", "A.b", 5, "US"), ("d2", 'salt & "pepper"', 6, "US"),
        ("d1", "isPartial", 7, ""), ("d1", "tea", 8, ""),
    ], key=repr)
    labelled = interest.with_categories(long, catalog, "2026-01-01")
    assert sorted(r.category for r in labelled.filter("keyword = 'tea'").collect()) == ["c1", "c2"]
    assert labelled.count() == 9
    first = ingest_jobs.wide_response_ingest(spark, spark.createDataFrame([("US", json.dumps(tables[0][1]))], "geo string, body string"), catalog)
    assert first.count() == 6


def _file(number, region, moment, searches, listed=True):
    """A made-up snapshot file; ``searches`` are (query, growth), or a whole body."""
    payload = {"search_metadata": {}, "trending_searches": [
        {"query": q, "search_volume": 100, "increase_percentage": g, "trend_breakdown": ["é", q]} for q, g in searches
    ]} if isinstance(searches, list) else None
    body = searches if payload is None else json.dumps([{"date": "2025-01-01", "data": payload}] if listed else payload)
    stamp = moment.strftime("%Y%m%d_%H%M%S")
    path = f"landing/trending_now/{region}/trending_now_{region}_{stamp}_{number}.json"
    values = {"path": path, "file_id": number, "modified_at": moment, "body": body}
    return tuple(values[n] for n in SNAPSHOT_FILES.fieldNames())


def _at(day, hour=1):
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def test_week_history_takes_each_days_newest_file_and_reads_back(spark):
    files = [
        _file(1, "US", _at(1), [("too old", 1)]), _file(2, "US", _at(2), [("second", 1), ("second", 1), (None, None)]),
        _file(3, "US", _at(8), [("early", 1)]), _file(4, "US", _at(8, 5), [("b", 2), ("a", 3)], listed=False),
        _file(5, "US", _at(8, 6), "[]"), _file(6, "US", _at(8, 7), "{broken"), _file(7, "FR", _at(8, 23), [("fr", 5)]),
    ]
    history = snapshots.week_history(spark.createDataFrame(files, SNAPSHOT_FILES))
    rows = sorted((r.region, r.day, r.position, r.query) for r in history.collect() if r.query)
    assert rows == [
        ("FR", date(2025, 3, 8), 0, "fr"), ("US", date(2025, 3, 2), 0, "second"), ("US", date(2025, 3, 2), 1, "second"),
        ("US", date(2025, 3, 8), 0, "b"), ("US", date(2025, 3, 8), 1, "a"),
    ]
    documents = [_file(9, r.region, _at(9), r.body) for r in snapshots.history_documents(history).collect()]
    again = snapshots.searches(snapshots.parse_files(spark.createDataFrame(documents, SNAPSHOT_FILES)))
    fields = lambda r: tuple(r[f] for f in snapshots.SEARCH_FIELDS)
    written = [(r.region, str(r.day), fields(r)) for r in sorted(history.collect(), key=lambda r: (r.region, r.day, r.position))]
    assert [(r.region, r.snapshot_date, fields(r)) for r in sorted(again.collect(), key=lambda r: (r.region, r.position))] == written
    assert snapshots.week_history(spark.createDataFrame([], SNAPSHOT_FILES)).count() == 0
    assert snapshots.week_history(spark.createDataFrame(files, SNAPSHOT_FILES), "2025-03-01").count() == 1


def test_products_are_shortlisted_by_label_and_momentum(spark):
    week = lambda i: date(2022, 1, 2) + timedelta(weeks=i)
    shapes = {"up": (104, 10, 20), "down": (104, 20, 10), "short": (103, 10, 20), "zero": (104, 0, 5), "yearly": (60, 5, 5), "unlisted": (104, 1, 9)}
    silver = spark.createDataFrame(
        [(week(i), k, (late if i >= n - 52 else early), geo) for k, (n, early, late) in shapes.items() for geo in ("US", None) for i in range(n)],
        "date date, keyword string, interest_value int, geo string",
    )
    labels = spark.createDataFrame(
        [(k, g, "seasonal" if k == "yearly" else "steady") for k in shapes for g in ("US", None)], "keyword string, geo string, label string")
    catalog = spark.createDataFrame([("b", " Up"), ("a", "up"), ("a", "UP")] + [("c", k) for k in shapes if k not in ("up", "unlisted")], "category string, keyword string")
    old, new = datetime(2025, 1, 1), datetime(2025, 2, 1)
    related = spark.createDataFrame(
        [("up", "US", "top", old, "old"), ("UP ", "US", "top", new, " New"), ("up", "US", "top", new, "also"), ("up", "US", "top", new, None),
         ("up", "US", "rising", datetime(2025, 3, 1), "x"), ("up", "FR", "top", new, "fr")],
        "keyword string, geo string, kind string, fetched_at timestamp, query string")
    verdicts = spark.createDataFrame([("Up", "US", "Grown", "growth"), ("up", "US", "jump", "spike")], "keyword string, geo string, query string, verdict string")
    found = {(r.keyword, r.geo): r for r in selection.select_products(catalog, silver, labels, related, verdicts).collect()}
    assert set(found) == {(k, g) for k in shapes if k != "unlisted" for g in ("US", None)}
    assert {k: (r.momentum, r.shortlisted) for (k, g), r in found.items() if g is None} == {
        "up": (2.0, True), "down": (0.5, False), "short": (None, False), "zero": (None, False), "yearly": (None, True),
    }
    up = found["up", "US"]
    assert (up.categories, up.top_queries, up.growth_queries) == (["a", "b"], ["also", "new"], ["grown"])
    assert (found["up", None].top_queries, found["up", None].growth_queries) == ([], [])
