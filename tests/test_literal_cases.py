"""Small worked cases whose expected rows are written out by hand."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from searchpulse.operators import clean, graph, quality, series
from searchpulse.plans import layer_jobs
from searchpulse.schemas import BRONZE
from searchpulse.sinks.tables import append_new_groups
from searchpulse.sources import snapshots, taxonomy


@pytest.mark.parametrize(("body", "status"), [
    ('{"foo": 1}', "bad"), ("[1, 2]", "bad"), ('[{"x": 1}]', "bad"), ('{"trending_searches": 5}', "bad"),
    ('[{"date": "2025-01-01", "data": {"trending_searches": "x"}}]', "bad"), ("{", "bad"), ("7", "bad"),
    ("[]", "ok"), ("{}", "ok"), (' {"error": "quota"}', "ok"), ('{"trending_searches": null}', "ok"),
    ('[{"date": "2025-01-01", "data": {"error": "quota"}}]', "ok"), ('{"trending_searches": [{"query": "a"}]}', "ok"),
])
def test_snapshot_bodies_of_the_wrong_shape_are_quarantined(spark, body, status):
    files = spark.createDataFrame([("p", body)], "path string, body string")
    row = snapshots.parse_files(files).first()
    assert (row.status, row.reason is None) == (status, status == "ok")


def test_category_decides_before_partial_weeks(spark):
    at = datetime(2025, 1, 6)
    rows = [("2025-01-05", "tea", 50, "US", "B", at, False), ("2025-01-05", "tea", 50, "US", "A", at, True)]
    silver, _ = clean.silver_declarative(spark.createDataFrame(rows, BRONZE), at)
    assert [(r.category, r.is_partial) for r in silver.collect()] == [("A", True)]


def test_a_long_chain_is_one_component(spark):
    names = [f"n{i:03d}" for i in range(70)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    edges = spark.createDataFrame(list(zip(names[1:], names, strict=False)), "a string, b string")
    found = {(r.component, r.size) for r in graph.connected_components(nodes, edges).collect()}
    assert found == {("n000", 70), ("alone", 1)}


def test_deep_taxonomy_is_whole_and_settings_stay(spark):
    tree = {"id": 150, "name": "n"}
    for i in range(149, -1, -1):
        tree = {"id": i, "name": "n", "children": [tree]}
    exports = spark.createDataFrame([(1, json.dumps({"children": [tree]}))], "export_id long, body string")
    limit = spark.conf.get("spark.sql.cteRecursionLevelLimit")
    nodes = taxonomy.taxonomy_nodes(exports)
    assert nodes.agg(F.max("depth")).first()[0] == 150
    assert spark.conf.get("spark.sql.cteRecursionLevelLimit") == limit


def test_short_series_have_no_cluster(spark):
    months = [(k, "US", date(2024 + m // 12, m % 12 + 1, 1), float(m + i)) for i, k in enumerate("abcd") for m in range(14)]
    rows = months + [("new", "US", date(2025, 1, 1), 5.0)]
    monthly = spark.createDataFrame(rows, "keyword string, geo string, month date, m double")
    found = {r.keyword: r.cluster for r in series.shape_clusters(monthly, k=2).collect()}
    assert found.pop("new") is None
    assert set(found) == set("abcd") and None not in found.values()


def test_polls_land_once(spark, scratch):
    a, b = datetime(2025, 1, 1), datetime(2025, 1, 2)
    polls = spark.createDataFrame([(1, None, a), (1, None, a), (2, "US", b)], "story_id long, geo string, collected_at timestamp")
    for part in (polls.filter("story_id = 1"), polls, polls):
        append_new_groups(spark, part, f"{scratch}/stories", ["geo", "collected_at"])
    assert sorted(r.story_id for r in spark.read.parquet(f"{scratch}/stories").collect()) == [1, 1, 2]


def test_declarative_refresh_leaves_three_readable_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        gold = layer_jobs.layers_refresh_declarative(spark, root, run="twice")
        assert spark.table("searchpulse_declarative.gold_trade_scale").count() == gold.count() > 0
        bronze, silver = (spark.table(f"searchpulse_declarative.{n}_trends") for n in ("bronze", "silver"))
        assert bronze.count() > silver.count() > 0
        assert silver.filter("interest_value <= 0").count() == 0


def test_forecast_moves_last_year_by_half_the_change(spark):
    def months(first: int, count: int) -> list[date]:
        return [date(i // 12, i % 12 + 1, 1) for i in range(first, first + count)]

    rows = [("tea", "US", m, 10.0 if m.year == 2023 else 20.0) for m in months(2023 * 12, 24)]
    rows += [("gap", None, m, 11.0 if m >= date(2024, 10, 1) else 8.0)
             for m in months(2022 * 12 + 11, 25) if m != date(2024, 1, 1)]
    rows += [("short", "US", m, 5.0) for m in months(2023 * 12, 23)]
    monthly = spark.createDataFrame(rows, "keyword string, geo string, month date, m double")
    found = {(r.keyword, r.geo, r.month.month): r.forecast for r in series.forecast_monthly(monthly).collect()}
    assert found == {
        ("tea", "US", 1): 25.0, ("tea", "US", 2): 25.0, ("tea", "US", 3): 25.0,
        ("gap", None, 1): 11.0, ("gap", None, 2): 9.5, ("gap", None, 3): 9.5,
    }


def test_revisions_of_a_week(spark):
    one, two, three = (datetime(2025, 1, d) for d in (6, 13, 20))
    rows = [
        ("2025-01-05", "tea", 40, "US", "A", one, True), ("2025-01-05", "Tea ", 55, "US", "A", two, False),
        ("2025-01-05", "tea", 60, "US", "B", three, False),
        ("2025-01-05", "tea", 30, None, "A", one, True), ("2025-01-05", "tea", 25, None, "A", two, None),
        ("2025-01-05", "jam", 10, "US", "A", one, False), ("2025-01-05", "jam", 12, "US", "A", two, True),
    ]
    bronze = spark.createDataFrame(rows, BRONZE)
    week = date(2025, 1, 5)
    assert {tuple(r) for r in quality.partial_week_revisions(bronze).collect()} == {
        (week, "tea", "US", one, 40, 60, 20), (week, "tea", None, one, 30, 25, -5),
    }
    assert {tuple(r) for r in quality.revision_report(bronze).collect()} == {
        (week, "tea", "US", 3, 3, 40, 60, one, three, 60), (week, "tea", None, 2, 2, 25, 30, one, two, 25),
        (week, "jam", "US", 2, 2, 10, 12, one, two, 12),
    }
