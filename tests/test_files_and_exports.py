"""Reading landed documents from disk, and the CSV and JSON exports.

The snapshot and tree documents written here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os

from searchpulse.operators import trending
from searchpulse.sinks.tables import export_csv, export_json
from searchpulse.sources import files, snapshots
from searchpulse.sources.taxonomy import taxonomy_nodes


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_snapshot_folder_reads_whole_files(spark, scratch):
    big = [{"query": f"q{i} café", "search_volume": i} for i in range(600)]
    _write(f"{scratch}/landing/trending_now/US/a.json",
           json.dumps([{"date": "2026-01-05", "data": {"trending_searches": big}}], ensure_ascii=False))
    _write(f"{scratch}/landing/trending_now/FR/b.json", "{}")
    table = files.snapshot_files(spark, f"{scratch}/landing")
    found = snapshots.searches(snapshots.parse_files(table))
    rows = found.collect()
    assert len(rows) == 600
    assert {r.region for r in rows} == {"US"}
    assert max(r.position for r in rows) == 599
    assert any(r.query == "q7 café" for r in rows)
    assert table.select("file_id").distinct().count() == 2


def test_taxonomy_folder(spark, scratch):
    _write(f"{scratch}/trees/t1.json", json.dumps({"children": [{"id": 1, "name": "A"}]}))
    _write(f"{scratch}/trees/t2.json", "{}")
    nodes = taxonomy_nodes(files.taxonomy_files(spark, f"{scratch}/trees"))
    assert [(r.id, r.full_path) for r in nodes.collect()] == [(1, "A")]


def test_csv_export_has_header_and_skips_empty(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "query string, search_volume long")
    out = export_csv(df, f"{scratch}/csv", "flat", "20260112_060000")
    assert out.endswith("flat_20260112_060000")
    lines = [line for f in sorted(glob.glob(f"{out}/part-*.csv")) for line in open(f, encoding="utf-8")]
    assert lines.count("query,search_volume\n") >= 1
    assert sorted(line for line in lines if not line.startswith("query")) == ["a,1\n", "b,2\n"]
    assert export_csv(df.limit(0), f"{scratch}/csv", "empty", "x") is None
    assert not os.path.exists(f"{scratch}/csv/empty_x")


def test_json_export_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([("a", None)], "query string, categories string")
    export_json(df, f"{scratch}/json")
    lines = [json.loads(line) for f in glob.glob(f"{scratch}/json/part-*.json") for line in open(f)]
    assert lines == [{"query": "a", "categories": None}]


def test_flat_export_of_parsed_folder(spark, scratch):
    _write(f"{scratch}/landing/trending_now/GB/c.json",
           json.dumps({"trending_searches": [{"query": "x", "categories": [{"id": 1}],
                                              "trend_breakdown": ["a", "b", "c", "d", "e", "f"]}]}))
    found = snapshots.searches(snapshots.parse_files(files.snapshot_files(spark, f"{scratch}/landing")))
    row = trending.flatten_trends(found).first()
    assert (row.region, row.categories, row.related_queries, row.search_volume, row.active) == (
        "GB", "", "a, b, c, d, e", 0, False)
