"""Taxonomy flattening and reports on a small hand-written category tree."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from searchpulse.schemas import TAXONOMY_EXPORTS
from searchpulse.sources.taxonomy import taxonomy_nodes

TREE = {"children": [
    {"id": 18, "name": "Shopping", "children": [
        {"id": 68, "name": "Apparel", "children": [
            {"id": 964, "name": "Activewear"}, {"id": 223, "name": "Casual Apparel"}]}]},
    {"id": 3, "name": "Arts & Entertainment"},
    {"id": 900, "name": "Transport"},
]}


def _exports(spark, trees):
    rows = [(i, datetime(2026, 1, 1 + i), json.dumps(t) if not isinstance(t, str) else t)
            for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, TAXONOMY_EXPORTS)


@pytest.fixture()
def nodes(spark):
    return taxonomy_nodes(_exports(spark, [TREE]))


def test_flatten(nodes):
    rows = {r.id: r for r in nodes.collect()}
    assert len(rows) == 6
    assert (rows[964].depth, rows[964].parent_id, rows[964].parent_name) == (2, 68, "Shopping > Apparel")
    assert rows[964].full_path == "Shopping > Apparel > Activewear"
    assert rows[18].parent_name == "(root)" and rows[18].parent_id is None


def test_max_depth_is_inclusive(spark):
    ex = _exports(spark, [TREE])
    assert taxonomy_nodes(ex, 0).count() == 3
    assert taxonomy_nodes(ex, 1).count() == 4


def test_empty_documents_give_no_rows(spark):
    assert taxonomy_nodes(_exports(spark, [{}, "{}", {"children": []}, "not json"])).count() == 0


def test_repeated_ids_and_missing_names(spark):
    tree = {"children": [{"id": 1, "children": [{"id": 1, "name": " pad"}]}]}
    rows = sorted(taxonomy_nodes(_exports(spark, [tree])).collect(), key=lambda r: r.depth)
    assert [(r.name, r.full_path, r.parent_name) for r in rows] == [
        ("", "", "(root)"), (" pad", " pad", "(root)")]
