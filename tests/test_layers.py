"""The persisted refreshes: restartable notebook refresh and declarative recompute."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from searchpulse.operators import clean, metrics
from searchpulse.plans.layers import LayerPaths, refresh_declarative, refresh_layers
from searchpulse.sinks.tables import append_run
from searchpulse.sources import interest
from searchpulse.sources.tables import read_landed

T = datetime(2026, 1, 12, 6, 0, tzinfo=timezone.utc)


def _paths(scratch):
    return LayerPaths(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold",
                      namespace="sp_layers_test", namespace_location=f"{scratch}/ns")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_is_restartable_and_matches_batch_composition(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    responses = read_landed(spark, root, "interest_responses")
    catalog = read_landed(spark, root, "keyword_catalog")
    history = read_landed(spark, root, "bronze_trends")
    paths = _paths(scratch)
    append_run(history, paths.bronze, "history")
    first = _rows(refresh_layers(spark, responses, catalog, paths, "r1", T))
    again = _rows(refresh_layers(spark, responses, catalog, paths, "r1", T))
    assert first == again
    everything = history.unionByName(interest.bronze_ingest(responses, catalog, T))
    expected = metrics.gold_notebook(clean.silver_notebook(everything, T), T)
    assert first == _rows(expected)
    with pytest.raises(ValueError):
        refresh_layers(spark, responses, catalog, paths, "r2", datetime(2020, 1, 1, tzinfo=timezone.utc))


def test_declarative_refresh_recomputes_from_latest_fetch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    responses = read_landed(spark, root, "interest_responses")
    catalog = read_landed(spark, root, "keyword_catalog")
    gold = refresh_declarative(spark, responses, catalog, _paths(scratch), T)
    silver, _ = clean.silver_declarative(interest.bronze_ingest(responses, catalog, T), T)
    assert _rows(gold) == _rows(metrics.gold_declarative(silver, T))
