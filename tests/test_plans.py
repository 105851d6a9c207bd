"""Physical-plan checks: no Python in the core jobs, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from searchpulse.plans import ingest_jobs, layer_jobs, trending_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    layer_jobs.keyword_stats, layer_jobs.gold_notebook_rows, layer_jobs.revision_report,
    trending_jobs.category_counts, trending_jobs.trend_persistence, ingest_jobs.regional_heatmap,
])
def test_core_jobs_run_without_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(layer_jobs.bronze_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<geo:string,category:string>" in plan


def _before_shuffle(df) -> str:
    """The part of the plan below the last exchange, which runs for every row read."""
    return _plan(df).rpartition("Exchange ")[2]


def test_cleaning_parses_dates_after_the_first_reduction(spark, data_dir):
    below = _before_shuffle(layer_jobs.notebook_silver(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" in below and "RLIKE" not in below and "lower(" not in below


def test_revisions_move_once_and_are_not_sorted_before(spark, data_dir):
    job = layer_jobs.revision_report(spark, os.path.join(data_dir, "sf0.001"))
    assert _plan(job).count("Exchange ") == 1 and "Aggregate" not in _before_shuffle(job)


def test_complete_weeks_are_reduced_whatever_their_load(spark, data_dir):
    below = _before_shuffle(layer_jobs.partial_week_revisions(spark, os.path.join(data_dir, "sf0.001")))
    keys = below.split("HashAggregate(keys=[", 1)[1].split("]", 1)[0]
    assert "ingested_at" not in keys


@pytest.mark.parametrize("job", [layer_jobs.notebook_silver, layer_jobs.quality_report])
def test_weeks_of_a_series_move_in_one_row(spark, data_dir, job):
    below = _before_shuffle(job(spark, os.path.join(data_dir, "sf0.001")))
    keys = below.split("HashAggregate(keys=[", 1)[1].split("]", 1)[0]
    assert "date#" not in keys


def test_monthly_growth_keeps_series_where_cleaning_put_them(spark, data_dir):
    plan = _plan(layer_jobs.gold_notebook_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange ") == 2
