"""Jobs without reference SQL, checked against brute force, a backtest or held-out data."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from searchpulse.operators import classifier, series
from searchpulse.plans import ingest_jobs, layer_jobs, trending_jobs
from searchpulse.sources.tables import read_landed


def _root(data_dir, scale="sf0.001"):
    return os.path.join(data_dir, scale)


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    root = _root(data_dir)
    approx = {(r.keyword, r.geo): r for r in layer_jobs.approx_interest_quantiles(spark, root).collect()}
    values = defaultdict(list)
    for r in layer_jobs.notebook_silver(spark, root).select("keyword", "geo", "interest_value").collect():
        values[(r.keyword, r.geo)].append(r.interest_value)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        tol = max(1, 0.01 * n)
        row = approx[key]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= tol + 1


def test_distinct_query_estimates_within_five_percent(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    approx = {(r.region, r.month): r.distinct_queries
              for r in trending_jobs.approx_distinct_queries(spark, root).collect()}
    exact = (
        trending_jobs.all_searches(spark, root)
        .withColumn("q", F.trim(F.lower("query"))).filter(F.col("q").isNotNull())
        .groupBy("region", F.trunc(F.to_date("modified_at"), "MM").alias("month"))
        .agg(F.count_distinct("q").alias("n")).collect()
    )
    assert {(r.region, r.month) for r in exact} == set(approx)
    for r in exact:
        assert abs(approx[(r.region, r.month)] - r.n) <= 0.05 * r.n


def test_heavy_hitters_are_exact_top_terms(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    got = {r.term: r.occurrences for r in trending_jobs.heavy_hitter_terms(spark, root).collect()}
    counts = defaultdict(int)
    for r in trending_jobs.daily_rows(spark, root).select("search_term").collect():
        if r.search_term is not None and r.search_term.lower().strip(" "):
            counts[r.search_term.lower().strip(" ")] += 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert got == dict(top)


@pytest.mark.parametrize("telling", [True, False])
def test_classifier_trusts_text_only_where_it_tells(spark, telling):
    """Made-up searches of 18 topics: each query holds a word of its topic, or words that say nothing."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        topic = min(int(rng.expovariate(0.25)), 17)
        words = [f"any{rng.randrange(300)}" for _ in range(3)]
        if telling:
            words[rng.randrange(3)] = f"topic{topic}word{rng.randrange(4)}"
        rows.append((f"file{i // 50}", i % 50, f"T{topic}", " ".join(words)))
    examples = spark.createDataFrame(rows, "path string, position int, label string, text string")
    found = classifier.holdout_accuracy(examples).first()
    if telling:
        assert found.accuracy >= 0.9
    else:
        assert found.accuracy >= found.majority_accuracy - 0.03


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, partitions):
    root = _root(data_dir)
    base = sorted(layer_jobs.keyword_stats(spark, root).collect(), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(layer_jobs.keyword_stats(spark, root).collect(), key=repr) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_series_labels_on_shapes(spark):
    from datetime import date

    rows = []
    for y in range(2021, 2025):
        for m in range(1, 13):
            rows.append(("flat", "US", date(y, m, 1), 2.0))
            rows.append(("season", "US", date(y, m, 1), 80.0 if m == 12 else 20.0))
            rows.append(("fad", "US", date(y, m, 1), 95.0 if (y, m) == (2022, 6) else (20.0 if y < 2022 or (y == 2022 and m < 6) else 15.0)))
            rows.append(("steady", "US", date(y, m, 1), 40.0 + (y - 2021) * 12 + m))
    monthly = spark.createDataFrame(rows, "keyword string, geo string, month date, m double")
    got = {r.keyword: r.label for r in series.series_labels(monthly).collect()}
    assert got == {"flat": "too niche", "season": "seasonal", "fad": "fad", "steady": "steady"}


def test_wide_pivot_aligns_scores_with_keywords(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    wide = {(r.response_id, r.point): r for r in ingest_jobs.interest_wide_pivot(spark, root).collect()}
    expected = {}
    for r in read_landed(spark, root, "interest_responses").collect():
        if r.error is not None or not r.points:
            continue
        for i, p in enumerate(r.points):
            scores = dict(p.scores or {})
            expected[(r.response_id, i)] = (p.date, list(r.keywords), [scores.get(k) for k in r.keywords])
    assert set(wide) == set(expected)
    for key, (d, kws, vals) in expected.items():
        row = wide[key]
        assert (row.date, list(row.keywords), list(row["values"])) == (d, kws, vals)


def test_trending_report_sections_match_their_operators(spark, data_dir):
    from searchpulse.operators import trending
    from searchpulse.sources import snapshots

    root = _root(data_dir, "sf0.1")
    report = trending_jobs.trending_report(spark, root)
    newest = snapshots.latest_file(read_landed(spark, root, "trend_snapshot_files"))
    found = snapshots.searches(snapshots.parse_files(newest))
    by_section = defaultdict(list)
    for r in report.collect():
        by_section[r.section].append(r)
    summary = trending.trending_summary(found).first()
    values = {r.item: (r.value, r.detail) for r in by_section["summary"]}
    assert values["searches"][0] == summary.searches
    assert values["total_volume"][0] == summary.total_volume
    assert values["first_date"][1] == summary.first_date
    assert len(by_section["top_volume"]) == min(20, found.count())
    assert len(by_section["category"]) == trending.category_counts(found).count()
    assert len(by_section["breakdown"]) == trending.related_query_counts(found).count()
    assert len(by_section["retail"]) == trending.retail_by_context(found).count()
