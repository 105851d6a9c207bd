"""Factors that put responses on one scale, against a dense least-squares solution of small made-up responses."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from searchpulse.operators import rescale
from searchpulse.plans import ingest_jobs
from searchpulse.schemas import TABLE_SCHEMAS
from searchpulse.sources.tables import read_landed


def _responses(spark, rows):
    """Rows of (response, geo, error, {date: {keyword: score}})."""
    return spark.createDataFrame(
        [(i, None, geo, None, [], error, [(d, False, s) for d, s in points]) for i, geo, error, points in rows],
        "response_id long, requested_at timestamp, geo string, timeframe string, keywords array<string>, error string, "
        "points array<struct<date string, is_partial boolean, scores map<string,int>>>",
    )


def _seen(responses):
    """(response, group, logarithm) of every score above 0."""
    return [
        (r.response_id, (r.geo, p.date, k), math.log(v)) for r in responses.collect() if r.error is None
        for p in r.points or [] for k, v in (p.scores or {}).items() if v
    ]


def _misfit(seen, factor):
    groups = defaultdict(list)
    for r, g, x in seen:
        groups[g].append(x + math.log(factor[r]))
    return sum((x - sum(v) / len(v)) ** 2 for v in groups.values() for x in v)


def _least(seen):
    """Lowest misfit of any factors, by a dense solver."""
    ids, groups = sorted({r for r, _, _ in seen}), defaultdict(list)
    for r, g, x in seen:
        groups[g].append((ids.index(r), x))
    rows, right = [], []
    for members in groups.values():
        mean = np.zeros(len(ids))
        for i, _ in members:
            mean[i] += 1 / len(members)
        for i, x in members:
            rows.append(np.eye(len(ids))[i] - mean)
            right.append(sum(y for _, y in members) / len(members) - x)
    best = np.linalg.lstsq(np.array(rows), np.array(right), rcond=None)[0]
    return float(((np.array(rows) @ best - right) ** 2).sum())


def _made_up(rng):
    true = {k: rng.uniform(5, 50) for k in "abcdef"}
    rows = []
    for i in range(40):
        start, scale = rng.randrange(12), rng.uniform(0.3, 2)
        kept = rng.sample("abcdef", 2)
        points = [(f"w{w}", {k: round(true[k] * scale * rng.uniform(0.8, 1.2)) for k in kept}) for w in range(start, start + 5)]
        rows.append((i + 3, "US" if i % 4 else "FR", None, points))
    rows.append((60, "US", None, [*rows[1][3], *rows[1][3]]))  # the same weeks twice
    rows += [(50, "US", "failed", rows[0][3]), (51, "US", None, []), (52, "US", None, [("w1", {"zero": 0, "none": None})]),
             (53, "DE", None, [("w1", {"a": 9})]), (54, "DE", None, [(None, {"a.b": 7})]), (55, "DE", None, [(None, {"a.b": 70})])]
    return rows


def test_misfit_is_within_two_percent_of_the_least(spark):
    responses = _responses(spark, _made_up(random.Random(1)))
    found = {r.response_id: r for r in rescale.comparable_factors(responses).collect()}
    seen = _seen(responses)
    factor = {i: r.factor for i, r in found.items() if r.factor}
    assert _misfit(seen, factor) <= 1.02 * _least(seen) + 1e-6 * len(seen)
    assert len(found) == responses.count()
    for empty in (50, 51, 52):
        assert found[empty].component is None and found[empty].factor is None
    assert (found[53].component, found[53].factor) == (53, 1.0)
    assert found[55].component == 54 and found[55].factor == pytest.approx(0.1)
    assert all(found[r.component].factor == 1 for r in found.values() if r.component is not None)


def test_no_responses(spark):
    assert rescale.comparable_factors(_responses(spark, [])).count() == 0


def test_landed_responses_share_one_scale(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = ingest_jobs.comparable_interest(spark, root)
    responses = read_landed(spark, root, "interest_responses")
    assert responses.schema == TABLE_SCHEMAS["interest_responses"]
    seen = _seen(responses)
    factor = {r.response_id: r.factor for r in found.collect() if r.factor}
    assert _misfit(seen, factor) <= 1.02 * _least(seen) + 1e-6 * len(seen)


def test_no_table_is_collected_for_a_join(spark):
    responses = _responses(spark, [(i, "US", None, [("2024-01-07", {"a": 10 + i, "b": 20})]) for i in range(3)])
    factors = rescale.comparable_factors(responses)
    for found in (factors, rescale.rescaled_interest(responses, factors)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    cells = spark.createDataFrame([(1, "m", 1, 1), (1, "m", 2, 1)], "place long, members string, response_id long, times long")
    product = rescale._product(cells, spark.createDataFrame([(1, 1.0), (2, 3.0)], "response_id long, v double"))
    assert {r.response_id: r["product"] for r in product.collect()} == {1: -1.0, 2: 1.0}
    assert "Broadcast" not in product._jdf.queryExecution().executedPlan().toString()
