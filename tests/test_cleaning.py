"""Cleaning, quality report and de-duplication on a small dirty bronze table."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from searchpulse.functions import parse_week_date, plain_week_date
from searchpulse.operators import clean, metrics, quality
from searchpulse.schemas import BRONZE

LOAD1 = datetime(2024, 2, 5, 6, 0)
LOAD2 = datetime(2024, 2, 12, 6, 0)
AUDIT = datetime(2026, 1, 12, 6, 0)

# date, keyword, score, geo, load: every row is in category "apparel".
DIRTY = [
    ("2024-01-07", "Alpha", 50, "US", LOAD1),      # base row
    ("2024-01-07", " alpha ", 60, "US", LOAD2),    # duplicate once normalised; later load wins
    ("2024-01-14", "Alpha", 0, "US", LOAD1),       # zero score
    ("2024-01-21", "Alpha", -1, "US", LOAD1),      # negative
    (None, None, 10, "US", LOAD1),                 # NULL date and keyword
    ("not a date", "Alpha", 10, "US", LOAD1),      # NULL only after parsing
    ("2024-01-28", "Alpha", None, "US", LOAD1),    # NULL score
    ("2024-01-07", "Alpha", 50, "US", LOAD1),      # exact duplicate of the first row
    ("2024-01-07", "Beta", 30, None, LOAD1),       # NULL geo
]


@pytest.fixture()
def bronze(spark):
    rows = [(d, k, s, g, "apparel", t, None) for d, k, s, g, t in DIRTY]
    return spark.createDataFrame(rows, BRONZE)


def test_quality_report(bronze):
    r = quality.quality_report(bronze).collect()[0].asDict()
    assert r == {
        "total_rows": 9, "null_keyword": 1, "null_date": 1, "null_interest": 1,
        "negative_interest": 1, "duplicates": 1, "expected_silver_rows": 4,
    }


def test_notebook_silver_keeps_zero_scores(bronze):
    rows = {(r.date.isoformat(), r.keyword, r.interest_value, r.geo)
            for r in clean.clean_notebook(bronze).collect()}
    assert rows == {("2024-01-07", "alpha", 60, "US"), ("2024-01-14", "alpha", 0, "US"),
                    ("2024-01-07", "beta", 30, None)}


def test_declarative_silver_and_expectation_failures(bronze):
    silver, failures = clean.silver_declarative(bronze, AUDIT)
    rows = {(r.date.isoformat(), r.keyword, r.interest_value) for r in silver.collect()}
    assert rows == {("2024-01-07", "alpha", 60), ("2024-01-07", "beta", 30)}
    f = failures.collect()[0].asDict()
    assert f == {"valid_interest": 0, "valid_keyword": 1, "valid_date": 2}
    assert "is_partial" in silver.columns and "cleaned_at" in silver.columns


def test_monthly_index_differs_between_rule_sets(bronze):
    nb = metrics.monthly_index(clean.clean_notebook(bronze)).filter(F.col("keyword") == "alpha")
    dc, _ = clean.silver_declarative(bronze, AUDIT)
    dm = metrics.monthly_index(dc).filter(F.col("keyword") == "alpha")
    a, b = nb.collect()[0], dm.collect()[0]
    assert (a.avg_interest, a.data_points) == (30.0, 2)
    assert (b.avg_interest, b.data_points) == (60.0, 1)


def test_dedupe_tie_breaks(spark):
    rows = [
        ("2024-01-07", "k", 5, "US", "b", LOAD2, None),
        ("2024-01-07", "k", 5, "US", None, LOAD2, None),
        ("2024-01-07", "k", 5, "US", "a", LOAD2, None),
        ("2024-01-07", "k", 9, "US", "z", LOAD1, None),
    ]
    out = clean.clean_notebook(spark.createDataFrame(rows, BRONZE)).collect()
    assert [(r.interest_value, r.category) for r in out] == [(5, "a")]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-07", "2024-01-07"), ("2024-01-07 00:00:00", "2024-01-07"), ("2023-13-01", None),
    ("31/12/2024", None), ("NaT", None), ("", None), (" 2024-01-07", None), ("2024-1-7", None),
    ("2024-01-07T00:00", None),
])
def test_week_date_parse(spark, text, expected):
    from searchpulse.functions import parse_week_date

    got = spark.createDataFrame([(text,)], "d string").select(parse_week_date("d").alias("p")).first()["p"]
    assert (got.isoformat() if got else None) == expected


def test_keyword_trim_keeps_tabs(spark):
    from searchpulse.functions import normalize_keyword

    got = spark.createDataFrame([("  A\tB  ",)], "k string").select(normalize_keyword("k").alias("n")).first()
    assert got["n"] == "a\tb"


def test_keyword_catalog_keeps_order_and_repeats(spark):
    from searchpulse.sources.catalog import catalog_flatten, keyword_catalog

    config = {"footwear": ["running shoes", "Boots ", "running shoes"], "apparel": ["denim"]}
    rows = [tuple(r) for r in keyword_catalog(spark, config).collect()]
    assert sorted(rows) == sorted([("footwear", "running shoes", 1), ("footwear", "Boots ", 2),
                                   ("footwear", "running shoes", 3), ("apparel", "denim", 1)])
    flat = [tuple(r) for r in catalog_flatten(keyword_catalog(spark, config)).orderBy("ordinal").collect()]
    assert flat == [(1, "apparel", "denim"), (2, "footwear", "running shoes"),
                    (3, "footwear", "Boots "), (4, "footwear", "running shoes")]


@pytest.mark.parametrize("with_partial", [False, True])
def test_packed_order_holds_for_large_scores_and_far_times(spark, with_partial):
    far = datetime(2150, 1, 1)
    rows = [
        ("a", 511, LOAD1, True), ("a", 512, LOAD1, False), ("b", 2_000_000_000, LOAD1, False), ("b", 3, LOAD2, None),
        ("c", 7, far, False), ("c", 600, LOAD2, False), ("d", 5, LOAD1, True), ("d", 5, LOAD1, False), ("d", 4, LOAD1, True),
    ]
    bronze = spark.createDataFrame(
        [("2024-01-07", k, v, "US", "x", t, p) for k, v, t, p in rows], "date string, keyword string, interest_value int, "
        "geo string, category string, ingested_at timestamp, is_partial boolean",
    )
    found = clean.dedupe_latest(bronze, with_partial=with_partial).collect()
    assert {r.keyword: (r.interest_value, r.ingested_at) for r in found} == {
        "a": (512, LOAD1), "b": (3, LOAD2), "c": (7, far), "d": (5, LOAD1),
    }
    if with_partial:
        assert {r.keyword: r.is_partial for r in found} == {"a": False, "b": None, "c": False, "d": False}


def test_unusual_dates_meet_plain_ones(spark):
    # Made-up date texts: the same week in three forms, and texts that a plain cast would take.
    texts = ["2024-01-07", "2024-01-07 00:00:00", "2024-01-07 12:30", "2024-1-07 ", " 2024-1-07", "2024-1-7 7", "02024-1-07",
             "2024-13-01", "1969-12-28", None]
    bronze = spark.createDataFrame(
        [(d, " K" if i % 2 else "k", i, "US", "x", LOAD1, None) for i, d in enumerate(texts)], BRONZE)
    found = sorted((str(r.date), r.keyword, r.interest_value) for r in clean.clean_notebook(bronze).collect())
    assert found == [("1969-12-28", "k", 8), ("2024-01-07", "k", 2)]


def test_quality_report_tells_date_texts_apart(spark):
    # Made-up rows: one repeat, and texts of one day that differ.
    texts = ["2024-01-07", "2024-01-07", "2024-01-07 00:00:00", "2024-01-14", "2019-01-06", "2024-1-07 ", None, None]
    bronze = spark.createDataFrame([(d, "k", 1, None, "x", LOAD1, None) for d in texts], BRONZE)
    report = quality.quality_report(bronze).first()
    assert (report.total_rows, report.null_date, report.duplicates) == (8, 2, 2)


def test_plain_dates_are_never_read_from_other_shapes(spark):
    plain = ["2024-01-07", "2024-01-07 00:00:00"]
    other = ["2024-1-15 ", "2024-1-1 x", "2024-01-1T", "2024-01-1 ", " 2024-1-15", "12024-1-15", "2024-01-1\t", "2024-13-01", "", None]
    rows = spark.createDataFrame([(t,) for t in plain + other], "date string")
    found = {r.date: (r.plain, r.parsed) for r in rows.select("date", plain_week_date("date").alias("plain"), parse_week_date("date").alias("parsed")).collect()}
    assert all(found[t][0] is not None and found[t][0] == found[t][1] for t in plain)
    assert all(found[t][0] is None for t in other)
