"""Monthly index, year-over-year growth (row lag and calendar lag) and rankings."""

from __future__ import annotations

from datetime import date

from searchpulse.operators import metrics


def _series(spark, values: dict, keyword="k", geo="US", category="c"):
    rows = [(date(y, m, 1), keyword, v, geo, category, None) for (y, m), v in values.items()]
    return spark.createDataFrame(
        rows, "date date, keyword string, interest_value int, geo string, category string, ingested_at timestamp"
    )


def _months(start, end):
    y, m = start
    while (y, m) <= end:
        yield (y, m)
        m += 1
        if m == 13:
            y, m = y + 1, 1


def test_growth_against_row_twelve_back(spark):
    values = {ym: 10 for ym in _months((2023, 1), (2024, 1))}
    values[(2023, 1)], values[(2024, 1)] = 40, 50
    gold = metrics.gold_notebook(_series(spark, values), "2026-01-12 06:00:00").collect()
    assert [(r.month, r.yoy_growth_pct) for r in gold] == [(date(2024, 1, 1), 25.0)]


def test_zero_previous_value_keeps_row_with_null_growth(spark):
    values = {ym: 10 for ym in _months((2023, 1), (2024, 1))}
    values[(2023, 1)], values[(2024, 1)] = 0, 50
    gold = metrics.gold_notebook(_series(spark, values), "2026-01-12 06:00:00").collect()
    assert [(r.month, r.yoy_growth_pct) for r in gold] == [(date(2024, 1, 1), None)]


def test_gap_shifts_row_lag_but_not_calendar_lag(spark):
    values = {ym: 10 for ym in _months((2023, 1), (2024, 2)) if ym != (2023, 6)}
    values[(2023, 1)], values[(2024, 2)] = 40, 50
    silver = _series(spark, values)
    rows = {r.month: r.yoy_growth_pct for r in metrics.gold_notebook(silver, "2026-01-12").collect()}
    assert date(2024, 1, 1) not in rows
    assert rows[date(2024, 2, 1)] == 25.0
    cal = {r.month: r.yoy_growth_pct for r in metrics.yoy_growth_calendar(silver).collect()}
    assert cal[date(2024, 2, 1)] == 400.0
    assert cal[date(2023, 1, 1)] is None


def test_rank_ties_return_more_than_five(spark):
    rows = [("c", f"k{i}", float(v), 100, 1) for i, v in enumerate([90, 80, 70, 60, 50, 50, 40])]
    stats = spark.createDataFrame(
        rows, "category string, keyword string, overall_avg double, all_time_peak int, active_weeks long"
    )
    ranks = sorted(r["rank"] for r in metrics.top_keywords(stats).collect())
    assert ranks == [1, 2, 3, 4, 5, 5]


def test_rounding_uses_shortest_decimal_form(spark):
    from searchpulse.functions import round2

    got = spark.createDataFrame([(1.005,), (2.675,)], "x double").select(round2("x").alias("r")).collect()
    assert [r.r for r in got] == [1.01, 2.68]
