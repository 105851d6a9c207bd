"""Reference SQL (DuckDB dialect) for the layer jobs, over the landed tables
registered as views under their own names. Tests run these next to the Spark
jobs and compare the results.

DuckDB rounds doubles on their binary value, while Spark rounds the shortest
decimal form (1.005 -> 1.01); the SQL rounds through text to match.
"""

from __future__ import annotations

from datetime import datetime

from searchpulse.plans.layer_jobs import DEFAULT_AS_OF, DEFAULT_RUN_TIME


def _ts(value: datetime) -> str:
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S')}+00'"


RUN_TIME = _ts(DEFAULT_RUN_TIME)


def round2(expr: str) -> str:
    """Round half-up to 2 places on the shortest decimal text of a double."""
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


PARSED_BRONZE = """
parsed AS (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         trim(lower(keyword)) AS keyword, interest_value, geo, category, ingested_at, is_partial
  FROM bronze_trends
),
valid AS (
  SELECT * FROM parsed
  WHERE date IS NOT NULL AND keyword IS NOT NULL AND interest_value IS NOT NULL
    AND interest_value >= 0
)"""

RANKED = """row_number() OVER (PARTITION BY date, keyword, geo
                   ORDER BY ingested_at DESC, interest_value DESC, category ASC NULLS LAST)"""

RANKED_DECLARATIVE = """row_number() OVER (PARTITION BY date, keyword, geo
                   ORDER BY ingested_at DESC, interest_value DESC, category ASC NULLS LAST,
                            is_partial ASC NULLS LAST)"""

# Notebook silver: valid rows, one per (date, keyword, geo).
NOTEBOOK_SILVER_CTE = f"""WITH {PARSED_BRONZE},
silver AS (
  SELECT date, keyword, interest_value, geo, category, ingested_at
  FROM (SELECT *, {RANKED} AS rn FROM valid) WHERE rn = 1
)"""

MONTHLY_CTE = f""",
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, keyword, geo,
         {round2('avg(interest_value)')} AS avg_interest,
         max(interest_value) AS peak_interest, min(interest_value) AS min_interest,
         count(*) AS data_points
  FROM silver GROUP BY 1, 2, 3, 4
),
growth AS (
  SELECT *, lag(avg_interest, 12) OVER (PARTITION BY keyword, geo
                                        ORDER BY month, category NULLS FIRST) AS prev_year_interest
  FROM monthly
),
gold AS (
  SELECT month, category, keyword, geo, avg_interest, peak_interest, min_interest, data_points,
         prev_year_interest,
         {round2('(avg_interest - prev_year_interest) / NULLIF(prev_year_interest, 0) * 100')}
           AS yoy_growth_pct
  FROM growth
)"""

QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE keyword IS NULL) AS null_keyword,
         count(*) FILTER (WHERE date IS NULL) AS null_date,
         count(*) FILTER (WHERE interest_value IS NULL) AS null_interest,
         count(*) FILTER (WHERE interest_value < 0) AS negative_interest,
         count(DISTINCT (date, keyword, geo)) AS keys
  FROM bronze_trends
)
SELECT total_rows, null_keyword, null_date, null_interest, negative_interest,
       total_rows - keys AS duplicates,
       total_rows - null_keyword - null_date - null_interest - negative_interest
         - (total_rows - keys) AS expected_silver_rows
FROM t
"""

BRONZE_COUNTS_SQL = """
SELECT category, geo, count(*) AS rows FROM bronze_trends GROUP BY category, geo
"""

SILVER_PROFILE_SQL = NOTEBOOK_SILVER_CTE + """
SELECT category, count(*) AS rows, count(DISTINCT keyword) AS unique_keywords,
       min(date) AS earliest_date, max(date) AS latest_date, avg(interest_value) AS avg_interest
FROM silver GROUP BY category
"""

KEYWORD_STATS_SQL = NOTEBOOK_SILVER_CTE + f"""
SELECT category, keyword, {round2('avg(interest_value)')} AS overall_avg,
       max(interest_value) AS all_time_peak, count(DISTINCT date) AS active_weeks
FROM silver GROUP BY category, keyword
"""

TOP_KEYWORDS_SQL = NOTEBOOK_SILVER_CTE + f""",
stats AS (
  SELECT category, keyword, {round2('avg(interest_value)')} AS overall_avg,
         max(interest_value) AS all_time_peak, count(DISTINCT date) AS active_weeks
  FROM silver GROUP BY category, keyword
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY overall_avg DESC) AS INTEGER) AS rank
  FROM stats
) WHERE rank <= 5
"""

GOLD_MONTHLY_NOTEBOOK_SQL = NOTEBOOK_SILVER_CTE + MONTHLY_CTE + f"""
SELECT month, category, keyword, geo, avg_interest, peak_interest, min_interest, data_points,
       yoy_growth_pct, {RUN_TIME} AS updated_at
FROM gold WHERE prev_year_interest IS NOT NULL
"""

DECLARATIVE_SILVER_CTE = f"""WITH {PARSED_BRONZE},
deduped AS (
  SELECT * FROM (SELECT *, {RANKED_DECLARATIVE} AS rn FROM parsed WHERE interest_value > 0) WHERE rn = 1
),
silver AS (
  SELECT date, keyword, interest_value, geo, category, ingested_at, is_partial FROM deduped
  WHERE interest_value >= 0 AND keyword IS NOT NULL AND date IS NOT NULL
)"""

GOLD_MONTHLY_DECLARATIVE_SQL = DECLARATIVE_SILVER_CTE + MONTHLY_CTE + f"""
SELECT *, {RUN_TIME} AS updated_at FROM gold
"""

SILVER_DECLARATIVE_SQL = DECLARATIVE_SILVER_CTE + f"""
SELECT *, {RUN_TIME} AS cleaned_at FROM silver
"""

LATEST_YOY_SQL = NOTEBOOK_SILVER_CTE + MONTHLY_CTE + """
SELECT category, keyword, month, geo, avg_interest, yoy_growth_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY category, keyword
                               ORDER BY month DESC, geo ASC NULLS LAST) AS rn
  FROM gold WHERE prev_year_interest IS NOT NULL AND yoy_growth_pct IS NOT NULL
) WHERE rn = 1
"""

TOP_MOVERS_SQL = NOTEBOOK_SILVER_CTE + MONTHLY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY yoy_growth_pct DESC NULLS LAST, month ASC NULLS LAST,
                               category ASC NULLS LAST, keyword ASC NULLS LAST,
                               geo ASC NULLS LAST) AS INTEGER) AS rank,
       month, category, keyword, geo, avg_interest, yoy_growth_pct
FROM gold WHERE prev_year_interest IS NOT NULL
ORDER BY rank LIMIT 20
"""

YOY_GROWTH_CALENDAR_SQL = NOTEBOOK_SILVER_CTE + f""",
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, keyword, geo,
         {round2('avg(interest_value)')} AS avg_interest
  FROM silver GROUP BY 1, 2, 3, 4
)
SELECT m.month, m.category, m.keyword, m.geo, m.avg_interest, p.avg_interest AS prev_year_interest,
       {round2('(m.avg_interest - p.avg_interest) / NULLIF(p.avg_interest, 0) * 100')}
         AS yoy_growth_pct
FROM monthly m LEFT JOIN monthly p
  ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
 AND p.category IS NOT DISTINCT FROM m.category
 AND p.keyword = m.keyword AND p.geo IS NOT DISTINCT FROM m.geo
"""

KEYWORD_COVERAGE_SQL = f"WITH {PARSED_BRONZE}" + """
SELECT keyword, count(DISTINCT geo) AS geos, count(DISTINCT ingested_at) AS runs,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS weeks,
       count(*) AS rows
FROM valid GROUP BY keyword
"""

REVISION_REPORT_SQL = f"WITH {PARSED_BRONZE}" + """
SELECT date, keyword, geo, count(DISTINCT ingested_at) AS loads,
       count(DISTINCT interest_value) AS distinct_values,
       min(interest_value) AS min_value, max(interest_value) AS max_value,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_max(interest_value, (ingested_at, interest_value)) AS latest_value
FROM valid GROUP BY date, keyword, geo
"""

LATE_ARRIVAL_REPORT_SQL = f"WITH {PARSED_BRONZE}" + """
SELECT ingested_at, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', date,
                               CAST(timezone('UTC', ingested_at) AS DATE)) > 400) AS late_rows,
       min(date) AS oldest_date
FROM parsed WHERE date IS NOT NULL GROUP BY ingested_at
"""

PARTIAL_WEEK_REVISIONS_SQL = f"WITH {PARSED_BRONZE}" + """,
partial AS (
  SELECT date, keyword, geo, ingested_at AS partial_ingested_at, max(interest_value) AS partial_value
  FROM valid WHERE is_partial GROUP BY ALL
),
complete AS (
  SELECT date, keyword, geo, ingested_at, interest_value FROM valid
  WHERE is_partial IS NULL OR NOT is_partial
)
SELECT p.date, p.keyword, p.geo, p.partial_ingested_at, p.partial_value, f.final_value,
       f.final_value - p.partial_value AS change
FROM partial p
JOIN LATERAL (
  SELECT interest_value AS final_value FROM complete c
  WHERE c.date = p.date AND c.keyword = p.keyword AND c.geo IS NOT DISTINCT FROM p.geo
    AND c.ingested_at > p.partial_ingested_at
  ORDER BY c.ingested_at DESC, c.interest_value DESC LIMIT 1
) f ON TRUE
"""

SILVER_AS_OF_SQL = f"""WITH bronze_at AS (
  SELECT * FROM bronze_trends WHERE ingested_at <= {_ts(DEFAULT_AS_OF)}
),""" + PARSED_BRONZE.replace("FROM bronze_trends", "FROM bronze_at") + f""",
silver AS (
  SELECT date, keyword, interest_value, geo, category, ingested_at
  FROM (SELECT *, {RANKED} AS rn FROM valid) WHERE rn = 1
)
SELECT * FROM silver
"""

SPIKE_ALERTS_SQL = NOTEBOOK_SILVER_CTE + """,
framed AS (
  SELECT keyword, geo, date, interest_value,
         avg(interest_value) OVER w AS baseline, count(*) OVER w AS n
  FROM silver
  WINDOW w AS (PARTITION BY keyword, geo ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT keyword, geo, date, interest_value, baseline FROM framed
WHERE n >= 4 AND interest_value >= 50 AND interest_value >= 2.0 * baseline
"""

KEYWORD_SEASONALITY_SQL = NOTEBOOK_SILVER_CTE + """,
monthly AS (
  SELECT date_trunc('month', date) AS month, keyword, geo, avg(interest_value) AS m
  FROM silver GROUP BY 1, 2, 3
),
cal AS (
  SELECT keyword, geo, month(month) AS cm, avg(m) AS s, count(*) AS months
  FROM monthly GROUP BY 1, 2, 3
)
SELECT keyword, geo, sum(months) AS months_covered,
       CAST(arg_max(cm, (s, -cm)) AS INTEGER) AS peak_month,
       CAST(arg_min(cm, (s, cm)) AS INTEGER) AS trough_month,
       max(s) / NULLIF(min(s), 0) AS seasonality_ratio
FROM cal GROUP BY keyword, geo
"""

SILVER_CLEAN_UPSERT_SQL = NOTEBOOK_SILVER_CTE + f"""
SELECT *, {RUN_TIME} AS cleaned_at FROM silver
"""

SILVER_UPSERT_PLAIN_SQL = NOTEBOOK_SILVER_CTE + """
SELECT * FROM silver
UNION ALL
SELECT * FROM silver WHERE geo IS NULL
"""

MONTHLY_INDEX_SQL = NOTEBOOK_SILVER_CTE + MONTHLY_CTE + """
SELECT * FROM monthly
"""

EXPECTATION_FAILURES_SQL = f"WITH {PARSED_BRONZE}" + f""",
deduped AS (
  SELECT * FROM (SELECT *, {RANKED_DECLARATIVE} AS rn FROM parsed WHERE interest_value > 0) WHERE rn = 1
)
SELECT count(*) FILTER (WHERE NOT coalesce(interest_value >= 0, false)) AS valid_interest,
       count(*) FILTER (WHERE keyword IS NULL) AS valid_keyword,
       count(*) FILTER (WHERE date IS NULL) AS valid_date
FROM deduped
"""
