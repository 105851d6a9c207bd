"""Reference SQL (DuckDB dialect) for the ingest jobs, over the landed tables
registered as views under their own names."""

from __future__ import annotations

from searchpulse.plans.layer_jobs import DEFAULT_RUN_TIME

RUN_TIME = f"TIMESTAMPTZ '{DEFAULT_RUN_TIME.strftime('%Y-%m-%d %H:%M:%S')}+00'"

POINTS_CTE = """WITH pts AS (
  SELECT response_id, requested_at, geo, unnest(points) AS p
  FROM interest_responses WHERE error IS NULL AND len(points) > 0
),
points AS (
  SELECT response_id, requested_at, geo, p.date AS date, p.is_partial AS is_partial,
         unnest(map_entries(p.scores)) AS e
  FROM pts
),
long AS (
  SELECT response_id, requested_at, geo, date, is_partial, e.key AS keyword, e.value AS interest_value
  FROM points
)"""

PLACES_CTE = """WITH places AS (
  SELECT response_id, geo, resolution, place_name, place_code, e.key AS keyword,
         e.value AS interest_value
  FROM (SELECT *, unnest(map_entries(scores)) AS e FROM region_breakdowns)
)"""

RELATED_CTE = """WITH per_kw AS (
  SELECT response_id, geo, fetched_at, e.key AS keyword, e.value AS lists
  FROM (SELECT *, unnest(map_entries(related)) AS e FROM related_responses)
),
related AS (
  SELECT response_id, geo, fetched_at, keyword, 'top' AS kind, CAST(i - 1 AS INTEGER) AS position,
         item.query AS query, item.value AS value
  FROM (SELECT *, unnest(lists.top) AS item, generate_subscripts(lists.top, 1) AS i FROM per_kw)
  UNION ALL
  SELECT response_id, geo, fetched_at, keyword, 'rising', CAST(i - 1 AS INTEGER), item.query, item.value
  FROM (SELECT *, unnest(lists.rising) AS item, generate_subscripts(lists.rising, 1) AS i FROM per_kw)
)"""

BRONZE_INGEST_SQL = POINTS_CTE + f"""
SELECT l.date, l.keyword, l.interest_value, l.geo, c.category, {RUN_TIME} AS ingested_at, l.is_partial
FROM long l LEFT JOIN (SELECT DISTINCT keyword, category FROM keyword_catalog) c
  ON l.keyword = c.keyword
"""

MULTI_COUNTRY_INTEREST_SQL = POINTS_CTE + """
SELECT l.date, l.keyword, l.interest_value, l.geo, c.country_name, '' AS category
FROM long l JOIN (SELECT DISTINCT ON (geo) geo, country_name FROM countries ORDER BY geo) c
  ON l.geo = c.geo
"""

FETCH_ERROR_REPORT_SQL = """
SELECT geo, outcome, error, count(*) AS responses,
       CAST(coalesce(sum(coalesce(len(keywords), 0)), 0) AS BIGINT) AS keywords,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM (SELECT *, CASE WHEN error IS NOT NULL THEN 'error'
                     WHEN points IS NULL OR len(points) = 0 THEN 'empty'
                     ELSE 'ok' END AS outcome
      FROM interest_responses)
GROUP BY geo, outcome, error
"""

REGION_INTEREST_INGEST_SQL = PLACES_CTE + """
SELECT * FROM places
"""

REGIONAL_HEATMAP_SQL = PLACES_CTE + """
SELECT geo, resolution, place_name, place_code, keyword, count(*) AS responses,
       count(interest_value) AS scored, avg(interest_value) AS mean_interest,
       max(interest_value) AS max_interest
FROM places GROUP BY ALL
"""

RELATED_QUERIES_INGEST_SQL = RELATED_CTE + """
SELECT * FROM related
"""

BREAKOUT_QUERIES_SQL = RELATED_CTE + """
SELECT response_id, geo, fetched_at, keyword, position, query, value
FROM related WHERE kind = 'rising' AND value > 5000
"""

RELATED_QUERY_FREQUENCY_SQL = RELATED_CTE + """
SELECT kind, trim(lower(query)) AS query, count(*) AS occurrences, count(DISTINCT keyword) AS keywords,
       count(DISTINCT response_id) AS responses, max(value) AS max_value
FROM related WHERE query IS NOT NULL GROUP BY 1, 2
"""

CATALOG_FLATTEN_SQL = """
SELECT row_number() OVER (ORDER BY category, position, keyword) AS ordinal, category, keyword
FROM keyword_catalog
"""

CATALOG_CONFLICTS_SQL = """
SELECT trim(lower(keyword)) AS keyword, count(*) AS listings,
       list_sort(list(DISTINCT category)) AS categories,
       list_sort(list(DISTINCT keyword)) AS spellings
FROM keyword_catalog GROUP BY 1 HAVING count(*) > 1
"""

COMPANY_SNAPSHOT_SQL = PLACES_CTE + """,
primary_geo AS (SELECT geo FROM countries WHERE position = 1 LIMIT 1),
keys AS (SELECT DISTINCT company, keyword FROM companies)
SELECT k.company, lower(p.resolution) AS section, p.response_id, p.keyword, p.place_name,
       p.place_code, p.interest_value
FROM places p JOIN keys k ON p.keyword = k.keyword
WHERE (p.resolution IN ('REGION', 'CITY') AND p.geo = (SELECT geo FROM primary_geo))
   OR (p.resolution = 'COUNTRY' AND p.geo = '')
"""

COMPLETE_DATASET_SQL = """
WITH g AS (SELECT geo FROM countries WHERE position = 1 LIMIT 1),
keys AS (SELECT DISTINCT keyword FROM companies),
pts AS (
  SELECT response_id, geo, unnest(points) AS p
  FROM interest_responses WHERE error IS NULL AND len(points) > 0
),
long AS (SELECT geo, unnest(map_keys(p.scores)) AS keyword FROM pts),
places AS (
  SELECT geo, resolution, unnest(map_keys(scores)) AS keyword FROM region_breakdowns
),
rel AS (
  SELECT e.key AS keyword,
         coalesce(len(e.value.top), 0) + coalesce(len(e.value.rising), 0) AS n
  FROM (SELECT unnest(map_entries(related)) AS e FROM related_responses
        WHERE geo = (SELECT geo FROM g))
),
sizes AS (
  SELECT 'interest_over_time' AS dataset, count(*) AS size FROM long
   WHERE geo = (SELECT geo FROM g) AND keyword IN (SELECT keyword FROM keys)
  UNION ALL
  SELECT 'interest_by_region', count(*) FROM places
   WHERE resolution = 'REGION' AND geo = (SELECT geo FROM g) AND keyword IN (SELECT keyword FROM keys)
  UNION ALL
  SELECT 'interest_by_city', count(*) FROM places
   WHERE resolution = 'CITY' AND geo = (SELECT geo FROM g) AND keyword IN (SELECT keyword FROM keys)
  UNION ALL
  SELECT 'related_queries', count(DISTINCT keyword) FROM rel
   WHERE n > 0 AND keyword IN (SELECT keyword FROM keys)
  UNION ALL
  SELECT 'multi_country', count(*) FROM long
   WHERE geo IN (SELECT geo FROM countries) AND keyword IN (SELECT keyword FROM keys)
)
SELECT dataset, size, count(*) OVER () AS total_datasets,
       (SELECT count(*) FROM keys) AS total_keywords
FROM sizes WHERE size > 0
"""

INTEREST_OVER_TIME_SQL = POINTS_CTE + """
SELECT response_id, geo, date, is_partial, keyword, interest_value FROM long
"""

INTEREST_BY_REGION_SQL = PLACES_CTE + """
SELECT * FROM places WHERE resolution = 'REGION'
"""

INTEREST_BY_CITY_SQL = PLACES_CTE + """
SELECT * FROM places WHERE resolution = 'CITY'
"""

INTEREST_BY_COUNTRY_SQL = PLACES_CTE + """
SELECT * FROM places WHERE resolution = 'COUNTRY' AND geo = ''
"""
