"""Reference SQL (DuckDB dialect) for the streaming jobs: the final table of
each stream equals a batch query over everything that has landed."""

from __future__ import annotations

from searchpulse.plans import ingest_sql, layer_sql, trending_sql

BRONZE_STREAM_INGEST_SQL = ingest_sql.POINTS_CTE + """
SELECT l.date, l.keyword, l.interest_value, l.geo, c.category, l.requested_at AS ingested_at,
       l.is_partial
FROM long l LEFT JOIN (SELECT DISTINCT keyword, category FROM keyword_catalog) c
  ON l.keyword = c.keyword
"""

DAILY_TRENDING_STREAM_SQL = trending_sql.DAILY_TRENDING_INGEST_SQL

SILVER_STREAM_UPSERT_SQL = layer_sql.NOTEBOOK_SILVER_CTE + """
SELECT * FROM silver
"""

REALTIME_FIRST_SIGHTINGS_SQL = """
SELECT story_id, title, geo, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY story_id
            ORDER BY collected_at, geo ASC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM realtime_stories) WHERE rn = 1
"""

SNAPSHOT_STREAM_CATEGORY_COUNTS_SQL = trending_sql.SEARCHES_CTE + """
SELECT coalesce(c.name, 'Unknown') AS category, count(*) AS searches
FROM (SELECT unnest(categories) AS c FROM searches) GROUP BY 1
"""
