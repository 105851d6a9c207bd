"""Reference SQL (DuckDB dialect) for the trending-now, daily-list and story jobs,
over the landed tables registered as views under their own names."""

from __future__ import annotations

from searchpulse.functions.vocab import ANALYSER_RETAIL_TERMS, EXPORT_RETAIL_TERMS
from searchpulse.plans.trending_jobs import DEFAULT_PERIOD_A, DEFAULT_PERIOD_B


def _ts(value) -> str:
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S')}+00'"


def _round2(expr: str) -> str:
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


# Every search of every readable snapshot file, position counted across the file.
SEARCHES_CTE = """WITH files AS (
  SELECT path, file_id, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jt
  FROM trend_snapshot_files
),
list_files AS (
  SELECT path, modified_at, json_extract(body, '$[*]') AS elems FROM files WHERE jt = 'ARRAY'
),
payloads AS (
  SELECT path, modified_at, i - 1 AS element, json_extract_string(e, '$.date') AS snapshot_date,
         json_extract(e, '$.data') AS payload
  FROM (SELECT path, modified_at, unnest(elems) AS e, generate_subscripts(elems, 1) AS i
        FROM list_files
        WHERE list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
           OR len(elems) = 0)
  UNION ALL
  SELECT path, modified_at, 0, NULL, CAST(body AS JSON) FROM files WHERE jt = 'OBJECT'
),
search_rows AS (
  SELECT path, modified_at, element, snapshot_date, s, j
  FROM (SELECT path, modified_at, element, snapshot_date,
               unnest(json_extract(payload, '$.trending_searches[*]')) AS s,
               generate_subscripts(json_extract(payload, '$.trending_searches[*]'), 1) AS j
        FROM payloads)
),
searches AS (
  SELECT path, modified_at,
         regexp_extract(path, 'landing/trending_now/([^/]+)/', 1) AS region,
         snapshot_date,
         CAST(row_number() OVER (PARTITION BY path ORDER BY element, j) - 1 AS INTEGER) AS position,
         json_extract_string(s, '$.query') AS query,
         TRY_CAST(json_extract(s, '$.search_volume') AS BIGINT) AS search_volume,
         TRY_CAST(json_extract(s, '$.increase_percentage') AS BIGINT) AS increase_percentage,
         TRY_CAST(json_extract(s, '$.active') AS BOOLEAN) AS active,
         TRY_CAST(json_extract(s, '$.start_timestamp') AS BIGINT) AS start_timestamp,
         CASE WHEN json_type(s, '$.categories') = 'ARRAY' THEN
           list_transform(json_extract(s, '$.categories[*]'),
             lambda c: {'id': TRY_CAST(json_extract(c, '$.id') AS INTEGER),
                        'name': json_extract_string(c, '$.name')}) END AS categories,
         CASE WHEN json_type(s, '$.trend_breakdown') = 'ARRAY' THEN
           list_transform(json_extract(s, '$.trend_breakdown[*]'),
             lambda x: json_extract_string(x, '$')) END AS trend_breakdown
  FROM search_rows
)"""

FLAT_CTE = """,
flat AS (
  SELECT path, position, modified_at AS timestamp, region, coalesce(query, '') AS query,
         coalesce(search_volume, 0) AS search_volume,
         coalesce(increase_percentage, 0) AS increase_percentage,
         coalesce(active, false) AS active,
         coalesce(array_to_string(list_transform(categories, lambda c: coalesce(c.name, '')), ', '), '')
           AS categories,
         coalesce(array_to_string(trend_breakdown[1:5], ', '), '') AS related_queries
  FROM searches
)"""

SNAPSHOT_INGEST_SQL = SEARCHES_CTE + """
SELECT path, region, snapshot_date, position, query, search_volume, increase_percentage, active,
       start_timestamp, categories, trend_breakdown
FROM searches
"""

LATEST_SNAPSHOT_SQL = SEARCHES_CTE + """
SELECT path, position, query, search_volume, increase_percentage FROM searches
WHERE path = (SELECT path FROM trend_snapshot_files ORDER BY modified_at DESC, path DESC LIMIT 1)
"""

TRENDING_SUMMARY_SQL = SEARCHES_CTE + """
SELECT count(*) AS searches, CAST(coalesce(sum(coalesce(search_volume, 0)), 0) AS BIGINT) AS total_volume,
       coalesce(CAST(round_even(avg(coalesce(increase_percentage, 0)), 0) AS DOUBLE), 0.0) AS avg_increase,
       min(snapshot_date) AS first_date
FROM searches
"""

TOP_BY_VOLUME_SQL = SEARCHES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(search_volume, 0) DESC, path, position) AS INTEGER) AS rank,
       path, position, query, coalesce(search_volume, 0) AS search_volume, increase_percentage
FROM searches ORDER BY rank LIMIT 20
"""

CATEGORY_COUNTS_SQL = SEARCHES_CTE + """,
occ AS (
  SELECT path, position, k, query, coalesce(categories[k].name, 'Unknown') AS category
  FROM (SELECT *, generate_subscripts(categories, 1) AS k FROM searches)
)
SELECT category, count(*) AS searches,
       list(query ORDER BY path, position, k)[1:3] AS sample_queries
FROM occ GROUP BY category
"""

RELATED_QUERY_COUNTS_SQL = SEARCHES_CTE + """
SELECT entry, count(*) AS occurrences
FROM (SELECT unnest(trend_breakdown) AS entry FROM searches) WHERE entry IS NOT NULL
GROUP BY entry
"""



def _any_term(expr: str, terms) -> str:
    return "(" + " OR ".join(f"contains(lower({expr}), '{t}')" for t in terms) + ")"


RETAIL_BY_CONTEXT_SQL = SEARCHES_CTE + f"""
SELECT path, position, query FROM searches
WHERE coalesce({_any_term('query', ANALYSER_RETAIL_TERMS)}, false)
   OR coalesce({_any_term("array_to_string(trend_breakdown, ' ')", ANALYSER_RETAIL_TERMS)}, false)
"""

FLAT_TRENDS_EXPORT_SQL = SEARCHES_CTE + FLAT_CTE + """
SELECT * FROM flat
"""

RETAIL_TRENDS_EXPORT_SQL = SEARCHES_CTE + FLAT_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY search_volume DESC, path, position) AS INTEGER) AS rank,
       path, position, region, query, search_volume, increase_percentage, categories
FROM flat WHERE {_any_term('query', EXPORT_RETAIL_TERMS)}
ORDER BY rank LIMIT 10
"""

CATEGORY_COMBO_COUNTS_SQL = SEARCHES_CTE + FLAT_CTE + """
SELECT categories, count(*) AS searches FROM flat GROUP BY categories
"""

TRENDING_DIGEST_SQL = SEARCHES_CTE.split(",\nsearch_rows AS")[0] + """,
tr AS (
  SELECT path, element, s, j
  FROM (SELECT path, element, unnest(json_extract(payload, '$.trending_searches[*]')) AS s,
               generate_subscripts(json_extract(payload, '$.trending_searches[*]'), 1) AS j
        FROM payloads)
),
rt AS (
  SELECT path, element, s, j
  FROM (SELECT path, element, unnest(json_extract(payload, '$.realtime_searches[*]')) AS s,
               generate_subscripts(json_extract(payload, '$.realtime_searches[*]'), 1) AS j
        FROM payloads)
)
SELECT path, element, 'trending' AS section, CAST(j AS INTEGER) AS position,
       coalesce(json_extract_string(s, '$.query'), 'N/A') AS query,
       coalesce(TRY_CAST(json_extract(s, '$.search_volume') AS BIGINT), 0) AS search_volume,
       coalesce(TRY_CAST(json_extract(s, '$.increase_percentage') AS BIGINT), 0) AS increase_percentage,
       CASE WHEN json_array_length(s, '$.categories') > 0 THEN
         array_to_string(list_transform(json_extract(s, '$.categories[*]'),
           lambda c: coalesce(json_extract_string(c, '$.name'), 'N/A')), ', ') END AS categories,
       CASE WHEN json_array_length(s, '$.trend_breakdown') > 0 THEN
         array_to_string(list_transform(json_extract(s, '$.trend_breakdown[*]'),
           lambda x: json_extract_string(x, '$'))[1:3], ', ') END AS related,
       CAST(NULL AS VARCHAR) AS traffic
FROM tr WHERE j <= 15
UNION ALL
SELECT path, element, 'realtime', CAST(j AS INTEGER),
       coalesce(json_extract_string(s, '$.query'), 'N/A'), NULL, NULL, NULL, NULL,
       coalesce(json_extract_string(s, '$.formatted_traffic'), 'N/A')
FROM rt WHERE j <= 10
"""

_NORMALIZED = """,
norm AS (
  SELECT *, trim(lower(query)) AS q, CAST(timezone('UTC', modified_at) AS DATE) AS day
  FROM searches WHERE query IS NOT NULL
)"""

TREND_PERSISTENCE_SQL = SEARCHES_CTE + _NORMALIZED + """,
days AS (SELECT region, q, day, max(search_volume) AS v FROM norm GROUP BY ALL),
isl AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY region, q ORDER BY day) AS INTEGER) AS island
  FROM days
),
runs AS (SELECT region, q, island, count(*) AS streak FROM isl GROUP BY ALL)
SELECT d.region, d.q AS query, d.days_seen, d.first_day, d.last_day, r.longest_streak, d.max_volume
FROM (SELECT region, q, count(*) AS days_seen, min(day) AS first_day, max(day) AS last_day,
             max(v) AS max_volume FROM days GROUP BY ALL) d
JOIN (SELECT region, q, max(streak) AS longest_streak FROM runs GROUP BY ALL) r USING (region, q)
"""

CROSS_REGION_TRENDS_SQL = SEARCHES_CTE + _NORMALIZED + """
SELECT day, q AS query, count(DISTINCT region) AS regions,
       list_sort(list(DISTINCT region)) AS region_list,
       CAST(sum(coalesce(search_volume, 0)) AS BIGINT) AS total_volume
FROM norm GROUP BY day, q HAVING count(DISTINCT region) >= 3
"""

CATEGORY_SHARE_BY_REGION_SQL = SEARCHES_CTE + """,
c AS (
  SELECT region, coalesce(categories[1].name, 'Unknown') AS category, count(*) AS searches
  FROM searches GROUP BY ALL
)
SELECT region, category, searches,
       searches * 100.0 / sum(searches) OVER (PARTITION BY region) AS share_pct
FROM c
"""

PERIOD_COMPARISON_SQL = SEARCHES_CTE + f""",
p AS (
  SELECT trim(lower(query)) AS q, coalesce(search_volume, 0) AS v,
         modified_at >= {_ts(DEFAULT_PERIOD_A[0])} AND modified_at < {_ts(DEFAULT_PERIOD_A[1])} AS in_a,
         modified_at >= {_ts(DEFAULT_PERIOD_B[0])} AND modified_at < {_ts(DEFAULT_PERIOD_B[1])} AS in_b
  FROM searches WHERE query IS NOT NULL
),
agg AS (
  SELECT q, CAST(sum(CASE WHEN in_a THEN v ELSE 0 END) AS BIGINT) AS volume_a,
         CAST(sum(CASE WHEN in_b THEN v ELSE 0 END) AS BIGINT) AS volume_b,
         count(*) FILTER (WHERE in_a) AS appearances_a, count(*) FILTER (WHERE in_b) AS appearances_b
  FROM p WHERE in_a OR in_b GROUP BY q
)
SELECT q AS query, volume_a, volume_b, appearances_a, appearances_b,
       {_round2('(volume_b - volume_a) / CAST(NULLIF(volume_a, 0) AS DOUBLE) * 100')} AS change_pct
FROM agg
"""

KEYWORD_VOLUME_ENRICHMENT_SQL = SEARCHES_CTE + FLAT_CTE + """,
parsed AS (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         trim(lower(keyword)) AS keyword, interest_value, geo, category, ingested_at
  FROM bronze_trends
),
silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, keyword, geo
              ORDER BY ingested_at DESC, interest_value DESC, category ASC NULLS LAST) AS rn
    FROM parsed WHERE date IS NOT NULL AND keyword IS NOT NULL AND interest_value IS NOT NULL
      AND interest_value >= 0) WHERE rn = 1
)
SELECT s.date, s.keyword, s.geo, s.interest_value, s.category, f.query, f.search_volume,
       f.increase_percentage
FROM silver s LEFT JOIN flat f ON s.keyword IS NOT DISTINCT FROM f.query
"""

DAILY_CTE = """WITH daily AS (
  SELECT l.list_id, CAST(t.i AS INTEGER) AS rank, t.term AS search_term, l.country,
         c.country_code, l.collected_at
  FROM daily_trend_lists l
  JOIN (SELECT DISTINCT country_name, country_code FROM countries) c ON l.country = c.country_name,
  LATERAL (SELECT unnest(l.terms) AS term, generate_subscripts(l.terms, 1) AS i) t
)"""

DAILY_TRENDING_INGEST_SQL = DAILY_CTE + """
SELECT list_id, rank, search_term, country, country_code, collected_at FROM daily
"""

TRENDS_PER_COUNTRY_SQL = DAILY_CTE + """
SELECT country, count(*) AS trends FROM daily GROUP BY country
"""

TOP_PER_COUNTRY_SQL = DAILY_CTE + """
SELECT * FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country
                  ORDER BY rank, collected_at DESC, list_id) AS INTEGER) AS position,
         list_id, rank, search_term, collected_at
  FROM daily) WHERE position <= 5
"""

TRENDING_WORDS_SQL = DAILY_CTE + """,
tokens AS (
  SELECT collected_at, list_id, rank, k, w FROM (
    SELECT collected_at, list_id, rank, unnest(regexp_split_to_array(lower(search_term), '\\s+')) AS w,
           generate_subscripts(regexp_split_to_array(lower(search_term), '\\s+'), 1) AS k
    FROM daily WHERE search_term IS NOT NULL) WHERE w <> ''
),
counts AS (
  SELECT w, count(*) AS occurrences, min((collected_at, list_id, rank, k)) AS first_seen
  FROM tokens GROUP BY w
),
top AS (
  SELECT w, occurrences,
         CAST(row_number() OVER (ORDER BY occurrences DESC, first_seen) AS INTEGER) AS place
  FROM counts ORDER BY place LIMIT 10
)
SELECT w AS word, occurrences, place FROM top WHERE length(w) >= 4
"""

HEAVY_HITTER_TERMS_SQL = DAILY_CTE + """
SELECT trim(lower(search_term)) AS term, count(*) AS occurrences FROM daily
WHERE search_term IS NOT NULL AND trim(lower(search_term)) <> ''
GROUP BY 1 ORDER BY occurrences DESC, term LIMIT 100
"""

REALTIME_STORY_SUMMARY_SQL = """
SELECT story_id, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       count(DISTINCT collected_at) AS polls, list_sort(list(DISTINCT geo)) AS geos,
       arg_min(title, (-epoch_us(collected_at), title)) FILTER (WHERE title IS NOT NULL) AS latest_title
FROM realtime_stories GROUP BY story_id
"""

UNKNOWN_COUNTRIES_SQL = """
SELECT country, count(*) AS lists FROM daily_trend_lists
WHERE country NOT IN (SELECT country_name FROM countries) GROUP BY country
"""

SNAPSHOT_ERRORS_SQL = SEARCHES_CTE.split(",\nsearch_rows AS")[0] + """
SELECT path, element, json_extract_string(payload, '$.error') AS error FROM payloads
WHERE json_extract_string(payload, '$.error') IS NOT NULL
"""

REALTIME_TRENDING_INGEST_SQL = """
SELECT story_id, title, entity_names, geo, collected_at FROM realtime_stories
"""
