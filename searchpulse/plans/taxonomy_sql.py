"""Reference SQL (DuckDB dialect) for the taxonomy jobs, over the landed tables
registered as views under their own names."""

from __future__ import annotations

from searchpulse.functions.vocab import TAXONOMY_RETAIL_WORDS
from searchpulse.plans.layer_jobs import DEFAULT_RUN_TIME
from searchpulse.plans.taxonomy_jobs import DEFAULT_PATTERN

NODES_CTE = """WITH RECURSIVE nodes(export_id, node_path, node, id, name, full_path, depth, parent_id,
                     parent_name) AS (
  SELECT export_id, [CAST(i - 1 AS INTEGER)], c, TRY_CAST(json_extract(c, '$.id') AS INTEGER),
         coalesce(json_extract_string(c, '$.name'), ''), coalesce(json_extract_string(c, '$.name'), ''),
         0, CAST(NULL AS INTEGER), '(root)'
  FROM (SELECT export_id, unnest(json_extract(body, '$.children[*]')) AS c,
               generate_subscripts(json_extract(body, '$.children[*]'), 1) AS i
        FROM taxonomy_exports WHERE json_valid(body))
  UNION ALL
  SELECT p.export_id, list_append(p.node_path, CAST(k.i - 1 AS INTEGER)), k.c,
         TRY_CAST(json_extract(k.c, '$.id') AS INTEGER),
         coalesce(json_extract_string(k.c, '$.name'), ''),
         CASE WHEN p.full_path = '' THEN coalesce(json_extract_string(k.c, '$.name'), '')
              ELSE regexp_replace(p.full_path || ' > ' || coalesce(json_extract_string(k.c, '$.name'), ''),
                                  '^[ >]+', '') END,
         p.depth + 1, p.id, CASE WHEN p.full_path = '' THEN '(root)' ELSE p.full_path END
  FROM nodes p,
       LATERAL (SELECT unnest(json_extract(p.node, '$.children[*]')) AS c,
                       generate_subscripts(json_extract(p.node, '$.children[*]'), 1) AS i) k
),
rows AS (
  SELECT export_id, node_path, id, name, full_path, CAST(depth AS INTEGER) AS depth, parent_id, parent_name
  FROM nodes
)"""

TAXONOMY_EXPORT_SQL = NODES_CTE + """
SELECT * FROM rows
"""

TAXONOMY_DEPTH_COUNTS_SQL = NODES_CTE + """
SELECT export_id, depth, CASE WHEN depth = 0 THEN 'Top-level' ELSE 'Level-' || depth END AS label,
       count(*) AS nodes
FROM rows GROUP BY export_id, depth
UNION ALL
SELECT export_id, NULL, 'TOTAL', count(*) FROM rows GROUP BY export_id
"""

TAXONOMY_LISTING_SQL = NODES_CTE + """
SELECT * FROM (
  SELECT export_id, CAST(row_number() OVER (PARTITION BY export_id
                  ORDER BY depth, name COLLATE "binary", node_path) AS INTEGER) AS position,
         id, name, full_path, depth
  FROM rows) WHERE position <= 50
"""

TAXONOMY_SEARCH_SQL = NODES_CTE + f"""
SELECT * FROM rows WHERE regexp_matches(full_path, '{DEFAULT_PATTERN}', 'i')
"""

_RETAIL = " OR ".join(f"contains(lower(full_path), '{w}')" for w in TAXONOMY_RETAIL_WORDS)

TAXONOMY_RETAIL_SQL = NODES_CTE + f"""
SELECT * FROM rows WHERE {_RETAIL}
"""

TAXONOMY_LOOKUP_SQL = NODES_CTE + """
SELECT export_id, node_path, id, name, full_path, depth, parent_id FROM rows WHERE depth = 1
"""

TAXONOMY_ANCESTORS_SQL = NODES_CTE + """
SELECT n.export_id, n.node_path, a.node_path AS ancestor_path, n.id AS node_id, a.id AS ancestor_id,
       CAST(len(n.node_path) - len(a.node_path) AS INTEGER) AS distance
FROM rows n JOIN rows a
  ON a.export_id = n.export_id AND len(a.node_path) < len(n.node_path)
 AND n.node_path[1:len(a.node_path)] = a.node_path
"""

TAXONOMY_DIFF_SQL = NODES_CTE + """,
ne AS (
  SELECT e.export_id, row_number() OVER (ORDER BY e.fetched_at, e.export_id) AS o
  FROM taxonomy_exports e WHERE e.export_id IN (SELECT export_id FROM rows)
),
pairs AS (SELECT c.export_id, p.export_id AS previous_export_id FROM ne c JOIN ne p ON p.o = c.o - 1),
per_id AS (
  SELECT export_id, id, arg_min(full_path, node_path) AS full_path FROM rows
  WHERE id IS NOT NULL GROUP BY ALL
),
new AS (SELECT pr.export_id, pr.previous_export_id, i.id, i.full_path AS new_path
        FROM pairs pr JOIN per_id i ON i.export_id = pr.export_id),
old AS (SELECT pr.export_id, pr.previous_export_id, i.id, i.full_path AS old_path
        FROM pairs pr JOIN per_id i ON i.export_id = pr.previous_export_id)
SELECT * FROM (
  SELECT coalesce(n.export_id, o.export_id) AS export_id,
         coalesce(n.previous_export_id, o.previous_export_id) AS previous_export_id,
         coalesce(n.id, o.id) AS id,
         CASE WHEN o.old_path IS NULL THEN 'added' WHEN n.new_path IS NULL THEN 'removed'
              WHEN o.old_path <> n.new_path THEN 'renamed' END AS change,
         o.old_path, n.new_path
  FROM new n FULL OUTER JOIN old o
    ON n.export_id = o.export_id AND n.previous_export_id = o.previous_export_id AND n.id = o.id
) WHERE change IS NOT NULL
"""

DRIVER_LIST_BUILD_SQL = NODES_CTE + f""",
daily AS (
  SELECT l.list_id, t.i AS rank, l.country, l.collected_at
  FROM daily_trend_lists l
  JOIN (SELECT DISTINCT country_name FROM countries) c ON l.country = c.country_name,
  LATERAL (SELECT unnest(l.terms) AS term, generate_subscripts(l.terms, 1) AS i) t
),
newest AS (
  SELECT export_id FROM taxonomy_exports WHERE export_id IN (SELECT export_id FROM rows)
  ORDER BY fetched_at DESC, export_id DESC LIMIT 1
),
cats AS (SELECT * FROM rows WHERE export_id IN (SELECT export_id FROM newest) AND ({_RETAIL})),
firsts AS (SELECT country, min((collected_at, list_id, rank)) AS f FROM daily GROUP BY country)
SELECT TIMESTAMPTZ '{DEFAULT_RUN_TIME.strftime('%Y-%m-%d %H:%M:%S')}+00' AS generated_at,
       (SELECT count(*) FROM daily) AS total_trending_searches,
       (SELECT count(*) FROM realtime_stories) AS total_realtime_trends,
       (SELECT count(*) FROM cats) AS total_categories,
       coalesce((SELECT list(country ORDER BY f) FROM firsts), []) AS countries_covered
"""
