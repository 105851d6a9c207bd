"""Category trees -> node rows, by a recursive query over the parsed document.

A tree is ``{"children": [{id, name, children}, ...]}`` of any depth; the
unnamed root gives no row. Each node row carries its ``node_path`` (0-based
child indexes from the root), which identifies it even when ids repeat.
Each recursive step expands the children of the previous level's nodes, so
the work is spread over all nodes of all exports and never held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from searchpulse.session import ensure_checkpoint_dir

NODE_COLUMNS = (
    "export_id", "node_path", "id", "name", "full_path", "depth", "parent_id", "parent_name",
)

_NODES_SQL = """
WITH RECURSIVE nodes (export_id, node_path, node, id, name, full_path, depth, parent_id, parent_name) AS (
  SELECT export_id, array(pos), child,
         try_variant_get(child, '$.id', 'int'),
         coalesce(try_variant_get(child, '$.name', 'string'), ''),
         coalesce(try_variant_get(child, '$.name', 'string'), ''),
         0, CAST(NULL AS INT), '(root)'
  FROM (SELECT export_id,
               posexplode(try_variant_get(try_parse_json(body), '$.children', 'array<variant>'))
                 AS (pos, child)
        FROM {exports})
  UNION ALL
  SELECT parent.export_id, concat(parent.node_path, array(kid.pos)), kid.child,
         try_variant_get(kid.child, '$.id', 'int'),
         coalesce(try_variant_get(kid.child, '$.name', 'string'), ''),
         CASE WHEN parent.full_path = '' THEN coalesce(try_variant_get(kid.child, '$.name', 'string'), '')
              ELSE regexp_replace(concat(parent.full_path, ' > ',
                                         coalesce(try_variant_get(kid.child, '$.name', 'string'), '')),
                                  '^[ >]+', '')
         END,
         parent.depth + 1, parent.id,
         CASE WHEN parent.full_path = '' THEN '(root)' ELSE parent.full_path END
  FROM nodes AS parent
  LATERAL VIEW posexplode(try_variant_get(parent.node, '$.children', 'array<variant>')) kid AS pos, child
  WHERE parent.depth < {max_depth}
)
SELECT export_id, node_path, id, name, full_path, depth, parent_id, parent_name FROM nodes
"""


_LIMITS = ("spark.sql.cteRecursionRowLimit", "spark.sql.cteRecursionLevelLimit")


def taxonomy_nodes(exports: DataFrame, max_depth: int | None = None) -> DataFrame:
    """One row per node below the root of every export: path, depth and parent.

    ``full_path`` joins ancestor names with ' > ' (leading spaces and '>'
    stripped), ``parent_name`` is the parent's full path ('(root)' at depth 0
    or when empty), and ``max_depth`` (inclusive) stops the descent itself.
    Bodies that are ``{}``, lack children or are not JSON give no rows.
    """
    spark = exports.sparkSession
    ensure_checkpoint_dir(spark)
    before = {name: spark.conf.get(name) for name in _LIMITS}
    # The limits guard against endless recursion; here the documents bound it. The rows are
    # computed once, and the session's settings are put back.
    try:
        for name in _LIMITS:
            spark.conf.set(name, "-1")
        return spark.sql(
            _NODES_SQL.replace("{max_depth}", str((1 << 31) - 1 if max_depth is None else int(max_depth))),
            exports=exports.select("export_id", "body"),
        ).checkpoint(eager=True)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
