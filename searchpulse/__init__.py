"""searchpulse: search-demand analytics as Spark DataFrame jobs.

The library turns landed search-interest data (weekly interest history,
interest responses, breakdowns by place, related queries, trending-now
snapshot files, category trees and daily trending lists) into raw, cleaned
and aggregated tables, and answers the analyst questions asked of them.

Layout:

* ``sources``   typed readers and the reshaping of landed responses
* ``functions`` reusable column expressions (parsing, normalising, matching)
* ``operators`` DataFrame -> DataFrame building blocks
* ``sinks``     table writes: append, upsert, overwrite, CSV/JSON export
* ``plans``     composite jobs and the ``(spark, root)`` entry points
* ``streaming`` incremental versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
