"""starmart: dimensional-warehouse building and querying on Spark.

Loads raw CSV, gzip and JSON files into typed tables, normalizes and
denormalizes them, builds star schemas and query-first keyed tables, answers
OLAP questions (slice, dice, roll-up, drill-down, grouping sets, cubes), loads
new data incrementally and reports on data quality.  Every job is a chain of
Spark DataFrame operations; nothing is computed on the Spark driver.

Sub-packages:

* ``sources``   - readers and writers for raw files, landing zones and stores
* ``functions`` - column expressions (calendar parts, keys, text cleanup)
* ``operators`` - reusable table operators (keys, upserts, OLAP, normal forms,
  quality checks, physical layout)
* ``plans``     - the warehouse jobs and named queries built from them
* ``streaming`` - incremental loads with Structured Streaming
"""

from starmart.session import build_session, ensure_utc

__all__ = ["build_session", "ensure_utc"]
