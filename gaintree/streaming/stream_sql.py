"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A streaming job's final result equals a batch query over the whole table;
these constants state that batch query."""

from ..plans.conn_sql import CONN_FIELDS_CTE, CONN_PREPARED_CTE, HOLDOUT_PREPARED_CTE
from ..plans.labeled_sql import RULES_CTE, SCORE_CTE

STREAM_PREPARE_CONN_SQL = CONN_PREPARED_CTE + """
SELECT record_id, ingested_at, protocol_type, service, flag, src_bytes, land, logged_in,
       conn_count, label
FROM p
"""

STREAM_SCORE_HOLDOUT_SQL = HOLDOUT_PREPARED_CTE + """,
recs AS (
  SELECT row_number() OVER () AS rid, record_id, ingested_at, label, 'conn7_a' AS model,
         [protocol_type, service, flag, src_bytes, land, logged_in, conn_count] AS features
  FROM p
),""" + RULES_CTE + SCORE_CTE + """
SELECT record_id, ingested_at, label, prediction FROM scored
"""

STREAM_HOURLY_LABEL_COUNTS_SQL = CONN_FIELDS_CTE + """,
h AS (
  SELECT date_trunc('hour', timezone('UTC', captured_at)) AS window_start,
         CASE WHEN fl[42] = 'normal.' THEN 'normal' ELSE 'unnormal' END AS class,
         timezone('UTC', ingested_at) AS arrived
  FROM c WHERE wide AND captured_at IS NOT NULL
)
SELECT window_start, class,
       count(*) FILTER (WHERE arrived <= window_start + INTERVAL 3 HOUR) AS rows,
       count(*) FILTER (WHERE arrived > window_start + INTERVAL 3 HOUR) AS late_rows
FROM h GROUP BY ALL
"""

STREAM_VALUE_CLASS_COUNTS_SQL = CONN_PREPARED_CTE + """,
cells AS (
  SELECT 0 AS attr, protocol_type AS value, label FROM p UNION ALL
  SELECT 1, service, label FROM p UNION ALL SELECT 2, flag, label FROM p UNION ALL
  SELECT 3, src_bytes, label FROM p UNION ALL SELECT 4, land, label FROM p UNION ALL
  SELECT 5, logged_in, label FROM p UNION ALL SELECT 6, conn_count, label FROM p
)
SELECT CAST(attr AS INTEGER) AS attr, value, label, count(*) AS n FROM cells GROUP BY ALL
"""

STREAM_DEDUPE_CONN_SQL = """
SELECT record_id, ingested_at, line FROM (
  SELECT *, lag(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at) AS prev
  FROM conn_records)
WHERE prev IS NULL OR ingested_at > prev + INTERVAL 2 DAY
"""
