"""Reference SQL (DuckDB dialect) for the count-file queries of :mod:`gaintree.plans.count_files`."""

COUNT_LINES_CTE = """
WITH tk AS (
  SELECT run, node_id, line_no, regexp_extract_all(line, '[^ \t\r\n\f]+') AS tok FROM node_counts
),
l AS (
  SELECT run, node_id, line_no, try_cast(tok[1] AS INTEGER) AS attr, tok[2] AS value,
         tok[3] AS label, try_cast(tok[4] AS BIGINT) AS n
  FROM tk WHERE len(tok) = 4
),
width AS (SELECT run, max(attr) + 1 AS w FROM l WHERE node_id = 0 GROUP BY run),
m AS (SELECT l.*, (value = 'null' AND attr = w) AS sentinel FROM l JOIN width USING (run)),
first_attr AS (SELECT run, node_id, min(attr) AS attr FROM m GROUP BY run, node_id),
cls AS (SELECT run, node_id, label, sum(n) AS n FROM m JOIN first_attr USING (run, node_id, attr)
        GROUP BY ALL HAVING sum(n) > 0),
node AS (
  SELECT run, node_id, sum(n) AS rows, CAST(count(*) AS INTEGER) AS classes
  FROM cls GROUP BY run, node_id
),
h AS (SELECT run, node_id, sum(cls.n / rows * log2(rows / cls.n)) AS h
      FROM cls JOIN node USING (run, node_id) GROUP BY run, node_id),
a AS (SELECT * FROM m WHERE NOT sentinel),
t AS (SELECT run, node_id, attr, sum(n) AS t FROM a GROUP BY ALL),
nv AS (SELECT run, node_id, attr, value, sum(n) AS nv FROM a GROUP BY ALL),
cond AS (SELECT run, node_id, attr, sum(a.n / t * log2(nv / a.n)) AS cond
         FROM a JOIN nv USING (run, node_id, attr, value) JOIN t USING (run, node_id, attr)
         GROUP BY ALL),
spl AS (SELECT run, node_id, attr, sum(nv / t * log2(t / nv)) AS split_info, count(*) AS n_values
        FROM nv JOIN t USING (run, node_id, attr) GROUP BY ALL),
st AS (
  SELECT run, node_id, attr, n_values, greatest(h - cond, 0) AS gain,
         CASE WHEN n_values > 1 THEN split_info ELSE 0 END AS split_info,
         CASE WHEN n_values > 1 THEN greatest(h - cond, 0) / split_info END AS gain_ratio
  FROM cond JOIN spl USING (run, node_id, attr) JOIN h USING (run, node_id)
)"""

READ_NODE_COUNTS_SQL = COUNT_LINES_CTE + """
SELECT run, node_id, line_no, attr, value, label, n FROM l
"""

NODE_STATS_FROM_COUNTS_SQL = COUNT_LINES_CTE + """,
pred AS (SELECT run, node_id, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY run, node_id ORDER BY n DESC, label) AS r FROM cls)
  WHERE r = 1)
SELECT run, node_id, rows, classes, h AS entropy, prediction
FROM node JOIN h USING (run, node_id) JOIN pred USING (run, node_id)
"""

GAIN_RATIO_FROM_COUNTS_SQL = COUNT_LINES_CTE + """
SELECT run, node_id, attr, gain, split_info, gain_ratio FROM st
"""

BEST_SPLIT_FROM_COUNTS_SQL = COUNT_LINES_CTE + """,
best AS (SELECT run, node_id, attr FROM (
  SELECT *, row_number() OVER (PARTITION BY run, node_id
                               ORDER BY round(gain_ratio, 9) DESC, attr DESC) AS r
  FROM st WHERE n_values >= 2) WHERE r = 1)
SELECT node.run, node.node_id,
       (classes <= 1 OR best.attr IS NULL) AS leaf,
       CASE WHEN classes > 1 THEN best.attr END AS split_attr
FROM node LEFT JOIN best USING (run, node_id)
"""
