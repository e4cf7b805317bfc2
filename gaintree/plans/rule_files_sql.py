"""Reference SQL (DuckDB dialect) for the rule-file queries of :mod:`gaintree.plans.rule_files`."""

from .labeled_sql import RULES_CTE

_RULES = "WITH " + RULES_CTE.lstrip()

PARSE_RULE_LINES_SQL = _RULES + """
SELECT model, rule_id, conditions, prediction FROM rules
"""

RULE_LINE_DEFECTS_SQL = _RULES + """,
r AS (
  SELECT model, file_name, line_no, line,
    CASE WHEN len(tok) = 0 THEN 'blank'
         WHEN len(tok) % 2 = 0 THEN 'even'
         WHEN NOT coalesce(list_bool_and(list_transform(
                list_filter(tok, lambda x, i: i % 2 = 1 AND i < len(tok)),
                lambda x: regexp_full_match(x, '[0-9]+'))), true) THEN 'index'
    END AS reason
  FROM rt
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RULE_DEPTH_PROFILE_SQL = _RULES + """
SELECT model, CAST(len(conditions) AS INTEGER) AS depth, count(*) AS rules FROM rules GROUP BY ALL
"""

RULE_CONFLICTS_SQL = _RULES + """,
s AS (SELECT model, rule_id, prediction, list_sort(list_distinct(conditions)) AS cs FROM rules)
SELECT model,
       array_to_string(list_transform(cs, lambda c: ' ' || CAST(c.attr AS VARCHAR) || ' ' || c.value), '')
         AS conditions,
       count(*) AS rules, list_sort(list(DISTINCT prediction)) AS predictions,
       arg_max(prediction, rule_id) AS winner
FROM s GROUP BY model, cs HAVING count(*) >= 2
"""

SHADOWED_RULES_SQL = _RULES + """,
s AS (SELECT model, rule_id, list_distinct(conditions) AS cs FROM rules)
SELECT a.model, a.rule_id, min(b.rule_id) AS shadowed_by
FROM s a JOIN s b ON a.model = b.model AND b.rule_id > a.rule_id AND list_has_all(a.cs, b.cs)
GROUP BY a.model, a.rule_id
"""

RULE_SHAPE_PROFILE_SQL = _RULES + """,
s AS (SELECT model, list_transform(list_sort(list_distinct(conditions)), lambda c: c.attr) AS a
      FROM rules)
SELECT model, array_to_string(list_transform(a, lambda x: CAST(x AS VARCHAR)), ' ') AS shape,
       count(*) AS rules
FROM s WHERE len(list_distinct(a)) = len(a) GROUP BY ALL
"""
