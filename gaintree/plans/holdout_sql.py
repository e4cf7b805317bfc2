"""Reference SQL (DuckDB dialect) for the saved-model holdout queries of :mod:`gaintree.plans.holdout`."""

from .conn_sql import HOLDOUT_PREPARED_CTE
from .labeled_sql import RULES_CTE, SCORE_CTE


def _scored(model: str) -> str:
    return HOLDOUT_PREPARED_CTE + f""",
recs AS (
  SELECT row_number() OVER () AS rid, record_id, line, service, label, '{model}' AS model,
         [protocol_type, service, flag, src_bytes, land, logged_in, conn_count] AS features
  FROM p
),""" + RULES_CTE + SCORE_CTE


SCORED_REPORT_CTE = _scored("conn7_a")
SCORED_APPENDED_CTE = _scored("conn7_b")

ACCURACY_REPORT_SQL = SCORED_REPORT_CTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction IS NULL) AS unmatched,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = label) / count(*)
       END AS accuracy_pct
FROM scored
"""

CLASSIFY_ROWS_SQL = SCORED_APPENDED_CTE + """
SELECT record_id, label, rule_id, prediction FROM scored
"""

CONFUSION_MATRIX_SQL = SCORED_REPORT_CTE + """
SELECT label, prediction, count(*) AS rows FROM scored GROUP BY ALL
"""

ACCURACY_BY_SERVICE_SQL = SCORED_REPORT_CTE + """
SELECT service, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction IS NULL) AS unmatched,
       100.0 * count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy_pct
FROM scored GROUP BY service
"""

RULE_COVERAGE_SQL = SCORED_REPORT_CTE + """,
won AS (SELECT rule_id, count(*) AS wins, count(*) FILTER (WHERE prediction = label) AS correct
        FROM scored WHERE rule_id IS NOT NULL GROUP BY rule_id)
SELECT rules.rule_id, rules.prediction, coalesce(wins, 0) AS wins, coalesce(correct, 0) AS correct
FROM rules LEFT JOIN won USING (rule_id) WHERE rules.model = 'conn7_a'
"""

UNMATCHED_ROWS_SQL = SCORED_REPORT_CTE + """
SELECT record_id, array_to_string(features, ' ') AS features, label FROM scored
WHERE prediction IS NULL
"""
