"""Reference SQL (DuckDB dialect) for the labeled-line queries of :mod:`gaintree.plans.labeled`
and the saved-model queries that score labeled lines.  Lists are 1-based here."""

# Tokens of every line with parentheses removed (emptied tokens dropped), and usable rows.
LABELED_TOKENS_CTE = """
WITH t AS (
  SELECT line_id, set_name, line,
         regexp_extract_all(line, '[^ \t\r\n\f]+') AS raw_tok,
         list_filter(list_transform(regexp_extract_all(line, '[^ \t\r\n\f]+'),
                                    lambda x: replace(replace(x, '(', ''), ')', '')),
                     lambda x: x <> '') AS tok
  FROM labeled_records
),
u AS (
  SELECT line_id, set_name, tok[1:len(tok) - 1] AS features, tok[len(tok)] AS label
  FROM t
  WHERE len(tok) = CASE set_name WHEN 'conn7' THEN 8 WHEN 'wide11' THEN 12 WHEN 'sky4' THEN 5 END
),
cells AS (
  SELECT set_name, line_id, CAST(unnest(generate_series(0, len(features) - 1)) AS INTEGER) AS attr,
         unnest(features) AS value, label
  FROM u
),
cnt AS (SELECT set_name, attr, value, label, count(*) AS n FROM cells GROUP BY ALL),
tot AS (SELECT set_name, count(*) AS t FROM u GROUP BY set_name),
cls AS (SELECT set_name, label, count(*) AS n FROM u GROUP BY ALL),
h AS (SELECT set_name, sum(n / t * log2(t / n)) AS h FROM cls JOIN tot USING (set_name)
      GROUP BY set_name),
nv AS (SELECT set_name, attr, value, sum(n) AS nv FROM cnt GROUP BY ALL),
cond AS (SELECT set_name, attr, sum(n / t * log2(nv / n)) AS cond
         FROM cnt JOIN nv USING (set_name, attr, value) JOIN tot USING (set_name)
         GROUP BY set_name, attr),
spl AS (SELECT set_name, attr, sum(nv / t * log2(t / nv)) AS split_info, count(*) AS n_values
        FROM nv JOIN tot USING (set_name) GROUP BY set_name, attr),
st AS (
  SELECT set_name, attr, cond, n_values, greatest(h - cond, 0) AS gain,
         CASE WHEN n_values > 1 THEN split_info ELSE 0 END AS split_info,
         CASE WHEN n_values > 1 THEN greatest(h - cond, 0) / split_info END AS gain_ratio
  FROM cond JOIN spl USING (set_name, attr) JOIN h USING (set_name)
)"""

PARSE_LABELED_RECORDS_SQL = LABELED_TOKENS_CTE + """
SELECT line_id, set_name, raw_tok[1:len(raw_tok) - 1] AS features, raw_tok[len(raw_tok)] AS label
FROM t WHERE len(raw_tok) > 0
"""

LABELED_LINE_DEFECTS_SQL = LABELED_TOKENS_CTE + """,
d AS (
  SELECT set_name, line, len(raw_tok) = 0 AS blank,
         len(raw_tok) > 0 AND len(raw_tok) IS DISTINCT FROM
           (CASE set_name WHEN 'conn7' THEN 8 WHEN 'wide11' THEN 12 WHEN 'sky4' THEN 5 END) AS wrong
  FROM t
)
SELECT set_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE wrong) AS wrong_width,
       count(*) FILTER (WHERE contains(line, '(') OR contains(line, ')')) AS parentheses,
       count(*) FILTER (WHERE NOT blank AND NOT wrong) AS usable
FROM d GROUP BY set_name
"""

STRIP_PARENTHESES_SQL = LABELED_TOKENS_CTE + """
SELECT line_id, set_name, array_to_string(tok, ' ') AS cleaned
FROM t WHERE (contains(line, '(') OR contains(line, ')')) AND len(raw_tok) > 0
"""

ROWS_AT_PATH_SQL = LABELED_TOKENS_CTE + """
SELECT line_id, features, label FROM u
WHERE set_name = 'conn7' AND features[1] = 'tcp' AND features[3] = 'SF'
"""

UNPIVOT_FEATURES_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, line_id, attr, value, label FROM cells
"""

VALUE_CLASS_COUNTS_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, value, label, n FROM cnt
"""

CLASS_DISTRIBUTION_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, label, n FROM cls
"""

MAJORITY_LABEL_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, label AS prediction, n, t AS rows
FROM (SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY n DESC, label) AS r
      FROM cls JOIN tot USING (set_name))
WHERE r = 1
"""

NODE_ENTROPY_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, t AS rows, h AS entropy FROM tot JOIN h USING (set_name)
"""

BRANCH_STATS_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, value, nv AS n, sum(n / nv * log2(nv / n)) AS entropy
FROM cnt JOIN nv USING (set_name, attr, value) GROUP BY set_name, attr, value, nv
"""

CONDITIONAL_ENTROPY_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, cond AS cond_entropy FROM st
"""

INFORMATION_GAIN_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, gain FROM st
"""

SPLIT_INFORMATION_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, split_info FROM st
"""

GAIN_RATIO_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, gain, split_info, gain_ratio FROM st
"""

ATTRIBUTE_VALUES_SQL = LABELED_TOKENS_CTE + """
SELECT set_name, attr, list_sort(list(DISTINCT value)) AS values FROM cells GROUP BY set_name, attr
"""

SORTED_COUNT_LINES_SQL = LABELED_TOKENS_CTE + """
SELECT set_name,
       CAST(row_number() OVER (PARTITION BY set_name
            ORDER BY CAST(attr AS VARCHAR) || ' ' || value || ' ' || label) AS INTEGER) AS line_no,
       CAST(attr AS VARCHAR) || ' ' || value || ' ' || label || ' ' || CAST(n AS VARCHAR) AS line
FROM cnt
"""

BEST_SPLIT_SQL = LABELED_TOKENS_CTE + """,
ranked AS (
  SELECT set_name, attr, gain_ratio,
         row_number() OVER (PARTITION BY set_name ORDER BY round(gain_ratio, 9) DESC, attr DESC) AS r
  FROM st WHERE n_values >= 2
)
SELECT tot.set_name, ranked.attr, ranked.gain_ratio
FROM tot LEFT JOIN ranked ON ranked.set_name = tot.set_name AND ranked.r = 1
"""

MAJORITY_BASELINE_ACCURACY_SQL = LABELED_TOKENS_CTE + """,
tr AS (SELECT set_name, label, count(*) AS n FROM u WHERE line_id % 5 <> 0 GROUP BY ALL),
pred AS (SELECT set_name, label AS prediction FROM (
           SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY n DESC, label) AS r FROM tr)
         WHERE r = 1),
te AS (SELECT * FROM u WHERE line_id % 5 = 0)
SELECT pred.set_name, prediction, count(te.line_id) AS test_rows,
       count(te.line_id) FILTER (WHERE te.label = prediction) AS correct,
       CASE WHEN count(te.line_id) > 0
            THEN 100.0 * count(te.line_id) FILTER (WHERE te.label = prediction) / count(te.line_id)
       END AS accuracy_pct
FROM pred LEFT JOIN te USING (set_name) GROUP BY pred.set_name, prediction
"""

# Usable rules of every saved model, numbered per model, with their conditions.
RULES_CTE = """
rt AS (
  SELECT model, file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n\f]+') AS tok
  FROM rule_lines
),
rv AS (
  SELECT * FROM rt
  WHERE len(tok) % 2 = 1
    AND coalesce(list_bool_and(list_transform(
          list_filter(tok, lambda x, i: i % 2 = 1 AND i < len(tok)),
          lambda x: regexp_full_match(x, '[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL)), true)
),
rules AS (
  SELECT model, row_number() OVER (PARTITION BY model ORDER BY file_name, line_no) AS rule_id,
         list_transform(generate_series(0, (len(tok) - 1) // 2 - 1),
                        lambda k: {'attr': CAST(tok[2 * k + 1] AS INTEGER),
                                   'value': tok[2 * k + 2]}) AS conditions,
         tok[len(tok)] AS prediction
  FROM rv
)"""

# Rows of ``recs`` (rid, model, features, ...) with the winning rule of their model.
SCORE_CTE = """,
hits AS (
  SELECT r.rid, max(rules.rule_id) AS rule_id, count(*) AS matches
  FROM recs r JOIN rules ON rules.model = r.model
   AND coalesce(list_bool_and(list_transform(rules.conditions,
         lambda c: coalesce(c.attr < len(r.features) AND r.features[c.attr + 1] = c.value, false))),
         true)
  GROUP BY r.rid
),
scored AS (
  SELECT recs.*, hits.rule_id, rules.prediction, coalesce(hits.matches, 0) AS matches
  FROM recs LEFT JOIN hits USING (rid)
  LEFT JOIN rules ON rules.model = recs.model AND rules.rule_id = hits.rule_id
)"""

_SCORING_ROWS = """,
recs AS (
  SELECT line_id AS rid, line_id, set_name, line,
         CASE set_name WHEN 'conn7' THEN 'conn7_a' WHEN 'wide11' THEN 'wide11_a'
                       WHEN 'sky4' THEN 'sky4_a' END AS model,
         tok[1:len(tok) - 1] AS features, tok[len(tok)] AS label
  FROM t WHERE line_id % 5 = 0 AND len(raw_tok) > 0
),""" + RULES_CTE

SCORE_RULES_SQL = LABELED_TOKENS_CTE + _SCORING_ROWS + SCORE_CTE + """
SELECT line_id, set_name, model, prediction, label FROM scored
"""

PREDICTION_LINES_SQL = LABELED_TOKENS_CTE + _SCORING_ROWS + SCORE_CTE + """
SELECT line_id, coalesce(prediction, '') || ',' || label || ',' || line AS text FROM scored
"""

MODEL_ACCURACY_SQL = LABELED_TOKENS_CTE + """,
models AS (SELECT DISTINCT model, split_part(model, '_', 1) AS set_name FROM rule_lines),
recs AS (
  SELECT row_number() OVER () AS rid, models.model, t.set_name,
         tok[1:len(tok) - 1] AS features, tok[len(tok)] AS label
  FROM t JOIN models USING (set_name) WHERE line_id % 5 = 0 AND len(raw_tok) > 0
),""" + RULES_CTE + SCORE_CTE + """,
acc AS (
  SELECT model, count(*) AS total, count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE prediction IS NULL) AS unmatched
  FROM scored GROUP BY model
),
used AS (SELECT model, count(*) AS rules FROM rules GROUP BY model)
SELECT models.model, coalesce(rules, 0) AS rules, coalesce(total, 0) AS total,
       coalesce(correct, 0) AS correct, coalesce(unmatched, 0) AS unmatched,
       CASE WHEN total > 0 THEN 100.0 * correct / total END AS accuracy_pct
FROM models LEFT JOIN used USING (model) LEFT JOIN acc USING (model)
"""
