"""Reference SQL (DuckDB dialect) for the capture-log queries of :mod:`gaintree.plans.conn`.

Each constant states, over views named like the input tables, what the
query of the same name returns; the tests compare the Spark result with it.
Lists are 1-based in this dialect, so raw field ``k`` is ``fl[k + 1]``.
"""

# Raw fields of every row, and the checks of the preparation job.
_FIELDS = """
WITH f AS (
  SELECT *, string_split(line, ',') AS fl FROM {table}
),
c AS (
  SELECT *,
    len(fl) = 42 AS wide,
    coalesce(regexp_full_match(fl[2], '[^ \t\r\n\f]+') AND regexp_full_match(fl[3], '[^ \t\r\n\f]+')
             AND regexp_full_match(fl[4], '[^ \t\r\n\f]+'), false) AS words,
    coalesce(regexp_full_match(fl[5], '[+-]?[0-9]+') AND try_cast(fl[5] AS BIGINT) IS NOT NULL, false) AS int4,
    coalesce(regexp_full_match(fl[7], '[+-]?[0-9]+') AND try_cast(fl[7] AS BIGINT) IS NOT NULL, false) AS int6,
    coalesce(regexp_full_match(fl[23], '[+-]?[0-9]+') AND try_cast(fl[23] AS BIGINT) IS NOT NULL, false) AS int22,
    regexp_full_match(line, '[ \t\r\n\f]*') AS blank
  FROM f
)"""

_PREPARED = """,
p AS (
  SELECT record_id, ingested_at, captured_at, sensor, line,
    fl[2] AS protocol_type, fl[3] AS service, fl[4] AS flag,
    CASE WHEN CAST(fl[5] AS BIGINT) = 0 THEN '0'
         WHEN CAST(fl[5] AS BIGINT) BETWEEN 1 AND 200 THEN '105'
         WHEN CAST(fl[5] AS BIGINT) BETWEEN 201 AND 600 THEN '520' ELSE '1032' END AS src_bytes,
    CASE WHEN CAST(fl[7] AS BIGINT) = 0 THEN 'same' ELSE 'diff' END AS land,
    CASE WHEN fl[12] = '0' THEN 'suc' ELSE 'insuc' END AS logged_in,
    CASE WHEN CAST(fl[23] AS BIGINT) BETWEEN 100 AND 300 THEN '200'
         WHEN CAST(fl[23] AS BIGINT) > 300 THEN '511' ELSE '0' END AS conn_count,
    CASE WHEN fl[42] = 'normal.' THEN 'normal' ELSE 'unnormal' END AS label
  FROM c WHERE NOT blank AND wide AND words AND int4 AND int6 AND int22
)"""

CONN_FIELDS_CTE = _FIELDS.replace("{table}", "conn_records")
HOLDOUT_FIELDS_CTE = _FIELDS.replace("{table}", "conn_holdout")
CONN_PREPARED_CTE = CONN_FIELDS_CTE + _PREPARED
HOLDOUT_PREPARED_CTE = HOLDOUT_FIELDS_CTE + _PREPARED

_COLS = "protocol_type, service, flag, src_bytes, land, logged_in, conn_count, label"

READ_CONN_FIELDS_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[2] AS protocol_type, fl[3] AS service, fl[4] AS flag, fl[5] AS src_bytes,
       fl[7] AS land, fl[12] AS logged_in, fl[23] AS conn_count, fl[42] AS label
FROM c WHERE wide
"""

PREPARE_CONN_LABELED_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[2] AS protocol_type, fl[3] AS service, fl[4] AS flag, fl[5] AS src_bytes,
       fl[7] AS land, fl[12] AS logged_in, fl[23] AS conn_count,
       CASE WHEN fl[42] = 'normal.' THEN 'normal' ELSE 'unnormal' END AS label
FROM c
WHERE wide AND coalesce(list_bool_and(list_transform([2, 3, 4, 5, 7, 12, 23],
        lambda k: regexp_full_match(fl[k], '[^ \t\r\n\f]+'))), false)
"""

PREPARE_CONN_DISCRETIZED_FIRST_SQL = CONN_PREPARED_CTE + f"""
SELECT record_id, {_COLS} FROM p
"""

PREPARE_HOLDOUT_DISCRETIZED_SQL = HOLDOUT_PREPARED_CTE + f"""
SELECT record_id, {_COLS} FROM p
"""

PREPARE_CONN_DISCRETIZED_SQL = CONN_FIELDS_CTE + """,
v AS (
  SELECT record_id, fl, CAST(fl[5] AS BIGINT) AS y, CAST(fl[23] AS BIGINT) AS x
  FROM c WHERE NOT blank AND wide AND words AND int4 AND int6 AND int22
),
xb AS (
  SELECT v.*, b.bin AS conn_count FROM v, (VALUES ('200'), ('511'), ('0')) b(bin)
  WHERE (b.bin = '200' AND x BETWEEN 100 AND 300) OR (b.bin = '511' AND x >= 300)
     OR (b.bin = '0' AND x <= 100)
),
yb AS (
  SELECT xb.*, b.bin AS src_bytes FROM xb, (VALUES ('0'), ('105'), ('520'), ('1032')) b(bin)
  WHERE (b.bin = '0' AND y = 0) OR (b.bin = '105' AND y > 0 AND y <= 200)
     OR (b.bin = '520' AND y > 200 AND y <= 600) OR (b.bin = '1032' AND NOT (y > 200 AND y <= 600))
)
SELECT record_id, fl[2] AS protocol_type, fl[3] AS service, fl[4] AS flag, src_bytes,
       CASE WHEN CAST(fl[7] AS BIGINT) = 0 THEN 'same' ELSE 'diff' END AS land,
       CASE WHEN fl[12] = '0' THEN 'suc' ELSE 'insuc' END AS logged_in,
       conn_count,
       CASE WHEN fl[42] = 'normal.' THEN 'normal' ELSE 'unnormal' END AS label
FROM yb
"""

BINARIZE_CONN_LABEL_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[42] AS raw_label,
       CASE WHEN fl[42] = 'normal.' THEN 'normal' ELSE 'unnormal' END AS label
FROM c WHERE wide
"""

RECODE_LOGGED_IN_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[12] AS raw, CASE WHEN fl[12] = '0' THEN 'suc' ELSE 'insuc' END AS logged_in
FROM c WHERE wide
"""

RECODE_LAND_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[7] AS raw, CASE WHEN CAST(fl[7] AS BIGINT) = 0 THEN 'same' ELSE 'diff' END AS land
FROM c WHERE wide AND int6
"""

BIN_CONN_COUNT_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[23] AS raw, b.bin AS conn_count
FROM c, (VALUES ('200'), ('511'), ('0')) b(bin)
WHERE wide AND int22 AND (
  (b.bin = '200' AND CAST(fl[23] AS BIGINT) BETWEEN 100 AND 300)
  OR (b.bin = '511' AND CAST(fl[23] AS BIGINT) >= 300)
  OR (b.bin = '0' AND CAST(fl[23] AS BIGINT) <= 100))
"""

BIN_SRC_BYTES_SQL = CONN_FIELDS_CTE + """
SELECT record_id, fl[5] AS raw, b.bin AS src_bytes
FROM c, (VALUES ('0'), ('105'), ('520'), ('1032')) b(bin)
WHERE wide AND int4 AND (
  (b.bin = '0' AND CAST(fl[5] AS BIGINT) = 0)
  OR (b.bin = '105' AND CAST(fl[5] AS BIGINT) > 0 AND CAST(fl[5] AS BIGINT) <= 200)
  OR (b.bin = '520' AND CAST(fl[5] AS BIGINT) > 200 AND CAST(fl[5] AS BIGINT) <= 600)
  OR (b.bin = '1032' AND NOT (CAST(fl[5] AS BIGINT) > 200 AND CAST(fl[5] AS BIGINT) <= 600)))
"""

BIN_FANOUT_SQL = CONN_FIELDS_CTE + """,
v AS (
  SELECT CAST(fl[5] AS BIGINT) AS y, CAST(fl[23] AS BIGINT) AS x
  FROM c WHERE NOT blank AND wide AND words AND int4 AND int6 AND int22
),
g AS (
  SELECT CAST(((CASE WHEN x BETWEEN 100 AND 300 THEN 1 ELSE 0 END)
          + (CASE WHEN x >= 300 THEN 1 ELSE 0 END) + (CASE WHEN x <= 100 THEN 1 ELSE 0 END))
         * (CASE WHEN y BETWEEN 0 AND 200 THEN 2 ELSE 1 END) AS INTEGER) AS fanout
  FROM v
)
SELECT fanout, count(*) AS lines, count(*) * fanout AS out_rows FROM g GROUP BY fanout
"""

LABEL_MIX_BY_SENSOR_SQL = CONN_FIELDS_CTE + """
SELECT sensor,
       count(*) FILTER (WHERE fl[42] = 'normal.') AS normal_rows,
       count(*) FILTER (WHERE fl[42] IS DISTINCT FROM 'normal.') AS unnormal_rows,
       count(*) AS rows
FROM c WHERE wide GROUP BY sensor
"""

_DEFECT = """CASE WHEN blank THEN 'blank' WHEN NOT wide THEN 'width' WHEN NOT words THEN 'text'
          WHEN NOT int4 THEN 'src_bytes' WHEN NOT int6 THEN 'land' WHEN NOT int22 THEN 'conn_count'
          END"""

CONN_LINE_DEFECTS_SQL = CONN_FIELDS_CTE + f"""
SELECT coalesce({_DEFECT}, 'ok') AS defect, count(*) AS rows FROM c GROUP BY 1
"""

QUARANTINE_CONN_LINES_SQL = CONN_FIELDS_CTE + f"""
SELECT record_id, ingested_at, line, {_DEFECT} AS reason FROM c WHERE ({_DEFECT}) IS NOT NULL
"""

DEDUPE_CONN_RECORDS_SQL = """
SELECT record_id,
       arg_min(sensor, ingested_at) AS sensor, arg_min(src_host, ingested_at) AS src_host,
       arg_min(captured_at, ingested_at) AS captured_at, min(ingested_at) AS first_ingested_at,
       arg_min(line, ingested_at) AS line, count(*) AS deliveries
FROM conn_records GROUP BY record_id
"""

# Root statistics of prepared rows, per group key ``k`` (a constant for the whole log).
_ROOT_STATS = """,
cells AS (
  SELECT k, 0 AS attr, protocol_type AS value, label FROM q UNION ALL
  SELECT k, 1, service, label FROM q UNION ALL SELECT k, 2, flag, label FROM q UNION ALL
  SELECT k, 3, src_bytes, label FROM q UNION ALL SELECT k, 4, land, label FROM q UNION ALL
  SELECT k, 5, logged_in, label FROM q UNION ALL SELECT k, 6, conn_count, label FROM q
),
cnt AS (SELECT k, attr, value, label, count(*) AS n FROM cells GROUP BY ALL),
tot AS (SELECT k, count(*) AS t FROM q GROUP BY k),
cls AS (SELECT k, label, count(*) AS n FROM q GROUP BY k, label),
h AS (SELECT k, sum(n / t * log2(t / n)) AS h FROM cls JOIN tot USING (k) GROUP BY k),
nv AS (SELECT k, attr, value, sum(n) AS nv FROM cnt GROUP BY ALL),
cond AS (SELECT k, attr, sum(n / t * log2(nv / n)) AS cond
         FROM cnt JOIN nv USING (k, attr, value) JOIN tot USING (k) GROUP BY k, attr),
spl AS (SELECT k, attr, sum(nv / t * log2(t / nv)) AS split_info, count(*) AS n_values
        FROM nv JOIN tot USING (k) GROUP BY k, attr),
st AS (
  SELECT k, attr, t, greatest(h - cond, 0) AS gain,
         CASE WHEN n_values > 1 THEN split_info ELSE 0 END AS split_info,
         CASE WHEN n_values > 1 THEN greatest(h - cond, 0) / split_info END AS gain_ratio
  FROM cond JOIN spl USING (k, attr) JOIN h USING (k) JOIN tot USING (k)
)"""

CONN_ATTRIBUTE_RANKING_SQL = CONN_PREPARED_CTE + """,
q AS (SELECT 0 AS k, * FROM p)""" + _ROOT_STATS + """
SELECT attr,
       ['protocol_type', 'service', 'flag', 'src_bytes', 'land', 'logged_in', 'conn_count'][attr + 1]
         AS name,
       gain, split_info, gain_ratio,
       CAST(row_number() OVER (ORDER BY round(gain_ratio, 9) DESC NULLS LAST, attr DESC) AS INTEGER)
         AS rank
FROM st
"""

GAIN_RATIO_BY_DAY_SQL = CONN_PREPARED_CTE + """,
q AS (SELECT CAST(timezone('UTC', captured_at) AS DATE) AS k, * FROM p WHERE captured_at IS NOT NULL)
""" + _ROOT_STATS + """
SELECT k AS day, attr, t AS rows, gain_ratio FROM st
"""

APPROX_DISTINCT_FIELDS_SQL = CONN_FIELDS_CTE + """,
pairs AS (
  SELECT unnest(['protocol_type', 'service', 'flag', 'src_bytes', 'land', 'logged_in',
                 'conn_count', 'label']) AS field,
         unnest([fl[2], fl[3], fl[4], fl[5], fl[7], fl[12], fl[23], fl[42]]) AS v
  FROM c WHERE wide
)
SELECT field, CAST(count(DISTINCT v) AS DOUBLE) AS distinct_estimate FROM pairs GROUP BY field
"""

APPROX_HEAVY_HITTER_HOSTS_SQL = """
SELECT src_host, CAST(count(*) AS DOUBLE) AS rows_estimate
FROM conn_records WHERE src_host IS NOT NULL GROUP BY src_host
HAVING count(*) >= 0.01 * (SELECT count(*) FROM conn_records)
"""

APPROX_DISTINCT_PATTERNS_SQL = CONN_PREPARED_CTE + f"""
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM p)) AS DOUBLE) AS patterns_estimate,
       (SELECT count(*) FROM p) AS valid_rows
"""
