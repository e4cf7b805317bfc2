"""Capture-log queries against their reference SQL."""

from __future__ import annotations

import pytest

from gaintree.plans import conn, conn_sql
from tests.compare import assert_same_rows, duck, rows_of

CASES = {
    "read_conn_fields": (conn.read_conn_fields, conn_sql.READ_CONN_FIELDS_SQL),
    "prepare_conn_labeled": (conn.prepare_conn_labeled, conn_sql.PREPARE_CONN_LABELED_SQL),
    "prepare_conn_discretized": (conn.prepare_conn_discretized,
                                 conn_sql.PREPARE_CONN_DISCRETIZED_SQL),
    "prepare_conn_discretized_first": (conn.prepare_conn_discretized_first,
                                       conn_sql.PREPARE_CONN_DISCRETIZED_FIRST_SQL),
    "prepare_holdout_discretized": (conn.prepare_holdout_discretized,
                                    conn_sql.PREPARE_HOLDOUT_DISCRETIZED_SQL),
    "binarize_conn_label": (conn.binarize_conn_label, conn_sql.BINARIZE_CONN_LABEL_SQL),
    "recode_logged_in": (conn.recode_logged_in, conn_sql.RECODE_LOGGED_IN_SQL),
    "recode_land": (conn.recode_land, conn_sql.RECODE_LAND_SQL),
    "bin_conn_count": (conn.bin_conn_count, conn_sql.BIN_CONN_COUNT_SQL),
    "bin_src_bytes": (conn.bin_src_bytes, conn_sql.BIN_SRC_BYTES_SQL),
    "bin_fanout": (conn.bin_fanout, conn_sql.BIN_FANOUT_SQL),
    "label_mix_by_sensor": (conn.label_mix_by_sensor, conn_sql.LABEL_MIX_BY_SENSOR_SQL),
    "conn_line_defects": (conn.conn_line_defects, conn_sql.CONN_LINE_DEFECTS_SQL),
    "quarantine_conn_lines": (conn.quarantine_conn_lines, conn_sql.QUARANTINE_CONN_LINES_SQL),
    "dedupe_conn_records": (conn.dedupe_conn_records, conn_sql.DEDUPE_CONN_RECORDS_SQL),
    "conn_attribute_ranking": (conn.conn_attribute_ranking, conn_sql.CONN_ATTRIBUTE_RANKING_SQL),
    "gain_ratio_by_day": (conn.gain_ratio_by_day, conn_sql.GAIN_RATIO_BY_DAY_SQL),
    "approx_distinct_fields": (conn.approx_distinct_fields, conn_sql.APPROX_DISTINCT_FIELDS_SQL),
    "approx_heavy_hitter_hosts": (conn.approx_heavy_hitter_hosts,
                                  conn_sql.APPROX_HEAVY_HITTER_HOSTS_SQL),
    "approx_distinct_patterns": (conn.approx_distinct_patterns,
                                 conn_sql.APPROX_DISTINCT_PATTERNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(rows_of(query(spark, sf001)), duck(sql, sf001))


@pytest.mark.parametrize("name", ["prepare_conn_discretized", "conn_line_defects",
                                  "quarantine_conn_lines", "label_mix_by_sensor",
                                  "conn_attribute_ranking"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(rows_of(query(spark, odd_dir)), duck(sql, odd_dir))


def test_days_are_utc_whatever_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = rows_of(conn.gain_ratio_by_day(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(rows, duck(conn_sql.GAIN_RATIO_BY_DAY_SQL, sf001))
