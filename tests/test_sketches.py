"""Approximate queries checked against exact answers computed by DuckDB."""

from __future__ import annotations

from gaintree.plans import conn
from tests.compare import duck

VALID_BYTES = """
WITH f AS (SELECT string_split(line, ',') AS fl FROM conn_records)
SELECT CAST(fl[5] AS BIGINT) AS v FROM f
WHERE len(fl) = 42 AND regexp_full_match(fl[5], '[+-]?[0-9]+') AND try_cast(fl[5] AS BIGINT) IS NOT NULL
"""


def test_quantile_ranks_within_tolerance(spark, sf001):
    values = sorted(r[0] for r in duck(VALID_BYTES, sf001))
    n = len(values)
    for row in conn.approx_src_bytes_quantiles(spark, sf001).collect():
        v, p = row["value"], row["p"]
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        # some rank of v among the sorted values lies within 1% of p * n
        assert below - 0.01 * n <= p * n <= upto + 0.01 * n, (p, v)


def test_heavy_hitters(spark, sf001):
    exact = dict(duck("SELECT src_host, count(*) FROM conn_records WHERE src_host IS NOT NULL "
                      "GROUP BY src_host", sf001))
    total = duck("SELECT count(*) FROM conn_records", sf001)[0][0]
    got = {r["src_host"]: r["rows_estimate"] for r in conn.approx_heavy_hitter_hosts(spark, sf001).collect()}
    must = {h for h, c in exact.items() if c >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[h] >= 0.009 * total for h in got)
    assert all(abs(got[h] - exact[h]) <= 0.001 * total for h in got)


def test_sampled_ranking_is_a_ranking(spark, sf001):
    rows = conn.sampled_gain_ratio(spark, sf001).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 8))
    assert sorted(r["attr"] for r in rows) == list(range(7))
    full = {r["attr"]: r["gain_ratio"] for r in conn.conn_attribute_ranking(spark, sf001).collect()}
    top = min(rows, key=lambda r: r["rank"])
    assert abs(top["gain_ratio"] - full[top["attr"]]) < 0.1
