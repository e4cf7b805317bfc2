"""The filter that goes before joins on ids."""

from gaintree.llm.id_filter import likely_among


def test_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS _other")
    ids = spark.range(-5000, 5000, 7).selectExpr("id AS doc_id")
    found = likely_among(rows.union(rows), ids)
    assert found.columns == rows.columns
    kept = [r["doc_id"] for r in found.collect()]
    wanted = set(range(-5000, 5000, 7))
    assert all(kept.count(i) == 2 for i in list(wanted)[:50]) and wanted <= set(kept)
    assert len(set(kept)) < len(wanted) + 20


def test_empty_sides_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (1, None)], "doc_id bigint, text string")
    assert likely_among(rows, rows.where("doc_id = 1")).collect() == [(1, None)]
    assert likely_among(rows, rows.limit(0)).count() == 0
    assert likely_among(rows.limit(0), rows).count() == 0
