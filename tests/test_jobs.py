"""The batch jobs write their outputs, and training resumes from its state folder."""

from __future__ import annotations

import os

from gaintree.plans import jobs, labeled


def _lines(folder):
    out = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith("part-"):
                with open(os.path.join(root, name)) as fh:
                    out.extend(fh.read().splitlines())
    return out


def test_prepare_job_accounts_for_every_row(spark, sf0001, tmp_path):
    out = str(tmp_path / "prep")
    summary = jobs.prepare_job(spark, sf0001, out)
    records = _lines(os.path.join(out, "records"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    total = spark.read.parquet(os.path.join(sf0001, "conn_records.parquet")).count()
    assert len(records) + quarantined == total == sum(summary.values())
    assert all(len(line.split(" ")) == 8 for line in records)


def test_train_job_writes_rules_and_resumes(spark, sf0001, tmp_path):
    out, state = str(tmp_path / "train"), str(tmp_path / "state")
    first = jobs.train_job(spark, sf0001, out, state)
    lines_first = _lines(os.path.join(out, "rules"))
    second = jobs.train_job(spark, sf0001, out, state)
    assert first["rules"] == second["rules"]
    assert _lines(os.path.join(out, "rules")) == lines_first
    expected = sorted(r["rule_line"] for r in labeled.train_rules(spark, sf0001).collect())
    assert sorted(lines_first) == expected


def test_score_job_sentences(spark, sf0001, tmp_path):
    sentences = jobs.score_job(spark, sf0001, str(tmp_path / "score"))
    assert sentences and all("Classifier achieved: " in s and s.endswith(" % accuracy")
                             for s in sentences)
    assert _lines(str(tmp_path / "score" / "predictions"))


def test_export_and_end_to_end(spark, sf0001, tmp_path):
    jobs.export_counts_job(spark, sf0001, str(tmp_path / "export"))
    node_dirs = [d for d, _, files in os.walk(tmp_path / "export" / "counts")
                 if any(f.startswith("part-") for f in files)]
    assert len(node_dirs) == labeled.fit_tree_nodes(spark, sf0001).count()
    sentence = jobs.train_score_conn_job(spark, sf0001, str(tmp_path / "e2e"),
                                         str(tmp_path / "e2e_state"))
    assert sentence.startswith("Classifier achieved: ")


def test_conn_rule_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "conn")
    summary = jobs.train_conn_job(spark, sf0001, out, str(tmp_path / "state"))
    lines = _lines(os.path.join(out, "rules"))
    assert len(lines) == summary["rules"] > 0 and all(line.startswith(" ") for line in lines)
    by_sensor = str(tmp_path / "sensor")
    jobs.train_conn_job(spark, sf0001, by_sensor, str(tmp_path / "state2"), by_sensor=True)
    folders = [d for d in os.listdir(os.path.join(by_sensor, "rules")) if d.startswith("sensor=")]
    assert len(folders) > 1
