"""Labeled-line queries and saved-model scoring against their reference SQL."""

from __future__ import annotations

import pytest

from gaintree.plans import labeled, labeled_sql
from tests.compare import assert_same_rows, duck, rows_of

CASES = {
    "parse_labeled_records": (labeled.parse_labeled_records, labeled_sql.PARSE_LABELED_RECORDS_SQL),
    "labeled_line_defects": (labeled.labeled_line_defects, labeled_sql.LABELED_LINE_DEFECTS_SQL),
    "strip_parentheses": (labeled.strip_parentheses, labeled_sql.STRIP_PARENTHESES_SQL),
    "rows_at_path": (labeled.rows_at_path, labeled_sql.ROWS_AT_PATH_SQL),
    "unpivot_features": (labeled.unpivot_features, labeled_sql.UNPIVOT_FEATURES_SQL),
    "value_class_counts": (labeled.value_class_counts, labeled_sql.VALUE_CLASS_COUNTS_SQL),
    "class_distribution": (labeled.class_distribution, labeled_sql.CLASS_DISTRIBUTION_SQL),
    "majority_label": (labeled.majority_label, labeled_sql.MAJORITY_LABEL_SQL),
    "node_entropy": (labeled.node_entropy, labeled_sql.NODE_ENTROPY_SQL),
    "branch_stats": (labeled.branch_stats, labeled_sql.BRANCH_STATS_SQL),
    "conditional_entropy": (labeled.conditional_entropy, labeled_sql.CONDITIONAL_ENTROPY_SQL),
    "information_gain": (labeled.information_gain, labeled_sql.INFORMATION_GAIN_SQL),
    "split_information": (labeled.split_information, labeled_sql.SPLIT_INFORMATION_SQL),
    "gain_ratio": (labeled.gain_ratio, labeled_sql.GAIN_RATIO_SQL),
    "attribute_values": (labeled.attribute_values, labeled_sql.ATTRIBUTE_VALUES_SQL),
    "sorted_count_lines": (labeled.sorted_count_lines, labeled_sql.SORTED_COUNT_LINES_SQL),
    "best_split": (labeled.best_split, labeled_sql.BEST_SPLIT_SQL),
    "majority_baseline_accuracy": (labeled.majority_baseline_accuracy,
                                   labeled_sql.MAJORITY_BASELINE_ACCURACY_SQL),
    "score_rules": (labeled.score_rules, labeled_sql.SCORE_RULES_SQL),
    "prediction_lines": (labeled.prediction_lines, labeled_sql.PREDICTION_LINES_SQL),
    "model_accuracy": (labeled.model_accuracy, labeled_sql.MODEL_ACCURACY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(rows_of(query(spark, sf001)), duck(sql, sf001))


@pytest.mark.parametrize("name", ["value_class_counts", "gain_ratio", "score_rules",
                                  "labeled_line_defects"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(rows_of(query(spark, odd_dir)), duck(sql, odd_dir))
