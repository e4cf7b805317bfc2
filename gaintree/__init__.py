"""Readable classification rules on Spark: preparation, gain-ratio trees, rules and scoring."""
