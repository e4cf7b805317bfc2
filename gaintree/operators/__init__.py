"""DataFrame-to-DataFrame operators: preparation, statistics, trees, rules and scoring."""
