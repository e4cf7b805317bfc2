"""The queries, each ``(spark, data_dir) -> DataFrame``, their reference SQL, and batch jobs."""
