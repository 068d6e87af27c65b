"""Jobs and reports, grouped by topic.

Each module provides functions that take DataFrames and paths, plus a query entry point
``(spark, data_dir) -> DataFrame`` per job that runs it on the raw tables in ``data_dir``. Queries that
write output use a new directory under ``spark.checkpoint.dir``. The ``.sql`` files next to the modules
are independent DuckDB reference implementations; see ``bootroom.crosscheck``.
"""
