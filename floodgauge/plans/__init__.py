"""Named reports: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the fleet's tables as ``<name>.parquet``. Reports that write files use a new
directory under ``spark.checkpoint.dir``. Each module's companion ``<module>_sql`` defines the
equivalent DuckDB queries, which the tests use as a reference.
"""
