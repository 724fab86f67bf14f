"""Job definitions. Each job reads its input tables from a directory, applies operators and returns a DataFrame.

Jobs are called as ``job(spark, data_dir)``. Configurable jobs also take ``settings``, and jobs that write
tables take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the corresponding jobs' results.
"""
