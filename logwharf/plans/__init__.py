"""Predefined plans that run the jobs and reports on a directory of captured input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Where the expected result
is exact, the ``*_SQL`` constant after the function is an independent DuckDB reference query, and the
tests compare the two.
"""
