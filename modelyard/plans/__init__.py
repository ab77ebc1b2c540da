"""End-to-end jobs.

A job is a function that takes ``(spark, data)`` and returns a DataFrame. ``data`` is a directory
containing ``<table>.parquet`` for each input table, or a mapping from table name to location. Jobs
that write output take an ``out`` directory, by default a new one under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide reference implementations in plain DuckDB SQL for the results that
are exactly defined. They serve as documentation and as an independent check.
"""
