"""End-to-end jobs that read the input tables and produce a result.

Every job is called as ``job(spark, data_dir, **settings)`` and returns a DataFrame. Jobs that write
tables take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB SQL reference implementations of its sibling module's jobs with
their default settings. The tests compare the two.
"""
