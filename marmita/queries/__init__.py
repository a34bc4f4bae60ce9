"""Entry points that each run one job over a folder of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output also take a
``lake``; without one they write to a scratch lake that exists for the lifetime of the application.

The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
