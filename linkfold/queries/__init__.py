"""Predefined jobs over a folder of Parquet tables, each a function of (spark, data_dir).

Jobs that write files also accept an ``output`` folder, which defaults to a shared temporary folder
deleted on application exit. Each ``_SQL`` constant is the DuckDB reference query for the function
above it, used by the tests to compute the expected result.
"""
