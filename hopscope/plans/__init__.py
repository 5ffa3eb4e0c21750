"""Batch jobs.

Every job takes a session and ``data_dir``, a folder of input tables or a store, and returns a
DataFrame. Jobs that write also take ``store_dir``; without it they use a new store in the shared
checkpoint folder. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
