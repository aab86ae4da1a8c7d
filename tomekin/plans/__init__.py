"""Batch jobs.

Every job is a function ``job(spark, data, ...)`` that returns its result as a DataFrame. ``data`` is a folder of
the library's Parquet tables, or an ``Inputs`` that locates each input. Jobs that write files also take an
``output`` folder; it defaults to the shared scratch folder, which exists for the lifetime of the application.

Each job module has a companion ``*_sql`` module with equivalent DuckDB queries, used as a reference in the tests.
"""
