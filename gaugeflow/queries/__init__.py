"""Predefined queries over a data directory containing one ``<table>.parquet`` per table.

Each query is a function of ``(spark, data_dir)``. Streaming queries replay the stored table through
the corresponding job, stopping and restarting it mid-stream, and return the job's output.

The ``..._SQL`` constant next to a query is an independent reference implementation in DuckDB SQL,
over views named after the tables. The tests compare the two results.
"""
