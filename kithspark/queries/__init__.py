"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains one ``<name>.parquet`` per table in :mod:`kithspark.sources.tables`. A query
that runs a job passes it a new scratch directory and returns the output written there.

If a query can be expressed in SQL, a matching ``*_SQL`` constant provides a reference implementation
in DuckDB's dialect, written for clarity rather than scale. The tests validate each query against its SQL.
"""
