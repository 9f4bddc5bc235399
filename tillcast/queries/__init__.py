"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

A query runs an operator or job on those tables with the default settings. Jobs that write files
get a new scratch directory under the session's shared directory. A ``*_sql`` module next to a query
module provides an independent reference implementation of the same results in DuckDB SQL.
"""
