"""Queries and jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent reference queries in DuckDB SQL.
"""
