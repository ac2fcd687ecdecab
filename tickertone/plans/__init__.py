"""Built-in queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write tables use a new folder under ``spark.checkpoint.dir``; to choose the output
path, call the underlying job directly. Each query module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
