"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write tables, logs or models use a new scratch folder. Most queries have an
equivalent DuckDB SQL statement, which the tests use as a reference.
"""
