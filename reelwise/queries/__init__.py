"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory in the shared workspace. The ``*_sql`` modules provide equivalent DuckDB SQL where
possible, and the tests compare the results of the two.
"""
