"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that run a job give it a fresh temporary workspace. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use to compute the expected results.
"""
