"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables or models use their own scratch schema. A module's `<module>_sql.py` counterpart holds the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
