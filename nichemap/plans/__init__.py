"""Jobs and reports. Most take a SparkSession and a data directory, and return a DataFrame.

A module's `_sql` counterpart computes the same results in DuckDB SQL as an independent check.
"""
