"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Each ``*_sql`` module implements the queries of its sibling module in DuckDB SQL, as a reference
for the tests.
"""
