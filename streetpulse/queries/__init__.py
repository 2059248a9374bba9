"""Built-in queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The ``*_sql`` modules hold DuckDB reference implementations that the tests compare the queries against.
"""
