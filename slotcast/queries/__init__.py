"""Predefined jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

The ``*_sql`` module next to a query module holds the equivalent reference queries in DuckDB SQL.
"""
