"""Predefined jobs and reports for the warehouse layout.

Each query takes a SparkSession and a source, and returns a DataFrame. Queries that write output
accept a ``target`` folder and default to scratch storage. Where a result can be expressed in SQL,
the equivalent statement is defined next to the function; the tests run it on DuckDB and compare.
"""
