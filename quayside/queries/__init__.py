"""Predefined queries that take a SparkSession and a folder of input tables.

Each query passes its inputs to a transformation or job and returns a DataFrame. Queries that write
tables use a new location under the shared folder and never modify their inputs. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
