"""Predefined jobs that take a SparkSession and a directory of input tables, and return a DataFrame.

Each ``_sql`` module holds DuckDB SQL reference queries for the corresponding job module, written
for clarity rather than speed. The tests compare the results of the two.
"""
