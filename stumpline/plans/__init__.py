"""Batch jobs, with one package per domain.

Each package's modules transform DataFrames. Its ``queries`` module runs them on the tables in a
data directory, and its ``sql`` directory holds independent DuckDB reference queries for the tests.
"""
