"""The four workloads, built from the operators.

Each package contains its workload's jobs, a ``queries`` module whose functions take a SparkSession and a
directory of input tables, and a ``sql`` directory of equivalent DuckDB queries for independent validation.
"""
