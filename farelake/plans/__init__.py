"""Predefined queries (plans) that take a SparkSession and an input directory and return a DataFrame.

Each plan passes the input tables to an operator or a job. Jobs write to a new location under the shared
checkpoint directory, so plans never modify their input. Where a plan can be expressed in SQL, a DuckDB
reference query is defined next to it, written for clarity rather than speed. The tests check the plan's
result against that query.
"""
