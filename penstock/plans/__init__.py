"""Predefined queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that export files or maintain a table write to a new scratch folder and return the output read
back from it. This runs the job end to end without affecting production.
"""
