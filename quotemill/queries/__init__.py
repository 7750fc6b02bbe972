"""Predefined queries. Each takes a SparkSession and a directory of data lake tables, and returns a DataFrame.

They run the library's operators and jobs with standard settings. Jobs write to a scratch folder and use
a fixed run time and small forests, so queries are reproducible and never modify their input.
"""
