"""Predefined batch jobs and reports.

Each takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write
files also take an ``output`` path, which defaults to a new directory in the shared workspace.
"""
