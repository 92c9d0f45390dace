"""Batch jobs. Each takes a SparkSession and the location of the raw inputs and returns a DataFrame."""
