"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that write output also take a result directory, which defaults to the current run's scratch directory.
"""
