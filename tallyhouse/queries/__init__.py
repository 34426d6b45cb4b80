"""Predefined queries. Each takes a SparkSession and a folder, and returns a DataFrame.

The folder is either a directory of landed tables or a warehouse location.
See the underlying operators for result definitions and additional parameters.
"""
