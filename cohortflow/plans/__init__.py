"""Complete jobs over a folder of raw hospital tables.

Every job takes a ``SparkSession`` and the folder holding the raw tables as
``<name>.parquet`` and returns its result as a DataFrame.
"""
